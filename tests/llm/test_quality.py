"""Tests for co-training on sparsely labelled documents. The low-quality text is synthetic."""

import random

import numpy as np
import pytest

from tests.builders import make_df
from tests.compare import collect_records, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickertone.llm.quality import CoTraining

JUNK_GENERATORS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:1] * len(words)),
]


def labels(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def make_corpus(num_docs):
    """Yield document rows, with junk text in every fourth row."""
    rng = random.Random(0)
    for doc_id in range(num_docs):
        text = generate_text(doc_id, rng.randint(20, 300))
        junk = rng.choice(JUNK_GENERATORS)(text.split())
        yield doc_id, text if doc_id % 4 else junk, "en", f"site {doc_id % 7}"


@pytest.fixture(scope="module")
def model(spark):
    seed_labels = labels(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    )
    return CoTraining().fit(
        with_conflicting_columns(documents(spark, make_corpus(1200))), seed_labels
    )


def test_classifies_unlabelled_and_unseen_documents_accurately(spark, model):
    scored = collect_records(
        model.score(documents(spark, make_corpus(1600))).filter("doc_id >= 300")
    )
    true_labels = np.array([row["doc_id"] % 4 > 0 for row in scored])
    for column, min_accuracy in (
        ("content_score", 0.99),
        ("page_score", 0.9),
        ("quality_score", 0.99),
    ):
        scores = np.array([row[column] for row in scored])
        assert np.mean((scores >= 0.5) == true_labels) >= min_accuracy
        assert scores.mean() == pytest.approx(true_labels.mean(), abs=0.03)
    assert len(model.pseudo_labels) == 3
    assert all(
        count > 300
        for round_counts in model.pseudo_labels
        for count in round_counts.values()
    )


def test_content_view_learns_unlabelled_junk_from_page_view(spark):
    def make_document(doc_id):
        text = generate_text(doc_id, 100)
        if doc_id % 2:
            return doc_id, text, "en", "library"
        unlabelled_junk = text.translate(str.maketrans("aeio", "4310"))
        return doc_id, text.upper() if doc_id < 300 else unlabelled_junk, "en", "farm"

    docs = documents(spark, map(make_document, range(900)))
    seed_labels = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(300)])
    new_junk = docs.filter("doc_id >= 300 and doc_id % 2 = 0")
    baseline_score, cotrained_score = (
        np.mean(
            [
                *collect_by_doc_id(
                    CoTraining(n).fit(docs, seed_labels).score(new_junk),
                    "content_score",
                ).values()
            ]
        )
        for n in (0, 2)
    )
    assert cotrained_score < 0.1 < baseline_score


def test_scores_edge_case_rows(spark, model):
    good_text = generate_text(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, good_text),
        (5, good_text, "xx"),
        (5, good_text, "xx"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumnRenamed(
        "key", "Keep"
    )
    predictions = collect_sorted_rows(
        model.score(docs.drop("source")).select("doc_id", "keep")
    )
    assert predictions == collect_sorted_rows(
        (row[0], row[1] == good_text) for row in rows
    )
    assert model.score(docs.limit(0)).isEmpty()


def test_keeps_all_texts_without_labels_for_both_classes(spark):
    docs = documents(spark, make_corpus(8))
    unusable_labels = labels(
        spark, [(1, 1), (0, None), (None, 0), (4, 0), (4, 1), (2, 7), (99, 0)]
    )
    for training_docs in (docs, docs.limit(0)):
        scored = CoTraining().fit(training_docs, unusable_labels).score(docs)
        assert collect_sorted_rows(
            scored.select("quality_score", "keep").distinct()
        ) == [(0.5, True)]


def test_trains_with_one_labelled_document_per_class(spark):
    docs = documents(spark, make_corpus(8))
    model = CoTraining(rounds=1).fit(docs, labels(spark, [(0, 0), (1, 1), (1, 1)]))
    assert collect_by_doc_id(model.score(docs.filter("doc_id < 2")), "keep") == {
        0: False,
        1: True,
    }
