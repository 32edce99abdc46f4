"""Test the PPM (prediction by partial matching) and unigram models against pure Python references."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tickertone.llm.ppm import BOUNDARY_SYMBOL, PpmModel
from tickertone.llm.terms import most_common
from tickertone.llm.unigram import UnigramModel

TRAINING_TEXTS = [
    generate_text(0, 400),
    generate_text(1, 400),
    *["abracadabra"] * 2,
    "",
    None,
    " END end É\x0bx ",
]
UNSEEN_TEXTS = ["abrabra", "😀 日本 語", " \n", generate_text(2, 30_000)]
ROWS_TO_SCORE = [
    *enumerate(TRAINING_TEXTS + UNSEEN_TEXTS),
    (None, "cadabra"),
    (None, "cadabra"),
]


def iter_contexts_and_symbols(text, order):
    padded = (
        bytes([BOUNDARY_SYMBOL] * order)
        + (text or "").encode()
        + bytes([BOUNDARY_SYMBOL])
    )
    for end in range(order, len(padded)):
        yield [padded[end - length : end] for length in range(order, -1, -1)], padded[
            end
        ]


def reference_ppm(training_texts, order):
    """Build a reference scorer that applies PPM method C with exclusion one symbol at a time."""
    counts_by_context = defaultdict(Counter)
    for text in training_texts:
        for contexts, symbol in iter_contexts_and_symbols(text, order):
            for context in contexts:
                counts_by_context[context][symbol] += 1

    def compute_probability(contexts, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            denominator = len(counts) + sum(
                n for candidate, n in counts.items() if candidate not in excluded
            )
            if symbol in counts:
                return escape_prob * counts[symbol] / denominator
            escape_prob, excluded = escape_prob * len(
                counts
            ) / denominator, excluded | set(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: math.fsum(
        math.log10(compute_probability(*step))
        for step in iter_contexts_and_symbols(text, order)
    )


@pytest.mark.parametrize(("order", "common_terms"), [(0, 1000), (2, 0), (4, 100)])
def test_ppm_scores_match_reference(spark, order, common_terms):
    model = PpmModel.fit(make_documents(spark, TRAINING_TEXTS), order)
    reference_score = reference_ppm(TRAINING_TEXTS, order)
    scored_df = model.score(
        with_conflicting_columns(documents(spark, ROWS_TO_SCORE)), common_terms
    )
    assert set(CONFLICTING_COLUMN_NAMES) < set(scored_df.columns)
    assert_same_rows(
        scored_df.select("doc_id", "score", "term"),
        [(doc_id, reference_score(text), "mine") for doc_id, text in ROWS_TO_SCORE],
    )


def test_probabilities_sum_to_one_per_context(spark):
    contexts = [
        int.from_bytes(context) for context in (b"ab", b"zb", b"zz", b"\xff\xff")
    ]
    ngrams_df = make_df(
        spark, "term long", [(c << 8 | s,) for c in contexts for s in range(256)]
    )
    probabilities_df = (
        PpmModel.fit(make_documents(spark, TRAINING_TEXTS), 2)
        .probabilities(ngrams_df)
        .join(ngrams_df, "term")
    )
    totals_df = probabilities_df.groupBy(F.shiftright("term", 8)).sum("probability")
    assert_same_rows(totals_df, [(context, 1.0) for context in contexts])


def test_handles_empty_inputs_and_rejects_invalid_order(spark):
    model = PpmModel.fit(make_documents(spark, []), 1)
    scored_df = model.score(make_documents(spark, ["ab", None]))
    assert_same_rows(scored_df.select("bits_per_byte"), [(8.0,)] * 2)
    assert model.score(make_documents(spark, [])).isEmpty()
    scored_df = UnigramModel.fit(make_documents(spark, [])).score(
        make_documents(spark, ["a b"])
    )
    metrics_df = scored_df.select("n_tokens", "n_known", "train_tokens", "base_score")
    assert collect_sorted_rows(metrics_df) == [(3, 0, 0, 0)]
    with pytest.raises(ValueError, match="order"):
        PpmModel.fit(make_documents(spark, []), 7)


@pytest.mark.parametrize("common_terms", [0, 50])
def test_unigram_scores_match_reference(spark, common_terms):
    def tokenize(text):
        return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]

    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokenize(text)
            ),
        )
        for doc_id, text in ROWS_TO_SCORE
    ]
    model = UnigramModel.fit(make_documents(spark, TRAINING_TEXTS))
    assert_same_rows(
        model.score(
            documents(spark, ROWS_TO_SCORE).select("doc_id", "text"), common_terms
        ),
        expected,
    )


def test_broadcast_terms_are_limited_in_count_and_length(spark):
    counts = [
        ("x" * 100, 99),
        ("a", 64),
        ("b", 9),
        ("c", 8),
        ("d", 2),
        ("e", 2),
        ("f", 1),
    ]
    common_terms_df = most_common(make_df(spark, "term string, count long", counts), 4)
    assert collect_sorted_rows(common_terms_df.select("term")) == [
        ("a",),
        ("b",),
        ("c",),
    ]
