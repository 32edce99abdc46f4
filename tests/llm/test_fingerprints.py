"""Tests for locally consistent parsing and the fingerprints derived from it."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.llm.corpora import collect_by_doc_id, make_documents, generate_text
from tickertone.llm.fingerprints import fingerprint, estimate_similarity, phrases

EDGE_CASE_TEXTS = [
    None,
    "",
    "a",
    "aa",
    "ab",
    "ba",
    "\0",
    "a" * 5000,
    "ab" * 5000,
    "日本語 😀",
]
EDGE_CASE_TEXTS.append(generate_text(0, 60_000))


def test_fingerprint_depends_only_on_text(spark, configure):
    docs = make_documents(spark, EDGE_CASE_TEXTS * 2).select(
        "doc_id", fingerprint("text").alias("print")
    )
    fingerprints_by_id = collect_by_doc_id(docs, "print")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    assert collect_by_doc_id(docs.select("*"), "print") == fingerprints_by_id

    fingerprints = [
        fingerprints_by_id[doc_id] for doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    assert fingerprints == [
        fingerprints_by_id[doc_id + len(fingerprints)]
        for doc_id in range(len(fingerprints))
    ]
    assert fingerprints[0] == fingerprints[1] and set(fingerprints[0]) == {"0"}
    assert len(set(fingerprints)) == len(fingerprints) - 1


def test_last_character_of_long_text_changes_fingerprint(spark):
    long_text = generate_text(1, 60_000)
    fingerprints_df = make_documents(spark, [long_text + "a", long_text + "b"]).select(
        fingerprint("text")
    )
    assert fingerprints_df.distinct().count() == 2


@pytest.mark.parametrize("level", [0, 1, 3, 30])
def test_phrases_cover_text_contiguously_without_hash_collisions(spark, level):
    texts = [*EDGE_CASE_TEXTS[:-1], generate_text(2, 2000)]
    phrases_by_id = collect_by_doc_id(
        make_documents(spark, texts).withColumn("phrases", phrases("text", level)),
        "phrases",
    )
    bytes_by_hash = {}
    for doc_id, text in enumerate(texts):
        text_bytes = (text or "").encode()
        lengths = [phrase["length"] for phrase in phrases_by_id[doc_id]]
        assert [*(p["start"] for p in phrases_by_id[doc_id]), len(text_bytes)] == [
            0,
            *accumulate(lengths),
        ]
        assert len(lengths) <= max(len(text_bytes) / 2**level, 1)
        for phrase in phrases_by_id[doc_id]:
            phrase_bytes = text_bytes[phrase["start"] :][: phrase["length"]]
            assert (
                bytes_by_hash.setdefault(phrase["name"], phrase_bytes) == phrase_bytes
            )


def test_interior_phrases_are_independent_of_passage_offset(spark):
    passage = generate_text(3, 500)
    prefixes = ["", "x", "xy", generate_text(4, 7), generate_text(5, 300)]
    texts = [prefix + passage + generate_text(len(prefix), 20) for prefix in prefixes]
    phrases_by_id = collect_by_doc_id(
        make_documents(spark, texts).withColumn("phrases", phrases("text", 2)),
        "phrases",
    )

    def get_interior_phrases(doc_id):
        aligned = [
            (p["start"] - len(prefixes[doc_id].encode()), p["name"])
            for p in phrases_by_id[doc_id]
        ]
        return [
            phrase
            for phrase in aligned
            if 100 < phrase[0] < len(passage.encode()) - 100
        ]

    assert len(get_interior_phrases(0)) > 100
    assert all(
        get_interior_phrases(doc_id) == get_interior_phrases(0)
        for doc_id in range(len(prefixes))
    )


def test_similarity_reflects_text_overlap(spark):
    a, b, c = (generate_text(seed, 1000) for seed in (6, 7, 8))
    pairs = [
        (a, a),
        (None, ""),
        (a, "x" + a),
        (a + b, b + a),
        (a + b, a + c),
        (a, b),
        (a, ""),
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    pairs_df = make_df(spark, "doc_id int, one string, other string", rows)
    fingerprints_df = pairs_df.select(
        "doc_id", *[fingerprint(name).alias(name) for name in ("one", "other")]
    )
    similarity = collect_by_doc_id(
        fingerprints_df.withColumn(
            "near", estimate_similarity(F.col("one"), F.col("other"))
        ),
        "near",
    )
    assert similarity[0] == similarity[1] == 1
    assert min(similarity[2], similarity[3]) > 0.85
    assert 0.15 < similarity[4] < 0.55
    assert similarity[5] < 0.05 and similarity[6] == 0
