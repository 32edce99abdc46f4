"""Tests for Order MinHash, banded alignment and near-duplicate classes against brute-force results."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tickertone.llm import near_dedup
from tickertone.llm.alignment import edit_distances
from tickertone.llm.batches import lengths_to_offsets
from tickertone.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from tickertone.llm.order_minhash import OrderMinHash


class SingleBucketMinHash(OrderMinHash):
    """Assigns all texts to one bucket, so that few of them match the bucket's representative."""

    def buckets(self, text):
        return F.array(F.lit(0).cast("long"))


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, a_item in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, b_item in enumerate(b):
            row.append(
                min(prev_row[j] + (a_item != b_item), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def kmers(text):
    words = text.lower().split()
    return [tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]


def brute_force_classes(texts):
    sequences = list(map(kmers, texts))
    classes = {n: {n} for n in range(len(texts))}
    for i, j in combinations(classes, 2):
        a, b = sequences[i], sequences[j]
        if set(a) & set(b) and 5 * levenshtein(a, b) <= max(len(a), len(b)):
            classes.update(dict.fromkeys(merged := classes[i] | classes[j], merged))
    return {doc_id: min(members) for doc_id, members in classes.items()}


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], [str(rng.random())]]
        )
    return " ".join(words)


SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=40)


@given(
    st.lists(
        st.tuples(SEQUENCES, SEQUENCES, st.integers(0, 45)), min_size=1, max_size=5
    )
)
@settings(deadline=None)
def test_banded_edit_distance_matches_full_levenshtein(cases):
    left, right, limits = zip(*cases, strict=True)
    flattened = [
        (np.concatenate(side), lengths_to_offsets(list(map(len, side))))
        for side in (left, right)
    ]
    actual = edit_distances(*flattened[0], *flattened[1], np.array(limits))
    assert actual.tolist() == [
        min(levenshtein(a, b), limit + 1) for a, b, limit in cases
    ]


def test_sketches_are_sensitive_to_order_and_repetition_but_not_case_or_whitespace(
    spark,
):
    words = generate_text(0, 300).split()
    variants = [words, words[::-1], words * 4]
    texts = [" ".join(variant) for variant in variants] + [
        "\n\t".join(words).replace("a", "A")
    ]
    method = OrderMinHash(words=1, tables=200)
    buckets = collect_by_doc_id(
        make_documents(spark, texts).withColumn("b", method.buckets("text")), "b"
    )
    reversed_overlap, repeated_overlap, reformatted_overlap = (
        np.mean(np.equal(buckets[0], buckets[n])) for n in (1, 2, 3)
    )
    assert (
        reversed_overlap < 0.15 and repeated_overlap < 0.1 and reformatted_overlap == 1
    )


@pytest.mark.parametrize(
    "method", [OrderMinHash(), SingleBucketMinHash()], ids=["sketched", "one bucket"]
)
def test_classes_match_brute_force(spark, method):
    rng = random.Random(1)
    texts = [generate_text(seed, 80) for seed in range(25)]
    for _ in range(90):
        texts.append(apply_random_edits(rng.choice(texts[10:]), rng.randint(0, 6), rng))
    first = generate_text(30, 50)
    second = generate_text(31, 50)
    texts += [
        f"{first} {second}",
        f"{second} {first}",
        "la " * 90,
        "la " * 100,
        "la " * 200,
    ]
    rng.shuffle(texts)
    actual = near_duplicate_classes(make_documents(spark, texts), method)
    assert collect_by_doc_id(actual, "class_id") == brute_force_classes(texts)


def test_multi_pass_matching_links_variants_when_original_is_absent(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_PARTNERS_BY_PASS", (2, math.inf))
    rng = random.Random(7)
    original = generate_text(7, 80)
    texts = [apply_random_edits(original, 3, rng) for _ in range(50)]
    expected = brute_force_classes(texts)
    assert 5 < len(set(expected.values())) < 45
    assert (
        collect_by_doc_id(
            near_duplicate_classes(make_documents(spark, texts)), "class_id"
        )
        == expected
    )


def test_large_class_needs_about_one_alignment_per_text(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_verify = near_dedup._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    original = generate_text(3, 150)
    texts = [original] * 500 + [
        apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(1500)
    ]
    classes = (
        near_duplicate_classes(make_documents(spark, texts)).drop("doc_id").distinct()
    )
    assert collect_sorted_rows(classes) == [(0, 2000)]
    assert sum(pair_counts) < 3 * len(texts)


@pytest.mark.parametrize("broadcast_keys", [0, 100], ids=["shuffled", "broadcast"])
def test_handles_edge_case_rows(spark, configure, monkeypatch, broadcast_keys):
    monkeypatch.setattr(near_dedup, "MAX_BROADCAST_KEYS", broadcast_keys)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    long_text = generate_text(4, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "Hi there"),
        (4, "Hi there"),
        (None, "hi  there"),
    ]
    rows += [
        (None, "alone"),
        (5, "hi"),
        (6, long_text),
        (7, apply_random_edits(long_text, 200, random.Random(5))),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 3), (4, 4, 3), (None, 4, 3)]
    expected += [(None, None, 1), (5, 5, 1), (6, 6, 2), (7, 6, 2)]
    assert_same_rows(near_duplicate_classes(docs), expected)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [rows[n] for n in (0, 3, 6, 7, 8)]
    )
    assert near_duplicate_classes(docs.limit(0)).isEmpty()
