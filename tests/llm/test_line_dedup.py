"""Tests for patience diff alignment and removal of duplicate line blocks."""

import random
from itertools import combinations, groupby, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tickertone.llm.line_dedup import LineDedup
from tickertone.llm.patience import align, align_with_moves

A, B, C, D, E = (generate_text(seed, 12) for seed in range(5))
MENU_LINES = ["Home", "Contact us", "About us", "Our products", "Careers", "Help"]


def lines(*parts):
    return "\n".join(parts)


def find_aligned_lines(page, earlier_pages):
    """Yield the indices of lines in blocks of at least 30 characters aligned with an earlier page."""
    for earlier_page in earlier_pages:
        matches = enumerate(align_with_moves(page, earlier_page))
        for _, run in groupby(matches, key=lambda m: (m[1][0] - m[0], m[1][1] - m[0])):
            indices = [i for _, (i, _) in run]
            if sum(len(page[i]) for i in indices) >= 30:
                yield from indices


def remove_lines(page, indices):
    return lines(*[line for index, line in enumerate(page) if index not in indices])


def test_alignment_prefers_unique_lines_over_longer_match():
    assert align("...x", "x...") == [(3, 0)]
    assert align("a.b.c", "c.a.b.") == [(0, 2), (1, 3), (2, 4), (3, 5)]


@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_alignments_match_equal_items_in_order(a, b):
    matches = align(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(matches)
    )
    matches_with_moves = align_with_moves(a, b)
    assert [(i, b[j]) for i, j in matches_with_moves] == [
        (i, item) for i, item in enumerate(a) if item in b
    ]


def test_removes_short_lines_only_as_part_of_block(spark):
    texts = [
        lines(A, "Yes.", "", B, "No."),
        lines("No.", C, f"  {A}\r", "Yes.", "", B, D, "Yes."),
    ]
    docs = make_documents(spark, texts)
    assert collect_by_doc_id(LineDedup().apply(docs), "text") == {
        0: texts[0],
        1: lines("No.", C, D, "Yes."),
    }
    assert collect_sorted_rows(LineDedup().blocks(docs)) == [
        (1, 2, 4, len(A + "Yes." + B), 0, 0)
    ]


@pytest.mark.parametrize(
    "method", [LineDedup(), LineDedup(rare_count=2, section_lines=3)]
)
def test_removes_exactly_the_long_lines_seen_in_earlier_documents(spark, method):
    rng = random.Random(0)
    line_pool = [generate_text(seed, 12) for seed in range(400)]
    pages = [
        rng.choices(line_pool, k=rng.randint(1, 9)) + [A] * (n % 3 == 0)
        for n in range(200)
    ]
    seen, expected = set(), {}
    for doc_id, page in enumerate(pages):
        expected[doc_id] = lines(*[line for line in page if line not in seen])
        seen.update(page)
    assert (
        collect_by_doc_id(
            method.apply(make_documents(spark, [lines(*p) for p in pages])), "text"
        )
        == expected
    )


def test_block_of_short_lines_is_not_split_at_section_boundaries(spark):
    listing = [f"item {index}" for index in range(20_000)]
    docs = make_documents(
        spark, [lines(*listing), lines("intro", *listing[100:], "outro")]
    )
    assert collect_sorted_rows(LineDedup().blocks(docs).drop("chars")) == [
        (1, 1, 19_900, 0, 100)
    ]


@pytest.mark.parametrize("method", [LineDedup(), LineDedup(section_lines=2)])
def test_removes_duplicate_block_whose_lines_first_appeared_separately(spark, method):
    pages = [[line] for line in MENU_LINES] + [
        MENU_LINES[:4],
        [A, *MENU_LINES],
        [B, C, *MENU_LINES, D],
    ]
    pages += [[E], [E, "Help"], [E, "Help"]]
    expected = {
        n: remove_lines(p, set(find_aligned_lines(p, pages[:n])))
        for n, p in enumerate(pages)
    }
    assert (expected[8], expected[11]) == (lines(B, C, D), "")
    assert (
        collect_by_doc_id(
            method.apply(make_documents(spark, [lines(*p) for p in pages])), "text"
        )
        == expected
    )


@pytest.mark.parametrize(
    "method", [LineDedup(), LineDedup(rare_count=2, section_lines=3)]
)
def test_removes_exactly_the_blocks_seen_in_earlier_documents(spark, method):
    rng = random.Random(1)
    pages = [
        rng.choices([*MENU_LINES, "", "", A], k=rng.randint(1, 25)) for _ in range(150)
    ]
    seen, expected = set(), {}
    for doc_id, page in enumerate(pages):
        spans = combinations(range(len(page) + 1), 2)
        blocks = {
            (i, j): tuple(page[i:j]) for i, j in spans if len("".join(page[i:j])) >= 30
        }
        duplicate_indices = {
            index
            for span, block in blocks.items()
            if block in seen
            for index in range(*span)
        }
        assert duplicate_indices.issuperset(find_aligned_lines(page, pages[:doc_id]))
        expected[doc_id] = remove_lines(page, duplicate_indices)
        seen.update(blocks.values())
    assert (
        collect_by_doc_id(
            method.apply(make_documents(spark, [lines(*p) for p in pages])), "text"
        )
        == expected
    )


@pytest.mark.parametrize("copies", [100, 101])
def test_removes_duplicate_block_of_short_lines_regardless_of_frequency(spark, copies):
    # The shop footer is synthetic test data.
    footer = lines("Acme Outlet", *MENU_LINES)
    texts = collect_by_doc_id(
        LineDedup().apply(make_documents(spark, MENU_LINES + [footer] * copies)), "text"
    )
    assert texts == dict(enumerate([*MENU_LINES, footer] + [""] * (copies - 1)))


def test_duplicates_are_aligned_only_with_first_occurrence(spark):
    docs = make_documents(spark, [lines(A, B)] * 2000)
    assert collect_sorted_rows(
        LineDedup().blocks(docs).groupBy("source_id", "lines").count()
    ) == [(0, 2, 1999)]


def test_handles_edge_case_rows(spark):
    unchanged = [
        (None, A),
        (1, A),
        (1, A),
        (1, lines(A, B)),
        (3, None),
        (4, ""),
        (5, lines(E, E)),
    ]
    docs = with_conflicting_columns(
        documents(spark, unchanged + [(2, lines(B, C))] * 2 + [(6, A)])
    )
    result = LineDedup().apply(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    expected = [(*row, 0) for row in unchanged] + [(2, C, 1)] * 2 + [(6, "", 1)]
    assert_same_rows(result.select("doc_id", "text", "removed_lines"), expected)
    assert LineDedup().apply(docs.limit(0)).isEmpty()
