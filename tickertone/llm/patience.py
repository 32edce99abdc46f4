"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def align(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return index pairs `(i, j)` with `a[i] == b[j]`, strictly increasing in both indices.

    The common prefix and suffix are matched first. The longest increasing subsequence of unique
    items then anchors the rest, and the gaps between anchors are aligned in the same way.
    """
    matches, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, a_end, j, b_end = gaps.pop()
        while i < a_end and j < b_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < a_end and j < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if common := set(a[i:a_end]).intersection(b[j:b_end]):
            a_index = _index_positions(a, i, a_end, common)
            b_index = _index_positions(b, j, b_end, common)
            anchors = _longest_increasing_subsequence(_find_anchors(a_index, b_index))
            matches += anchors
            for next_i, next_j in [*anchors, (a_end, b_end)]:
                gaps.append((i, next_i, j, next_j))
                i, j = next_i + 1, next_j + 1
    return sorted(matches)


def align_with_moves(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Run `align` repeatedly on the unmatched items of `a` to also find moved and repeated blocks."""
    matches = []
    remaining = list(a)
    b_items = set(b)
    sentinel = object()
    while not b_items.isdisjoint(remaining):
        for i, j in align(remaining, b):
            matches.append((i, j))
            remaining[i] = sentinel
    return sorted(matches)


def _index_positions(
    items: Sequence, start: int, end: int, targets: set
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in range(start, end):
        if items[position] in targets:
            positions[items[position]].append(position)
    return positions


def _find_anchors(
    a_index: dict[Hashable, list[int]], b_index: dict[Hashable, list[int]]
) -> list[Match]:
    """Match the items unique on both sides, falling back to pairing all occurrences in order."""
    unique = [item for item in a_index if len(a_index[item]) == len(b_index[item]) == 1]
    return sorted(
        m
        for item in unique or a_index
        for m in zip(a_index[item], b_index[item], strict=False)
    )


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence whose second indices also increase, using patience sorting."""
    pile_tops, chains = [], []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    subsequence, node = [], chains[-1]
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]
