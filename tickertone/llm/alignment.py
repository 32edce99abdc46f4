"""Vectorized banded alignment over batches of sequence pairs (Ukkonen, 1985)."""

from itertools import count

import numpy as np

# Maximum number of elements compared per step, plus one for each active diagonal.
_STEP_ELEMENTS = 1 << 18

_UNREACHABLE = -(1 << 40)


def edit_distances(
    a: np.ndarray,
    a_offsets: np.ndarray,
    b: np.ndarray,
    b_offsets: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the edit distance of each sequence pair, capped at the pair's limit plus one.

    An alignment with `cost` edits stays within `cost` diagonals of the main diagonal. The band is
    widened one edit at a time, tracking only the furthest position in `a` reached on each
    diagonal, so the work is quadratic in the distance rather than in the sequence length.
    """
    a_lengths = np.diff(a_offsets)
    b_lengths = np.diff(b_offsets)
    distances = limits + 1
    target_diags = b_lengths - a_lengths
    pairs = np.flatnonzero(np.abs(target_diags) <= limits)
    furthest = np.zeros((len(pairs), 1), np.int64)
    for cost in count():
        if not len(pairs):
            return distances
        diags = np.arange(-cost, cost + 1)
        ends = np.minimum(a_lengths[pairs, None], b_lengths[pairs, None] - diags)
        furthest = np.minimum(furthest, ends)
        a_pos = a_offsets[pairs, None] + furthest
        b_pos = b_offsets[pairs, None] + diags + furthest
        match_lengths = _common_prefix_lengths(
            a, a_pos.ravel(), b, b_pos.ravel(), (ends - furthest).ravel()
        )
        furthest += match_lengths.reshape(furthest.shape)

        target_pos = furthest[
            np.arange(len(pairs)), np.clip(target_diags[pairs] + cost, 0, 2 * cost)
        ]
        done = (np.abs(target_diags[pairs]) <= cost) & (target_pos == a_lengths[pairs])
        distances[pairs[done]] = cost
        active = ~done & (cost < limits[pairs])
        pairs = pairs[active]
        band = np.full((active.sum(), 2 * cost + 5), _UNREACHABLE)
        band[:, 2:-2] = furthest[active]
        insertion = band[:, :-2]
        substitution = band[:, 1:-1]
        deletion = band[:, 2:]
        furthest = np.maximum(insertion, np.maximum(substitution, deletion) + 1)


def _common_prefix_lengths(
    a: np.ndarray,
    a_pos: np.ndarray,
    b: np.ndarray,
    b_pos: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length of `a` and `b` at each pair of positions, up to `limits`."""
    lengths = np.zeros(len(limits), np.int64)
    width = 4
    active = np.flatnonzero(
        (a.take(a_pos, mode="clip") == b.take(b_pos, mode="clip")) & (limits > 0)
    )
    while len(active):
        width = min(4 * width, _STEP_ELEMENTS // len(active) + 1)
        lookahead = lengths[active, None] + np.arange(width)
        a_values = a.take(a_pos[active, None] + lookahead, mode="clip")
        b_values = b.take(b_pos[active, None] + lookahead, mode="clip")
        equal = (a_values == b_values) & (lookahead < limits[active, None])
        all_equal = equal.all(axis=1)
        lengths[active] += np.where(all_equal, width, equal.argmin(axis=1))
        active = active[all_equal]
    return lengths
