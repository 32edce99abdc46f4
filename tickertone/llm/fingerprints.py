"""Document fingerprints from locally consistent parsing.

A text is split into short phrases, each phrase is hashed, and the hashes are parsed recursively
until one remains. Boundaries come from deterministic coin tossing (Cole and Vishkin, 1986;
Mehlhorn, Sundar and Uhrig, 1997), which depends only on a few neighbouring symbols. A passage
therefore yields the same phrases wherever it occurs, except near its ends.

A fingerprint is a hex string: the root hash of the text followed by a MinHash sketch of its phrase
hashes. It is computed per row, so no shuffle is needed.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.llm import batches
from tickertone.llm.rows import sanitize_text

# Phrase length roughly triples per level. Phrases below level 2 are shared by unrelated texts.
MIN_LEVEL = 2

SKETCH_BITS = 6
NAME_DIGITS, SLOT_DIGITS = 16, 4

# Four rounds reduce 64-bit hashes to six colours, which limits phrases to 13 symbols.
_COIN_TOSS_ROUNDS = 4


class ParseLevel(NamedTuple):
    """One parse level for a batch of texts: phrase hashes, start bytes and per-text offsets."""

    names: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def fingerprint(text: Column | str, min_level: int = MIN_LEVEL) -> Column:
    """Compute a text's fingerprint, sketching the phrases at `min_level` and above.

    The result depends only on the text. Null and empty texts produce all zeros.
    """
    compute = partial(_compute_fingerprints, min_level=min_level)
    return batches.map_texts(compute, "string", sanitize_text(text))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    The result ranges from 0 to 1 and is 1 for identical texts, including empty ones.
    """

    def extract_slots(fingerprint_col: Column) -> Column:
        sketch = F.substr(fingerprint_col, F.lit(NAME_DIGITS + 1))
        return F.regexp_extract_all(sketch, F.lit("." * SLOT_DIGITS), 0)

    def compare_slots(a: Column, b: Column) -> Column:
        return F.when(a != b, False).when(a != "0" * SLOT_DIGITS, True)

    matches = F.array_compact(
        F.zip_with(extract_slots(left), extract_slots(right), compare_slots)
    )
    similarity = F.try_divide(F.size(F.array_remove(matches, False)), F.size(matches))
    return F.when(left == right, 1.0).otherwise(similarity)


def phrases(text: Column | str, level: int) -> Column:
    """Return a text's phrases at `level`: each hash (`name`), with `start` and `length` in bytes.

    A text reduced to one phrase at a lower level stays one phrase. Null and empty texts have none.
    """
    return_type = "array<struct<name: long, start: long, length: long>>"
    return batches.map_texts(
        partial(_phrases, level=level), return_type, sanitize_text(text)
    )


def parse_levels(data: np.ndarray, offsets: np.ndarray) -> Iterator[ParseLevel]:
    """Yield parse levels from single bytes upward, then repeat the top level indefinitely."""
    level = ParseLevel(data + np.uint64(1), np.arange(len(data)), offsets)
    while not _is_top_level(level):
        yield level
        level = _group_into_phrases(_collapse_runs(level))
    yield from repeat(level)


def _is_top_level(level: ParseLevel) -> bool:
    return np.diff(level.bounds).max(initial=0) <= 1


def _merge_groups(
    level: ParseLevel, offsets: np.ndarray, hash_func: Callable[..., np.ndarray]
) -> ParseLevel:
    """Merge the groups between `offsets` using `hash_func(starts, ends)`. Singletons stay as is."""
    hashes = level.names[offsets[:-1]]
    multi_symbol = np.flatnonzero(np.diff(offsets) > 1)
    hashes[multi_symbol] = batches.mix64(
        hash_func(offsets[multi_symbol], offsets[1:][multi_symbol])
    )
    return ParseLevel(
        hashes, level.starts[offsets[:-1]], np.searchsorted(offsets, level.bounds)
    )


def _collapse_runs(level: ParseLevel) -> ParseLevel:
    """Collapse each run of equal symbols into one, since coin tossing needs distinct neighbours."""
    is_boundary = np.ones(len(level.names) + 1, bool)
    is_boundary[1:-1] = level.names[1:] != level.names[:-1]
    is_boundary[level.bounds] = True

    def hash_runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return level.names[starts] + (ends - starts).view(np.uint64) * np.uint64(
            batches.GOLDEN_GAMMA
        )

    return _merge_groups(level, np.flatnonzero(is_boundary), hash_runs)


def _coin_toss_round(colours: np.ndarray, first_indices: np.ndarray) -> np.ndarray:
    """Recolour each symbol by the lowest bit in which it differs from its predecessor."""
    diff_bits = colours ^ np.roll(colours, 1)
    diff_bits[first_indices] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)


def _group_into_phrases(level: ParseLevel) -> ParseLevel:
    """Start a phrase at each local colour maximum, unless that would leave a one-symbol phrase."""
    non_empty = np.diff(level.bounds) > 0
    first_indices = level.bounds[:-1][non_empty]
    last_indices = level.bounds[1:][non_empty] - 1
    colours = level.names
    for _ in range(_COIN_TOSS_ROUNDS):
        colours = _coin_toss_round(colours, first_indices)
    is_boundary = np.zeros(len(colours) + 1, bool)
    is_boundary[1:-2] = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    is_boundary[first_indices + 1] = is_boundary[last_indices] = False
    is_boundary[level.bounds] = True
    return _merge_groups(
        level, np.flatnonzero(is_boundary), partial(batches.span_hashes, level.names)
    )


def _compute_fingerprints(texts: pa.Array, min_level: int) -> pa.Array:
    empty_slot = np.iinfo(np.uint64).max
    min_hashes = np.full(len(texts) << SKETCH_BITS, empty_slot, np.uint64)
    for level in islice(parse_levels(*batches.utf8_bytes(texts)), min_level, None):
        slots = (level.names >> (64 - SKETCH_BITS)).view(np.int64)
        np.minimum.at(
            min_hashes,
            (batches.parent_indices(level.bounds) << SKETCH_BITS) + slots,
            level.names,
        )
        if _is_top_level(level):
            break
    root_hashes = np.zeros(len(texts), np.uint64)
    root_hashes[batches.parent_indices(level.bounds)] = level.names
    sketches = np.where(min_hashes == empty_slot, 0, min_hashes % 0xFFFF + 1).astype(
        ">u2"
    )
    pairs = zip(
        root_hashes.tolist(), sketches.reshape(-1, 1 << SKETCH_BITS), strict=True
    )
    return pa.array(
        [f"{root:016x}{sketch.tobytes().hex()}" for root, sketch in pairs], "string"
    )


def _phrases(texts: pa.Array, level: int) -> pa.Array:
    data, byte_offsets = batches.utf8_bytes(texts)
    hashes, starts, offsets = next(
        islice(parse_levels(data, byte_offsets), level, None)
    )
    fields = {
        "name": hashes.view(np.int64),
        "start": starts - byte_offsets[batches.parent_indices(offsets)],
        "length": np.diff(starts, append=len(data)),
    }
    return batches.to_list_array(pa.record_batch(fields).to_struct_array(), offsets)
