"""Vectorized text processing within a Spark task.

Variable-length sequences are stored as one flat array plus `offsets`: sequence `i` spans
`offsets[i]` to `offsets[i + 1]`. Texts are processed in chunks, so a task's memory usage depends on
the longest text rather than on the partition size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Small enough that arrays with one element per input byte fit in the CPU cache.
CHUNK_BYTES = 128 << 10

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    The default of 10,000 rows per batch uses much of a worker's memory when rows are documents.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of `texts`, each at most `size` bytes excluding its last text."""
    starts = utf8_bytes(texts)[1][:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // size)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of `text` and the matching rows of `extra_cols`."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        slices = chunks(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*[column[chunk] for column in columns]) for chunk in slices]
        )

    return apply_in_chunks(text, *extra_cols)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of `texts`, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its sequence."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value with SplitMix64. Distinct values never collide."""
    values = values + np.uint64(GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


def odd_hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are reproducible across machines."""
    return mix64(np.arange(count, dtype=np.uint64) + mix64(np.uint64([seed]))) | 1


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent polynomial hash of each span of the non-zero `values`."""
    powers = np.multiply.accumulate(
        np.broadcast_to(np.uint64(GOLDEN_GAMMA), len(values))
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(powers * values, out=prefix_sums[1:])
    # Normalize each span's polynomial: shift it to the end of the values, then back to position 0.
    shift_factors = powers[::-1][starts] * np.uint64(
        pow(GOLDEN_GAMMA, -len(values), 1 << 64)
    )
    return (prefix_sums[ends] - prefix_sums[starts]) * shift_factors


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return word starts, word ends and per-text word offsets."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lowercased word in `texts`, and the per-text word offsets."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    starts, ends, word_offsets = word_spans(data, offsets)
    return mix64(span_hashes(data + np.uint8(1), starts, ends)), word_offsets
