"""Feature extraction for the two co-training views: text content, and page metadata and layout."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches
from tickertone.llm.rows import sanitize_text

# Number of hash buckets for each metadata column.
METADATA_BUCKETS = {"source": 32, "lang": 16}

_CHARACTER_SLOTS = 97
_PAIR_BITS = 7
_REPETITION_MEASURES = 3
_SHAPE_MEASURES, _STEPS = 7, 16

VIEW_DIMENSIONS = {
    "content": _CHARACTER_SLOTS + (1 << _PAIR_BITS) + _REPETITION_MEASURES,
    "page": sum(METADATA_BUCKETS.values()) + _SHAPE_MEASURES * _STEPS,
}

# One bucket per printable ASCII character, one for control characters and one for all other bytes.
_BYTE_TO_BUCKET = (np.clip(np.arange(256), 0x1F, 0x7F) - 0x1F).astype(np.uint8)


def views(docs: DataFrame) -> Column:
    """Return a struct of each document's `content` and `page` views, both null if it has no words.

    Each feature is quantized to one byte. Metadata columns missing from `docs` are treated as null.
    """
    column_names = {name.lower() for name in docs.columns}
    metadata = [
        F.col(name) if name in column_names else F.lit(None)
        for name in METADATA_BUCKETS
    ]
    columns = [
        sanitize_text(column.cast("string")) for column in [F.col("text"), *metadata]
    ]
    return batches.map_texts(
        _extract_views, "struct<content: binary, page: binary>", *columns
    )


def to_feature_matrix(view: pa.Array, view_name: str) -> np.ndarray:
    """Convert a view's non-null rows to features in [0, 1], appending an intercept column of ones."""
    features = (
        batches.utf8_bytes(view.drop_null())[0].reshape(-1, VIEW_DIMENSIONS[view_name])
        / 255
    )
    return np.pad(features, [(0, 0), (0, 1)], constant_values=1)


def _extract_views(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
    word_hashes, word_offsets = batches.hash_words(texts)
    has_no_words = np.diff(word_offsets) == 0
    content = np.hstack(
        [_byte_ngram_features(texts), _repetition_features(word_hashes, word_offsets)]
    )
    page = np.hstack(
        [
            *map(_hashed_one_hot, metadata, METADATA_BUCKETS.values()),
            _layout_features(texts),
        ]
    )
    quantized = [
        np.rint(255 * features).astype(np.uint8) for features in (content, page)
    ]
    arrays = [
        pa.array(list(map(bytes, rows)), pa.binary(), mask=has_no_words)
        for rows in quantized
    ]
    return pa.StructArray.from_arrays(arrays, list(VIEW_DIMENSIONS))


def _byte_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the relative frequencies of byte unigrams and hashed bigrams."""
    data, offsets = batches.utf8_bytes(texts)
    prev_bytes = np.append(np.uint16(0), data)
    prev_bytes[offsets] = 0
    bigram_buckets = (
        (prev_bytes[:-1] << 8 | data) * np.uint16(batches.GOLDEN_GAMMA >> 48)
    ) >> (16 - _PAIR_BITS)
    text_idx = batches.parent_indices(offsets)
    counts = []
    for buckets, n_buckets in (
        (_BYTE_TO_BUCKET[data], _CHARACTER_SLOTS),
        (bigram_buckets, 1 << _PAIR_BITS),
    ):
        flat_counts = np.bincount(
            text_idx * n_buckets + buckets, minlength=len(texts) * n_buckets
        )
        counts.append(flat_counts.reshape(-1, n_buckets))
    return np.sqrt(np.hstack(counts) / np.maximum(np.diff(offsets), 1)[:, None])


def _repetition_features(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fractions of consecutive duplicate words, duplicate words and duplicate trigrams."""
    text_idx = batches.parent_indices(offsets)
    positions = batches.places(offsets)
    unigrams = batches.mix64(word_hashes + text_idx.view(np.uint64))
    trigrams = (
        unigrams
        + 3 * np.roll(unigrams, 1) * (positions > 0)
        + 5 * np.roll(unigrams, 2) * (positions > 1)
    )
    # Put the text index in the high bits so that sorting only reorders words within each text.
    high_bits = text_idx.view(np.uint64) << 40
    sequences = (
        unigrams,
        np.sort(high_bits | unigrams >> 24),
        np.sort(high_bits | trigrams >> 24),
    )
    duplicate_counts = [
        np.bincount(text_idx[1:], ids[1:] == ids[:-1], len(offsets) - 1)
        for ids in sequences
    ]
    return np.transpose(duplicate_counts / np.maximum(np.diff(offsets), 1))


def _hashed_one_hot(values: pa.Array, slots: int) -> np.ndarray:
    return np.eye(slots)[
        [zlib.crc32(value.encode()) % slots for value in values.to_pylist()]
    ]


def _layout_features(texts: pa.Array) -> np.ndarray:
    """Compute page size and ratio features that don't depend on which characters the page uses.

    Each metric gets a piecewise linear encoding, so a linear model can fit nonlinear effects.
    """
    data, offsets = batches.utf8_bytes(texts)
    starts, ends, word_offsets = batches.word_spans(data, offsets)
    text_idx = batches.parent_indices(word_offsets)
    word_counts = np.maximum(np.diff(word_offsets), 1)
    mean_word_len, mean_sq_word_len = (
        np.bincount(text_idx, (ends - starts) ** p, len(texts)) / word_counts
        for p in (1, 2)
    )
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    sizes = np.diff(offsets) + 1
    line_counts = np.int64([page.count(b"\n") + 1 for page in raw_texts])
    distinct_line_counts = np.int64([len(set(page.split(b"\n"))) for page in raw_texts])
    codec = pa.Codec("lz4_raw")
    compressed_sizes = np.int64([len(codec.compress(page)) for page in raw_texts])
    metrics = [
        np.log2(sizes),
        2 * np.log2(line_counts),
        np.log2(sizes / line_counts),
        mean_word_len,
        2 * np.sqrt(np.maximum(mean_sq_word_len - mean_word_len**2, 0)),
        _STEPS * distinct_line_counts / line_counts,
        _STEPS * compressed_sizes / sizes,
    ]
    return np.hstack(
        [np.clip(metric[:, None] - np.arange(_STEPS), 0, 1) for metric in metrics]
    )
