"""Word-level Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

A k-mer is a shingle of `words` consecutive lowercase words; a shorter or empty text is a single
k-mer. The similarity of two texts is 1 minus the edit distance between their k-mer sequences,
normalized by the longer length. Unlike set similarity, it drops when passages move or repeat.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tickertone.llm import batches
from tickertone.llm.alignment import edit_distances
from tickertone.llm.rows import sanitize_text

# Absorbs floating-point error when rounding a product such as 0.8 * 5 to an integer.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class OrderMinHash:
    """Locality-sensitive hashing for near duplicates, with a similarity of at least `threshold`.

    Each of the `tables` samples the `picks` k-mers with the smallest hashes, kept in text order.
    Texts with similarity s collide in a table with probability about (s / (2 - s)) ** picks or
    more, so the defaults miss 2 in 10,000 pairs exactly at the threshold, and very few above it.
    """

    words: int = 5
    threshold: float = 0.8
    picks: int = 3
    tables: int = 24
    seed: int = 0

    def buckets(self, text: Column | str) -> Column:
        """Return the text's bucket id in each hash table. Ids are distinct across tables."""
        sanitized = sanitize_text(text)
        chunk_bytes = 2 * batches.CHUNK_BYTES
        return batches.map_texts(
            self._buckets, "array<long>", sanitized, chunk_bytes=chunk_bytes
        )

    def labelled_kmers(self, text: Column | str) -> Column:
        """Hash each k-mer of the text together with its occurrence index."""
        return batches.map_texts(
            self._labelled_lists, "array<long>", sanitize_text(text)
        )

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Return the similarity of two texts by banded alignment, or null if below the threshold."""
        texts = (sanitize_text(left), sanitize_text(right))
        chunk_bytes = 4 * batches.CHUNK_BYTES
        return batches.map_texts(
            self._similarities, "double", *texts, chunk_bytes=chunk_bytes
        )

    def _kmers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_hashes, word_offsets = batches.hash_words(texts)
        offsets = batches.lengths_to_offsets(
            np.maximum(np.diff(word_offsets) - self.words + 1, 1)
        )
        text_idx = batches.parent_indices(offsets)
        padded = np.insert(word_hashes, np.repeat(word_offsets[1:], self.words), 0)
        hashes = np.zeros(len(padded), np.uint64)
        for shift, multiplier in enumerate(batches.odd_hash_multipliers(self.words)):
            hashes[: len(hashes) - shift] += padded[shift:] * multiplier
        return (
            hashes[
                word_offsets[text_idx] + self.words * text_idx + batches.places(offsets)
            ],
            offsets,
        )

    def _labelled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        kmers, offsets = self._kmers(texts)
        salted_kmers = kmers + batches.mix64(
            batches.parent_indices(offsets).view(np.uint64)
        )
        sort_idx = np.argsort(salted_kmers, kind="stable")
        run_starts = np.flatnonzero(np.diff(salted_kmers[sort_idx])) + 1
        occurrences = np.empty(len(kmers), np.uint64)
        occurrences[sort_idx] = batches.places(
            np.concatenate([[0], run_starts, [len(kmers)]])
        )
        return batches.mix64(kmers + occurrences), offsets

    def _labelled_lists(self, texts: pa.Array) -> pa.Array:
        kmers, offsets = self._labelled(texts)
        return batches.to_list_array(kmers.view(np.int64), offsets)

    def _buckets(self, texts: pa.Array) -> pa.Array:
        kmers, offsets = self._labelled(texts)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Pack the position into the low bits of each hash, so the minimum also gives the argmin.
        positions = batches.places(offsets).view(np.uint64)
        position_mask = np.uint64((1 << 30) - 1)
        multipliers = batches.odd_hash_multipliers(self.tables, self.seed + 1)
        sample_idx = np.empty((self.picks, len(texts), self.tables), np.int64)
        for table, multiplier in enumerate(multipliers):
            hashes = (kmers * multiplier) & ~position_mask | positions
            for rank in range(self.picks):
                min_positions = (
                    np.minimum.reduceat(hashes, starts) & position_mask
                ).view(np.int64)
                sample_idx[rank, :, table] = starts + np.minimum(
                    min_positions, lengths - 1
                )
                hashes[sample_idx[rank, :, table]] = np.iinfo(np.uint64).max
        buckets = multipliers
        for sampled_kmers in kmers[np.sort(sample_idx, axis=0)]:
            buckets = batches.mix64(buckets + sampled_kmers)
        flat_buckets = buckets.ravel().view(np.int64)
        return batches.to_list_array(
            flat_buckets, self.tables * np.arange(len(offsets))
        )

    def _similarities(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        (a, a_offsets), (b, b_offsets) = self._kmers(left_texts), self._kmers(
            right_texts
        )
        max_lengths = np.maximum(np.diff(a_offsets), np.diff(b_offsets))
        max_distances = (
            (1 - self.threshold) * max_lengths + ROUNDING_TOLERANCE
        ).astype(np.int64)
        distances = edit_distances(a, a_offsets, b, b_offsets, max_distances)
        return pa.array(1 - distances / max_lengths, mask=distances > max_distances)
