"""SentencePiece encoding by unigram Viterbi search (Kudo, 2018), and decoding.

Text is segmented into the vocabulary pieces that maximize the total log score. Out-of-vocabulary
characters fall back to byte pieces. Text is not normalized, so an encode/decode round trip is
lossless. Each row is processed independently, so there is no shuffle.
"""

import os
from collections.abc import Container, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickertone.llm import batches
from tickertone.llm.double_array import DoubleArrayTrie

# SentencePiece's space symbol, and its unknown-token penalty relative to the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_UNKNOWN_ID = -1
_REPLACEMENT_BYTES = "�".encode()


class Vocabulary:
    """A model's pieces and their log scores, indexed by id. Must include all 256 byte pieces.

    `special` holds the ids of special tokens, such as `<s>`, which never match text and decode to
    the empty string.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        scores: Sequence[float],
        special: Container[int] = (),
    ):
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_id not in special
        }
        byte_ids = [piece_to_id.pop(f"<0x{byte:02X}>", None) for byte in range(256)]
        if None in byte_ids:
            raise ValueError("the vocabulary lacks the byte pieces <0x00> to <0xFF>")
        surface_to_id = {
            piece.replace(SPACE_MARKER, " ").encode(): i
            for piece, i in piece_to_id.items()
        }
        self._trie = DoubleArrayTrie(surface_to_id)
        self._byte_ids = np.int32(byte_ids)
        min_score = min(
            (scores[piece_id] for piece_id in piece_to_id.values()), default=0.0
        )
        self._scores = np.append(scores, min_score - UNKNOWN_PENALTY)

        id_to_surface = {
            piece_id: surface for surface, piece_id in surface_to_id.items()
        }
        id_to_surface |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        surfaces = [id_to_surface.get(piece_id, b"") for piece_id in range(len(pieces))]
        self._surfaces = pa.array([*surfaces, _REPLACEMENT_BYTES], pa.large_binary())

        # Mark the adjacent byte pairs that can occur within a single piece or character.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for pair in {
            pair for key in surface_to_id for pair in zip(key, key[1:], strict=False)
        }:
            self._joined[pair] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids.

        Texts are split into segments, mostly words, at byte boundaries that no piece can span.
        Segments are deduplicated so that each is searched only once.
        """
        data, offsets = batches.utf8_bytes(texts.fill_null(""))
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + batches.lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        unique_segments = segments.dictionary
        encoded_chunks = [
            self._search(unique_segments[chunk])
            for chunk in batches.chunks(unique_segments)
        ]
        encoded = pa.concat_arrays(encoded_chunks).take(segments.indices)
        id_offsets = encoded.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(
            id_offsets, encoded.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        invalid_id = len(self._surfaces) - 1
        flat_ids = ids.flatten().fill_null(invalid_id).to_numpy()
        surfaces = self._surfaces.take(
            np.where((flat_ids < 0) | (flat_ids > invalid_id), invalid_id, flat_ids)
        )
        offsets = batches.lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        )
        joined = pc.binary_join(
            batches.to_list_array(surfaces, offsets), pa.scalar(b"", surfaces.type)
        )
        texts = [
            raw.removeprefix(b" ").decode(errors="replace")
            for raw in joined.to_pylist()
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    def _search(self, segments: pa.Array) -> pa.ListArray:
        data, offsets = batches.utf8_bytes(segments)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)).astype(
            np.int32
        )
        char_starts = char_offsets[:-1]
        known_edges = self._trie.matches(
            data, char_starts, offsets[1:][batches.parent_indices(offsets)[char_starts]]
        )
        unknown_edges = [
            char_starts,
            char_offsets[1:],
            np.full_like(char_starts, _UNKNOWN_ID),
        ]
        starts, ends, ids = np.hstack([known_edges, unknown_edges])
        path = viterbi_paths(starts, ends, self._scores[ids], offsets)

        # Give each byte its piece's id, then emit only the first byte of a piece and unknown bytes.
        ids_per_byte = np.repeat(ids[path], (ends - starts)[path])
        emit_mask = ids_per_byte == _UNKNOWN_ID
        ids_per_byte[emit_mask] = self._byte_ids[data[emit_mask]]
        emit_mask[starts[path]] = True
        return batches.to_list_array(
            ids_per_byte[emit_mask], batches.lengths_to_offsets(emit_mask)[offsets]
        )


def viterbi_paths(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the ordered edge indices of the best path through each lattice delimited by `offsets`.

    The search is vectorized across lattices, one position at a time. Ties at a position are broken
    in favour of the longest last edge.
    """
    local_positions = batches.places(offsets)
    local_positions = local_positions.astype(
        np.min_scalar_type(local_positions.max(initial=0))
    )
    steps = local_positions[ends - 1]
    # No edge ends at position 0, so it serves as the start of every lattice.
    origins = np.where(local_positions[starts] == 0, 0, starts)
    best_scores = np.full(offsets[-1] + 1, -np.inf)
    best_scores[0] = 0.0
    sort_idx = np.argsort(steps, kind="stable")
    step_offsets = batches.lengths_to_offsets(np.bincount(steps))
    for step in map(slice, step_offsets, step_offsets[1:]):
        edges = sort_idx[step]
        np.maximum.at(
            best_scores, ends[edges], best_scores[origins[edges]] + scores[edges]
        )

    best_edges = np.flatnonzero(best_scores[origins] + scores == best_scores[ends])
    backpointers = np.full(len(best_scores), np.iinfo(np.int64).max)
    np.minimum.at(
        backpointers,
        ends[best_edges],
        starts[best_edges] * np.int64(len(starts)) + best_edges,
    )
    on_path = np.zeros(len(best_scores), bool)
    positions = offsets[1:]
    while len(positions := positions[positions > 0]):
        on_path[positions] = True
        positions = origins[backpointers[positions] % len(starts)]
    return backpointers[on_path] % max(len(starts), 1)


def read_vocabulary(path: str | os.PathLike) -> Vocabulary:
    """Load the vocabulary from a local SentencePiece model file. Executors don't need the file.

    The scores of a BPE model are also treated as log scores. The resulting ids are valid for that
    model and decode to the same text, but may differ from those its merge rules would produce.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=os.fspath(path))
    ids = list(range(model.get_piece_size()))
    special_ids = {
        i
        for i in ids
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    }
    return Vocabulary(model.id_to_piece(ids), model.get_score(ids), special_ids)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as piece ids, prepending a space marker as SentencePiece does.

    Returns null for null input and an empty array for empty text. Special token names are treated
    as plain text. A literal space marker is encoded as bytes so that it doesn't decode to a space.
    """
    valid_text = F.make_valid_utf8(text)
    chunk_bytes = batches.BATCH_BYTES // 2
    return batches.map_texts(
        vocabulary.encode, "array<int>", valid_text, chunk_bytes=chunk_bytes
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text, converting space markers to spaces and dropping the leading one.

    Returns null for null input. Null ids, out-of-range ids and invalid UTF-8 decode to U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decode_udf(ids)
