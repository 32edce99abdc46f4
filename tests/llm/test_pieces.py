"""Tests for unigram encoding and decoding, using exhaustive search and SentencePiece as references."""

import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tickertone.llm import jobs, pieces
from tickertone.llm.double_array import DoubleArrayTrie

BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]

# Appending these bytes to a model file sets the model type in its trainer spec to unigram.
UNIGRAM_TRAINER_SPEC = bytes([0x12, 2, 0x18, 1])


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_standard_vocabulary()


@given(st.sets(st.binary(min_size=1, max_size=3), max_size=60), st.randoms())
@settings(deadline=None, max_examples=50)
def test_trie_matches_brute_force_key_search(keys, rng):
    entries = {key: index for index, key in enumerate(sorted(keys))}
    data = b"".join(rng.choices([*entries, b"\0", b"\xff"], k=20))
    starts = np.arange(len(data))
    actual = DoubleArrayTrie(entries).matches(
        np.frombuffer(data, np.uint8), starts, np.full_like(starts, len(data))
    )
    expected = [
        (i, i + len(k), entries[k])
        for k in keys
        for i in starts
        if data.startswith(k, i)
    ]
    assert sorted(map(tuple, actual.T.tolist())) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_encode_selects_highest_scoring_segmentation(seed):
    rng = random.Random(seed)
    random_pieces = {
        "".join(rng.choices("ab▁é", k=rng.randint(1, 4))) for _ in range(40)
    }
    scores = {
        piece: -rng.randint(1, 9) for piece in sorted(random_pieces | set("ab▁é"))
    }
    all_pieces = [*BYTE_PIECES, *scores]
    vocabulary = pieces.Vocabulary(all_pieces, [0] * 256 + list(scores.values()))

    def iter_segmentation_scores(text):
        if not text:
            yield 0
        for piece in filter(text.startswith, scores):
            yield from (
                scores[piece] + suffix_score
                for suffix_score in iter_segmentation_scores(text[len(piece) :])
            )

    texts = ["".join(rng.choices("ab é", k=rng.randint(1, 11))) for _ in range(60)]
    for text, ids in zip(
        texts, vocabulary.encode(pa.array(texts)).to_pylist(), strict=True
    ):
        normalized = f" {text}".replace(" ", "▁")
        assert "".join(all_pieces[token_id] for token_id in ids) == normalized
        assert sum(scores[all_pieces[token_id]] for token_id in ids) == max(
            iter_segmentation_scores(normalized)
        )


def test_token_ids_match_sentencepiece_in_unigram_mode(tmp_path):
    model = Path(
        os.environ[jobs.TOKENIZER_DIR_ENV_VAR], jobs.TOKENIZER_FILE
    ).read_bytes()
    # SentencePiece sums in single precision, so other scores would be lost to rounding next to -1e9.
    model = (
        model.replace(struct.pack("<f", -1e9), struct.pack("<f", -20_000))
        + UNIGRAM_TRAINER_SPEC
    )
    (tmp_path / "unigram.model").write_bytes(model)
    texts = [generate_text(seed, 10) for seed in range(300)] + [
        "a\n\tb",
        "  a🦜   b ",
        "the\x00end",
        "",
    ]
    actual = pieces.read_vocabulary(tmp_path / "unigram.model").encode(pa.array(texts))
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert actual.to_pylist() == reference_tokenizer.encode(texts)


@given(st.lists(st.none() | st.text() | st.text(" ▁\n<s>0x41"), max_size=5))
@settings(deadline=None)
def test_encode_decode_round_trip(vocabulary, texts):
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_edge_case_rows_round_trip_in_spark(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "<s>"),
        (5, generate_text(1, 100_000)),
        (6, "a" * 20_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows + rows[:3]))
    tokens = jobs.with_tokens(docs, vocabulary).toArrow()
    assert tokens["round_trips"].to_pylist() == [True] * 9
    ids_by_doc = dict(
        zip(tokens["doc_id"].to_pylist(), tokens["token_ids"].to_pylist(), strict=True)
    )
    assert ids_by_doc[1] is None and ids_by_doc[2] == [] and 1 not in ids_by_doc[None]
    assert collect_sorted_rows(jobs.with_tokens(docs.limit(0), vocabulary)) == []


def test_decode_handles_special_and_invalid_token_ids(spark):
    vocabulary = pieces.Vocabulary(
        [*BYTE_PIECES, "<s>", "▁hi"], [0] * 258, special={256}
    )
    id_lists = [[256, 257, 257], [257, -1, 999, None], [0xC3, 0xA9, 0xC3], [], None]
    df = make_df(spark, "doc_id int, ids array<int>", enumerate(id_lists))
    texts = collect_by_doc_id(
        df.withColumn("text", pieces.decode("ids", vocabulary)), "text"
    )
    assert texts == {0: "hi hi", 1: "hi���", 2: "é�", 3: "", 4: None}


def test_vocabulary_requires_byte_pieces():
    with pytest.raises(ValueError, match="byte pieces"):
        pieces.Vocabulary(["a"], [0.0])
