"""Built-in Python text models for `ModelScorer`: a word lookup table and a pretrained network."""

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions import sentiment, text
from tickertone.functions.numbers import EPSILON
from tickertone.operators.lexicon import build_term_lookup
from tickertone.operators.scoring import ModelScorer, Scorer

MAX_WORD_TABLE_BYTES = 64 << 20

_WORD_PATTERN = "[A-Za-z]+"

# Memory overhead per Python dict entry, excluding the key's text.
_ENTRY_BYTES = 120

# Score contribution of each class name commonly used by sentiment models.
_CLASS_SIGNS = {
    "positive": 1.0,
    "bullish": 1.0,
    "neutral": 0.0,
    "negative": -1.0,
    "bearish": -1.0,
}

# Maps each supported ONNX input name to its attribute on the tokenizer's output.
_NETWORK_INPUTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def word_table_scorer(
    lexicon: DataFrame, max_bytes: int = MAX_WORD_TABLE_BYTES
) -> Scorer:
    """Build a baseline scorer: the mean valence of a text's known ASCII words, scaled to [-1, 1].

    Tables up to `max_bytes` are broadcast to the Python workers. Larger tables fall back to a join.
    """
    words = lexicon.filter(F.col("term").rlike(r"\A[a-z]+\z")).select("term", "valence")
    estimated_bytes = (
        words.agg(F.sum(F.octet_length("term") + _ENTRY_BYTES)).first()[0] or 0
    )
    if estimated_bytes > max_bytes:
        return _JoinWordTableScorer(words)
    broadcast_valences = lexicon.sparkSession.sparkContext.broadcast(
        dict(words.collect())
    )

    def load_model() -> Callable[[str], float]:
        valences = broadcast_valences.value
        find_words = re.compile(_WORD_PATTERN).findall

        def predict(line: str) -> float:
            scores = [
                valences[w] / 4
                for w in map(str.lower, find_words(line))
                if w in valences
            ]
            mean = sum(scores) / len(scores) if scores else 0.0
            return mean if abs(mean) > EPSILON else 0.0

        return predict

    return ModelScorer(load_model)


class _JoinWordTableScorer:
    def __init__(self, words: DataFrame):
        self._look_up = build_term_lookup(words, max_inline_terms=0)

    def score(
        self, df: DataFrame, text_col: str, score_col: str = "compound"
    ) -> DataFrame:
        words = F.regexp_extract_all(
            F.coalesce(text_col, F.lit("")), F.lit(_WORD_PATTERN), 0
        )
        valences_df = self._look_up(
            df.withColumn("_words", text.lowercase_tokens(words)), "_words", "_all"
        )
        matched_valences = F.array_compact("_all")
        mean = F.try_divide(
            sentiment.total(matched_valences), F.size(matched_valences) * 4
        )
        score = F.when(F.abs(mean) > EPSILON, mean).otherwise(0.0)
        return valences_df.select(*df.columns, score.alias(score_col))


def transformer_model(
    spark: SparkSession, model_dir: str, max_tokens: int = 512, batch_size: int = 32
) -> Callable[[], Callable[[list[str]], np.ndarray]]:
    """Return a loader for a batched pretrained classifier that scores P(positive) - P(negative).

    `model_dir` must contain `model.onnx`, `tokenizer.json` and a `config.json` with class names in
    `id2label`; Spark copies it to each executor once. Texts longer than `max_tokens` are scored in
    chunks, weighted by length. Workers need the `onnxruntime` and `tokenizers` packages.
    """
    spark.sparkContext.addFile(model_dir, recursive=True)
    dir_name = model_dir.rstrip("/").rpartition("/")[2]

    def load_model() -> Callable[[list[str]], np.ndarray]:
        import onnxruntime
        from tokenizers import Tokenizer

        local_dir = Path(SparkFiles.get(dir_name))
        id2label = json.loads((local_dir / "config.json").read_text())["id2label"]
        signs = np.array(
            [_CLASS_SIGNS[id2label[str(n)].lower()] for n in range(len(id2label))]
        )
        tokenizer = Tokenizer.from_file(str(local_dir / "tokenizer.json"))
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_tokens)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        onnx_session = onnxruntime.InferenceSession(
            str(local_dir / "model.onnx"), options
        )
        input_fields = {
            arg.name: _NETWORK_INPUTS[arg.name] for arg in onnx_session.get_inputs()
        }

        def score_chunks(chunks: tuple) -> np.ndarray:
            for chunk in chunks:
                chunk.pad(len(chunks[-1]))
            input_feed = {
                name: np.array(
                    [getattr(chunk, field) for chunk in chunks], dtype=np.int64
                )
                for name, field in input_fields.items()
            }
            logits = onnx_session.run(None, input_feed)[0].astype(np.float64)
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            return exp_logits @ signs / exp_logits.sum(axis=1)

        def predict(texts: list[str]) -> np.ndarray:
            chunks = [
                (len(chunk), row_index, chunk)
                for row_index, encoding in enumerate(map(tokenizer.encode, texts))
                for chunk in (encoding, *encoding.overflowing)
                if len(chunk) and texts[row_index].strip()
            ]
            # Batch chunks of similar length together to minimize padding.
            chunks.sort(key=lambda entry: entry[0])
            weighted_sums = np.zeros(len(texts))
            weights = np.zeros(len(texts))
            for start in range(0, len(chunks), batch_size):
                lengths, row_indices, batch = zip(
                    *chunks[start : start + batch_size], strict=True
                )
                np.add.at(
                    weighted_sums, list(row_indices), score_chunks(batch) * lengths
                )
                np.add.at(weights, list(row_indices), lengths)
            return weighted_sums / np.maximum(weights, 1)

        return predict

    return load_model
