"""A smoothed unigram language model, used as a baseline for more complex models."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm import batches, terms
from tickertone.llm.rows import unpack_columns, pack_non_text_columns
from tickertone.operators.keyed import lookup_join
from tickertone.session import materialize

SMOOTHING = 0.1

# End-of-text token. It cannot collide with a word, because words are ASCII-lowercased.
END = "END"


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model. `counts` has the `count` per `term`: an ASCII-lowercased word or `END`."""

    counts: DataFrame
    smoothing: float = SMOOTHING

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = SMOOTHING) -> "UnigramModel":
        """Count all tokens in `text`. Null is treated as empty, and rows are not deduplicated."""
        return cls(materialize(terms.count_terms(docs, _TOKEN_SPLITTER)), smoothing)

    def score(
        self, docs: DataFrame, max_common_terms: int = terms.MAX_COMMON_TERMS
    ) -> DataFrame:
        """Score each `text`, adding `n_tokens`, `n_known`, `train_tokens` and `base_score`.

        The score is the text's log10 probability, with `smoothing` added to the count of each known
        token and of a single unknown token. A null or empty text consists of just the `END` token.
        Other columns are preserved, unless an output column has the same name.
        """
        total_tokens, vocab_size = self.counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        count = F.zeroifnull("count")
        smoothed_total = total_tokens + self.smoothing * (vocab_size + 1)
        values = {
            "known": (count > 0).cast("double"),
            "score": F.log10((count + self.smoothing) / smoothed_total),
        }

        def with_values(tokens: DataFrame) -> DataFrame:
            return lookup_join(tokens, self.counts, ["term"]).withColumns(values)

        common_terms = (
            terms.most_common(self.counts, max_common_terms)
            .withColumns(values)
            .drop("count")
        )
        return unpack_columns(
            terms.sum_over_terms(
                pack_non_text_columns(docs), _TOKEN_SPLITTER, common_terms, with_values
            ),
            n_tokens=F.col("n_terms"),
            n_known=F.col("known").cast("long"),
            train_tokens=F.lit(total_tokens).cast("long"),
            base_score=F.col("score"),
        )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    with_end_token = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(with_end_token))


_TOKEN_SPLITTER = terms.Splitter(_tokenize, "string", batches.BATCH_BYTES)
