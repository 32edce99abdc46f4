"""Text scoring with prediction by partial matching (Cleary and Witten, 1984; Moffat, 1990).

Each byte, and the end-of-text symbol, is predicted from the longest context it followed in
training. Each longer observed context contributes an escape probability weighted by its number of
distinct successors (method C), and those successors are excluded from the shorter contexts.

The context trie is a DataFrame, so it need not fit on one machine. An edge (a context and its next
symbol) is packed into a long, with the symbol in the lowest byte and earlier bytes above it. A
right shift gives its context, and a bit mask gives the same symbol's edge in the parent context.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm import batches, terms
from tickertone.llm.rows import unpack_columns, pack_non_text_columns
from tickertone.operators.keyed import lookup_join
from tickertone.session import materialize

ORDER = 4
MAX_ORDER = 6
ALPHABET_SIZE = 256

# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text symbol.
BOUNDARY_SYMBOL = 0xFF


@dataclass(frozen=True)
class PpmModel:
    """A byte-level PPM language model.

    `counts` holds the `count` of each `term`, an edge from a context of `order` bytes. It is a
    regular DataFrame, so it can be saved and used to rebuild the model to score other corpora.
    With `fold_case`, ASCII letters are lowercased.
    """

    counts: DataFrame
    order: int = ORDER
    fold_case: bool = False

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = ORDER, fold_case: bool = False
    ) -> "PpmModel":
        """Count all byte n-grams in `text`. Null is treated as empty; duplicate rows all count."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
        counts = terms.count_terms(docs, _make_splitter(order, fold_case))
        return cls(materialize(counts), order, fold_case)

    def score(
        self, docs: DataFrame, common_terms: int = terms.MAX_COMMON_TERMS
    ) -> DataFrame:
        """Replace `text` with its log10 probability, `score`, and its `bits_per_byte`.

        The end-of-text symbol counts as a byte, so null or empty text is scored on that alone. An
        untrained model assigns 8 bits per byte. Other columns are kept unless they share a name
        with an output column. `common_terms` limits the broadcast size and doesn't affect results.
        """
        log_prob = F.log10(F.col("count") / _context_mass()).alias("score")
        frequent_terms = terms.most_common(self.counts, common_terms)
        common_scores = self.counts.select("term", log_prob).join(
            frequent_terms, "term", "left_semi"
        )
        totals = terms.sum_over_terms(
            pack_non_text_columns(docs),
            _make_splitter(self.order, self.fold_case),
            common_scores,
            self._with_scores,
        )
        bits_per_byte = -F.col("score") / F.log10(F.lit(2.0)) / F.col("n_terms")
        return unpack_columns(totals, score=F.col("score"), bits_per_byte=bits_per_byte)

    def probabilities(self, edges: DataFrame) -> DataFrame:
        """Return the conditional `probability` of each `term` in `edges` or in the model.

        The trie is traversed level by level from the root. A context has at most 256 edges and an
        edge has at most 256 children, so no step has a hot key.
        """
        orders = range(self.order + 1)
        suffixes = F.posexplode(F.array(*map(_suffix, orders))).alias("order", "term")
        trie = materialize(
            self.counts.unionByName(
                edges.select("term", F.lit(0).alias("count")).distinct()
            )
            .select(suffixes, "count")
            .groupBy("order", "term")
            .agg(F.sum("count").alias("count"))
        )
        uniform_prior = _edge_struct(
            F.lit(1), F.lit(ALPHABET_SIZE), F.lit(1 / ALPHABET_SIZE)
        )
        level = _compute_edge_probabilities(
            trie.filter(F.col("order") == 0).withColumn("parent", uniform_prior)
        )
        for order in orders[1:]:
            child_edges = trie.filter(F.col("order") == order).withColumn(
                "suffix", _suffix(order - 1)
            )
            level = _compute_edge_probabilities(
                child_edges.join(level.toDF("suffix", "parent"), "suffix")
            )
        return level.select("term", "edge.probability")

    def _with_scores(self, edges: DataFrame) -> DataFrame:
        scores = self.probabilities(edges).select(
            "term", F.log10("probability").alias("score")
        )
        return lookup_join(edges, scores, ["term"], "inner")


def _suffix(order: int) -> Column:
    return F.col("term").bitwiseAND(ALPHABET_SIZE ** (order + 1) - 1)


def _sum_over_successors(value: Column) -> Column:
    """Sum `value` over the symbols observed in this edge's context during training."""
    context_window = Window.partitionBy(F.shiftright("term", 8))
    return F.sum(F.when(F.col("count") > 0, value).otherwise(0)).over(context_window)


def _context_mass() -> Column:
    """Return the context's normalizer: its total count plus one escape per distinct successor."""
    return _sum_over_successors(F.col("count") + 1)


def _edge_struct(count: Column, mass: Column, probability: Column) -> Column:
    return F.struct(
        count.alias("count"), mass.alias("mass"), probability.alias("probability")
    )


def _compute_edge_probabilities(edges: DataFrame) -> DataFrame:
    """Compute the `edge` struct for each `term` in a trie level from its `count` and `parent`."""
    count = F.col("count")
    parent = F.col("parent")
    mass = _context_mass()
    remaining_fraction = (
        parent["mass"] - _sum_over_successors(parent["count"])
    ) / parent["mass"]
    backoff_weight = F.when(
        mass > 0, _sum_over_successors(F.lit(1)) / mass / remaining_fraction
    ).otherwise(1.0)
    probability = F.when(count > 0, count / mass).otherwise(
        backoff_weight * parent["probability"]
    )
    return edges.select("term", _edge_struct(count, mass, probability).alias("edge"))


def _make_splitter(order: int, fold_case: bool) -> terms.Splitter:
    def split(texts: pa.Array) -> pa.ListArray:
        return _extract_ngrams(pc.ascii_lower(texts) if fold_case else texts, order)

    return terms.Splitter(split, "long", batches.BATCH_BYTES // 4)


def _extract_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    """Pack each byte and end-of-text symbol into a long with the preceding `order` bytes."""
    boundary = bytes([BOUNDARY_SYMBOL])
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    offsets = batches.lengths_to_offsets(
        np.int64([len(text) + 1 for text in raw_texts])
    )
    edges = np.empty(offsets[-1], np.uint64)
    for start, text in zip(offsets.tolist(), raw_texts, strict=False):
        padded = boundary * order + text + boundary + bytes(7)
        size = len(text) + 1
        edges[start : start + size] = np.ndarray(size, ">u8", padded, strides=1)
    edges >>= 8 * (7 - order)
    return batches.to_list_array(edges.view(np.int64), offsets)
