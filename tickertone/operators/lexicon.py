"""The sentiment lexicon for all rule-based scoring, with map-based and join-based term lookups."""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from tickertone.functions.numbers import is_finite
from tickertone.operators.keyed import last_per_key, lookup_join
from tickertone.operators.records import create_constant_rows
from tickertone.schemas import TEXT

# Finance terms and their valences on the lexicon's scale of -4 to 4, in descending order.
FINANCE_TERMS = {
    "raised guidance": 3.2,
    "raises guidance": 3.2,
    "beat estimates": 3.0,
    "beat expectations": 3.0,
    "beats estimates": 3.0,
    "record profit": 3.0,
    "record revenue": 3.0,
    "soars": 2.6,
    "bullish": 2.5,
    "surges": 2.4,
    "upgrade": 2.2,
    "upgraded": 2.2,
    "rally": 2.0,
    "short squeeze": 2.0,
    "buyback": 1.8,
    "acquisition": 1.2,
    "merger": 1.0,
    "antitrust": -1.6,
    "lawsuit": -1.8,
    "recall": -2.0,
    "downgrade": -2.2,
    "downgraded": -2.2,
    "sell-off": -2.3,
    "selloff": -2.3,
    "layoffs": -2.4,
    "bearish": -2.5,
    "plunge": -2.8,
    "plunges": -2.8,
    "default": -3.0,
    "missed estimates": -3.0,
    "misses estimates": -3.0,
    "guidance cut": -3.2,
    "fraud": -3.4,
    "bankruptcy": -3.6,
}

# A lexicon within both limits is inlined in the query plan as a literal. A larger one is joined.
MAX_INLINE_TERMS = 50_000
MAX_INLINE_BYTES = 16 << 20

_TERMS_PER_BUCKET = 8

# Adds a column of valences for a column of terms. Called as (rows, terms_col, valences_col).
TermLookup = Callable[[DataFrame, str, str], DataFrame]


class MicroBatchRequiredError(ValueError):
    """Raised when an operation regroups rows and so must run per micro-batch on a stream."""


def build_finance_lexicon(spark: SparkSession) -> DataFrame:
    """Return the finance terms as a DataFrame of `term` and `valence`."""
    entries = F.from_json(F.lit(json.dumps(FINANCE_TERMS)), "map<string,double>")
    return create_constant_rows(spark, F.explode(entries).alias("term", "valence"))


def merge_lexicons(base: DataFrame) -> DataFrame:
    """Return each term's `valence` and `origin`. Finance terms override the last valid base entry."""
    base_entries = _filter_valid_entries(base).withColumn("overrides", F.lit(False))
    finance_entries = build_finance_lexicon(base.sparkSession).withColumn(
        "overrides", F.lit(True)
    )
    combined = base_entries.unionByName(finance_entries, allowMissingColumns=True)
    origin = F.when(F.col("overrides"), "finance").otherwise("base")
    deduplicated = last_per_key(combined, ["term"], ["overrides", "line_no"])
    return deduplicated.select("term", "valence", origin.alias("origin"))


def extend_lexicon(lexicon: DataFrame, extra_terms: DataFrame) -> DataFrame:
    """Add the `extra_terms` missing from a merged `lexicon`, with origin "learned"."""
    candidates = (
        _filter_valid_entries(extra_terms)
        .groupBy("term")
        .agg(F.avg("valence").alias("valence"))
    )
    new_terms = candidates.join(lexicon, "term", "left_anti")
    return lexicon.unionByName(new_terms.withColumn("origin", F.lit("learned")))


def _filter_valid_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("term").isNotNull() & is_finite("valence"))


def build_term_lookup(
    lexicon: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS
) -> TermLookup:
    """Choose a map or join lookup by `lexicon` size. `valence` may hold one number or several."""

    def collect_entries(max_term_bytes: int) -> list[Row]:
        term_bytes = F.octet_length("term")
        term = F.when(term_bytes <= max_term_bytes, F.col("term")).alias("term")
        return lexicon.select(F.hash("term"), term, "valence", term_bytes).take(
            max_inline_terms + 1
        )

    # Cap the term length so the first collect stays within the byte limit. Terms rarely exceed it.
    entries = collect_entries(MAX_INLINE_BYTES // (max_inline_terms + 1))
    if (
        len(entries) > max_inline_terms
        or sum(entry[-1] for entry in entries) > MAX_INLINE_BYTES
    ):
        return partial(_lookup_with_join, lexicon)
    if any(entry["term"] is None for entry in entries):
        entries = collect_entries(MAX_INLINE_BYTES)
    return partial(_lookup_with_map, entries, lexicon.schema["valence"].dataType)


def _lookup_with_map(
    entries: list[Row],
    kind: DataType,
    rows: DataFrame,
    terms_col: str,
    valences_col: str,
) -> DataFrame:
    """Look up terms in inlined maps, with no shuffle and no state.

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps.
    """
    mask = (1 << (len(entries) // _TERMS_PER_BUCKET).bit_length()) - 1
    buckets = [{} for _ in range(mask + 1)]
    for term_hash, term, valence, _ in entries:
        buckets[term_hash & mask][term] = valence
    hash_table = F.from_json(F.lit(json.dumps(buckets)), ArrayType(MapType(TEXT, kind)))
    valences = F.transform(
        terms_col, lambda term: hash_table[F.hash(term).bitwiseAND(mask)][term]
    )
    return rows.withColumn(valences_col, valences)


def _lookup_with_join(
    lexicon: DataFrame, rows: DataFrame, terms_col: str, valences_col: str
) -> DataFrame:
    """Look up terms with a join, once per distinct text. Supports a lexicon of any size."""
    if rows.isStreaming:
        raise MicroBatchRequiredError(
            "a joined lexicon scores a stream only batch by batch"
        )
    keyed = rows.withColumn("_text", F.sha2(F.to_json(terms_col), 256))
    exploded_terms = (
        keyed.select("_text", terms_col)
        .dropDuplicates(["_text"])
        .select("_text", F.posexplode(terms_col).alias("pos", "term"))
    )
    valences_by_text = (
        lookup_join(exploded_terms, lexicon.select("term", "valence"), ["term"])
        .groupBy("_text")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "valence")))["valence"].alias(
                "_found"
            )
        )
    )
    valences = F.coalesce("_found", F.array())
    return lookup_join(keyed, valences_by_text, ["_text"]).select(
        *rows.columns, valences.alias(valences_col)
    )
