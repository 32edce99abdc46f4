"""A random forest classifier that separates leaked secrets from false positives.

Its features are a candidate's length, character class transitions, dictionary word coverage, and
the words in its path and surrounding text. The trees are trained with Spark ML and then compiled
into a single SQL expression, so a scan runs entirely in Spark SQL, without Python workers.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.functions.columns import with_pushdown_barrier
from tickertone.llm.rows import bounded_sample, pack_columns, unpack_columns
from tickertone.llm.secret_candidates import find_candidates
from tickertone.session import materialize, get_working_dir

NUM_CONTEXT_WORDS = 3

# A word is a run of at most 30 letters. The placeholder sets the minimum length.
_WORD_PATTERN_TEMPLATE = r"(?<!\p{L})\p{L}{%d,30}+(?!\p{L})"

# Character classes and transitions whose relative frequencies are used as features.
_TRANSITION_PATTERNS = (
    r"\d",
    r"\p{Lu}",
    r"[^\p{L}\d]",
    r"\p{L}(?=\d)|\d(?=\p{L})",
    r"\p{Ll}(?=\p{Lu})|\p{Lu}(?=\p{Ll})",
    r"[\p{L}\d](?=[^\p{L}\d])",
    r"(.)(?=\1)",
)

_CONTEXT_FIELDS = "path", "before", "after"


@dataclass(frozen=True)
class SecretFeatures:
    """Feature extractor with a `dictionary` of common words and word `cues` per (field, label)."""

    dictionary: tuple[str, ...]
    cues: dict[tuple[str, bool], list[str]]

    def values(self) -> Column:
        """Build the feature array for a `find_candidates` row. Null fields are treated as empty."""
        candidate = F.coalesce("candidate", F.lit(""))
        length = F.greatest(F.length(candidate), F.lit(1))
        transitions = [
            F.regexp_count(candidate, F.lit(pattern)) / length
            for pattern in _TRANSITION_PATTERNS
        ]
        non_dictionary_text = F.regexp_replace(
            F.lower(candidate), _build_trie_regex(self.dictionary), ""
        )
        cue_counts = [
            F.size(
                F.array_intersect(
                    _extract_context_words(field), F.lit(words).cast("array<string>")
                )
            )
            for (field, _), words in sorted(self.cues.items())
        ]
        features = [
            length,
            *transitions,
            1 - F.length(non_dictionary_text) / length,
            *cue_counts,
        ]
        return F.array(*[feature.cast("double") for feature in features])


@dataclass(frozen=True)
class SecretForest:
    """A trained forest. `trees` are SQL expressions mapping `features` to a secret probability."""

    features: SecretFeatures
    trees: tuple[str, ...]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add or replace a column with each candidate's `probability` of being a secret."""
        packed = pack_columns(candidates, features=self.features.values())
        packed = packed.select("row", with_pushdown_barrier(features=F.col("features")))
        votes = F.aggregate(
            F.array(*map(F.expr, self.trees)), F.lit(0.0), lambda acc, x: acc + x
        )
        scored = packed.select("row", with_pushdown_barrier(votes=votes))
        return unpack_columns(scored, probability=F.col("votes") / len(self.trees))

    def scan(
        self, docs: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Return the candidates in `docs` that score at least `threshold`; see `find_candidates`.

        A finding has `doc_id`, `path`, `start`, `length` and `probability`. Its `preview` shows only
        the first few characters, so the report itself does not leak secrets.
        """
        scored = self.score(find_candidates(docs, path_col)).filter(
            F.col("probability") >= threshold
        )
        length = F.length("candidate")
        preview = F.left(
            "candidate", F.least(F.lit(4), F.floor(length / 4).cast("int"))
        )
        redacted_cols = length.alias("length"), preview.alias("preview")
        return scored.select("doc_id", "path", "start", *redacted_cols, "probability")


@dataclass(frozen=True)
class ForestTrainer:
    """Trains a forest on at most `max_findings` labelled findings, sampled by hash.

    `dictionary` defaults to the `dictionary_words` most frequent words in the context of those
    findings. Up to `cue_words` positive and `cue_words` negative cues are selected per field.
    """

    trees: int = 30
    depth: int = 8
    max_findings: int = 20_000
    dictionary: Sequence[str] = ()
    dictionary_words: int = 2_000
    cue_words: int = 30
    seed: int = 0

    def fit(self, findings: DataFrame) -> SecretForest:
        """Train on rows with the `find_candidates` schema plus an `is_secret` label.

        Unlabelled and duplicate rows are dropped. With no labelled findings, nothing is known to be
        harmless, so the forest classifies every candidate as a secret.
        """
        label = F.col("is_secret").cast("boolean").alias("is_secret")
        labelled = findings.select("candidate", *_CONTEXT_FIELDS, label).dropna(
            subset="is_secret"
        )
        sample_hash = F.xxhash64(F.lit(self.seed), *labelled.columns)
        deduplicated = materialize(labelled.distinct())
        sample = materialize(
            bounded_sample(deduplicated, sample_hash, self.max_findings)
        )
        positive_rate = sample.agg(F.avg(F.col("is_secret").cast("double"))).first()[0]
        if positive_rate in (None, 0.0, 1.0):
            return SecretForest(
                SecretFeatures((), {}), ("0D" if positive_rate == 0.0 else "1D",)
            )

        dictionary = self.dictionary or self._frequent_words(sample)
        features = SecretFeatures(tuple(dictionary), self._cues(sample, positive_rate))
        examples = materialize(
            sample.select(features.values().alias("features"), "is_secret")
        )
        forest = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=2,
            seed=self.seed,
        ).fit(
            examples.select(
                array_to_vector("features").alias("features"),
                F.col("is_secret").cast("double").alias("label"),
            )
        )
        return SecretForest(features, trees_to_sql(findings.sparkSession, forest))

    def _frequent_words(self, sample: DataFrame) -> list[str]:
        context = F.lower(F.concat_ws(" ", *_CONTEXT_FIELDS))
        words = sample.select(
            F.explode(
                F.regexp_extract_all(context, F.lit(_WORD_PATTERN_TEMPLATE % 3), 0)
            )
        )
        counts = words.groupBy("col").count().orderBy(F.desc("count"), "col")
        return [word for word, _ in counts.limit(self.dictionary_words).collect()]

    def _cues(
        self, sample: DataFrame, positive_rate: float
    ) -> dict[tuple[str, bool], list[str]]:
        """Select the words whose rate of secrets differs significantly from `positive_rate`."""
        words_by_field = F.create_map(
            *[
                col
                for n in _CONTEXT_FIELDS
                for col in (F.lit(n), _extract_context_words(n))
            ]
        )
        excess_positives = F.count_if("is_secret") - positive_rate * F.count("*")
        z_score = excess_positives / F.sqrt(
            F.count("*") * positive_rate * (1 - positive_rate)
        )
        rank_window = Window.partitionBy("field", "side").orderBy(
            F.desc("strength"), "word"
        )
        cues = (
            sample.select(
                "is_secret", F.explode(words_by_field).alias("field", "words")
            )
            .select(
                "is_secret", "field", F.explode(F.array_distinct("words")).alias("word")
            )
            .groupBy("field", "word")
            .agg((excess_positives > 0).alias("side"), F.abs(z_score).alias("strength"))
            .filter(F.col("strength") > 2)
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= self.cue_words)
            .groupBy("field", "side")
            .agg(F.sort_array(F.collect_list("word")))
        )
        return {(field, label): words for field, label, words in cues.collect()}


def trees_to_sql(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> tuple[str, ...]:
    """Compile each tree to SQL over the `features` array, returning each leaf's fraction of label 1.

    The model is saved temporarily because Spark ML writes out its nodes as a table. The node count
    depends only on the number and depth of the trees.
    """
    working_dir = get_working_dir(spark)
    try:
        forest.save(path := working_dir.claim("forest"))
        node_rows = (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
        )
    finally:
        working_dir.discard_own(keep=0)
    nodes = {(tree_id, node["id"]): node for tree_id, node in node_rows}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node["leftChild"] < 0:
            return f"{node['impurityStats'][1] / (sum(node['impurityStats']) or 1)!r}D"
        feature_idx, (threshold,), _ = node["split"]
        left_sql = node_to_sql(tree_id, node["leftChild"])
        right_sql = node_to_sql(tree_id, node["rightChild"])
        return f"IF(features[{feature_idx}] <= {threshold!r}D, {left_sql}, {right_sql})"

    return tuple(node_to_sql(tree_id, 0) for tree_id in range(forest.getNumTrees))


def _extract_context_words(field: str) -> Column:
    """Extract all words from `path`, or the words nearest the candidate from `before` or `after`."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(field, F.lit(""))), F.lit(_WORD_PATTERN_TEMPLATE % 2), 0
    )
    if field == "path":
        return words
    return F.slice(
        F.reverse(words) if field == "before" else words, 1, NUM_CONTEXT_WORDS
    )


def _build_trie_regex(words: Iterable[str]) -> str:
    """Build a longest-match regex for `words`, nested by prefix to limit backtracking."""

    def build_pattern(suffixes: list[str]) -> str:
        by_letter = groupby(filter(None, suffixes), key=lambda suffix: suffix[0])
        alternatives = [
            letter + build_pattern([suffix[1:] for suffix in group])
            for letter, group in by_letter
        ]
        return (
            f"(?:{'|'.join(alternatives)}){'?' if '' in suffixes else ''}"
            if alternatives
            else ""
        )

    return build_pattern(sorted({word.lower() for word in words if word.isalpha()}))
