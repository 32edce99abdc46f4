"""Extract candidate secrets from text using only Spark SQL functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import with_pushdown_barrier
from tickertone.operators.ordered import cumulative_window

# Deliberately broad: the classifier is responsible for filtering out false positives.
CANDIDATE_PATTERNS = {
    "quoted value": r"""(?<=["'])(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])""",
    "password in an address": r"(?<=:)[^\s:/@]{6,}+(?=@)",
    "assigned value": r"""(?<==|[=:] )[^\s"'=:&,;<>()]{8,}+(?:==?(?![^\s"']))?""",
    "long token": r"""[\w+/-]{16,}+(?:==?(?![^\s"']))?""",
}

CONTEXT_CHARS = 48

_MIN_CANDIDATE_CHARS = 6

# Enough parts (candidates and the text between them) to always fill the context window.
_CONTEXT_PARTS = 2 * CONTEXT_CHARS // _MIN_CANDIDATE_CHARS

# Checking for a token boundary and the minimum length first rejects most positions cheaply.
_CANDIDATE_REGEX = rf"(?<![\w+/-])(?=\S{{{_MIN_CANDIDATE_CHARS}}})(?:{'|'.join(CANDIDATE_PATTERNS.values())})"

_DELIMITER = "\0"


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract each `candidate` from the full `text` of `docs`, with `doc_id`, `path` and context.

    `path_col` names the column that holds the document's source. `start` is a zero-based character
    offset, and `before` and `after` hold the surrounding text, with NULs replaced by spaces. Null
    and empty texts have no candidates. Rows with the same id, path and text are deduplicated. Other
    columns are ignored. Only the candidates are shuffled, to compute their offsets.
    """
    sanitized = F.replace("text", F.lit(_DELIMITER), F.lit(" "))
    delimited = F.regexp_replace(
        sanitized, _CANDIDATE_REGEX, f"{_DELIMITER}$0{_DELIMITER}"
    )
    keys = ["doc_id", "path", "text_hash"]
    split_docs = docs.select(
        "doc_id",
        F.col(path_col).alias("path"),
        F.xxhash64("text").alias("text_hash"),
        with_pushdown_barrier(parts=F.split(delimited, _DELIMITER)),
    )
    # Plain text and candidates alternate in `parts`.
    candidate_indices = F.sequence(F.lit(1), F.size("parts") - 1, F.lit(2))
    candidate_cols = F.inline(F.transform(candidate_indices, _candidate_struct))
    candidates = (
        split_docs.filter(F.size("parts") > 1).select(*keys, candidate_cols).distinct()
    )
    start = F.sum("stride").over(cumulative_window(keys, ["place"])) - F.length(
        "candidate"
    )
    return candidates.select(
        "doc_id", "path", start.alias("start"), "candidate", "before", "after"
    )


def _candidate_struct(place: Column) -> Column:
    def concat_parts(first: Column, last: Column) -> Column:
        return F.array_join(F.slice("parts", first + 1, last - first + 1), "")

    context_start = F.greatest(place - _CONTEXT_PARTS, F.lit(0))
    context_chars = F.lit(CONTEXT_CHARS)
    return F.struct(
        place.alias("place"),
        F.length(concat_parts(place - 1, place)).alias("stride"),
        F.get("parts", place).alias("candidate"),
        F.right(concat_parts(context_start, place - 1), context_chars).alias("before"),
        F.left(concat_parts(place + 1, place + _CONTEXT_PARTS), context_chars).alias(
            "after"
        ),
    )
