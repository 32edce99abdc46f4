"""Deduplicate blocks of lines across documents using pairwise alignment.

Candidate pairs are found by joining on passage hashes. Each pair is aligned with patience diff, and
the common blocks are removed from the later document. A line's passages are the line itself and the
shortest runs of lines starting and ending at it that reach the minimum block size. These runs cover
every block, so each only needs to be matched to the first document containing it, regardless of the
number of copies. Long documents are aligned in sections to bound the work per pair. Texts are
shuffled only once, in the final step.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.columns import with_pushdown_barrier
from tickertone.llm import batches
from tickertone.llm.patience import align_with_moves
from tickertone.llm.rows import pack_columns, unpack_columns
from tickertone.operators.keyed import lookup_join
from tickertone.operators.ordered import cumulative_window
from tickertone.session import materialize

_RUN_FIELDS = "offset", "source_offset", "lines", "chars"
_PASSAGES_TYPE = (
    "array<struct<hash: long, start: int, lines: int, fills_block: boolean>>"
)


@dataclass(frozen=True)
class LineDedup:
    """Removes blocks seen in an earlier document (smaller `doc_id`), comparing trimmed lines.

    A block needs at least `min_block_chars` characters, so short lines that match by chance are
    kept. Every block found in an earlier document is removed, regardless of the number of copies.
    A shorter line also generates candidate pairs if it occurs at most `rare_count` times in the
    corpus, which can add sources to `blocks` but never changes what is removed.

    Rows with a null `doc_id` cannot be ordered, so they pass through without being compared. Rows
    sharing a `doc_id` are not compared with each other, so duplicate rows get the same result.
    """

    min_block_chars: int = 30
    rare_count: int = 100
    section_lines: int = 256

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate blocks from each row's `text` and add a `removed_lines` count.

        Null and empty texts are unchanged, and a text with every line removed becomes empty. Other
        columns are preserved, but an existing `removed_lines` is overwritten. Texts may have any
        number of lines. Empty input returns no rows.
        """
        line_numbers = F.sequence("start", F.col("start") + F.col("lines") - 1)
        removals = (
            self._blocks(docs)
            .groupBy("document")
            .agg(F.array_distinct(F.flatten(F.collect_list(line_numbers))).alias("cut"))
        )
        df = lookup_join(
            pack_columns(docs, document=_document_key()),
            materialize(removals),
            ["document"],
        )
        text = F.col("row.text")
        removed_indices = F.col("cut")
        lines = F.col("lines")
        df = df.select(
            "row",
            removed_indices,
            with_pushdown_barrier(
                lines=F.when(removed_indices.isNotNull(), _split_lines(text))
            ),
        )
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        deduped_text = F.array_join(
            F.transform(retained_indices, lambda i: lines[i]), "\n"
        )
        return unpack_columns(
            df,
            text=F.when(removed_indices.isNull(), text).otherwise(deduped_text),
            removed_lines=F.zeroifnull(F.array_size(removed_indices)),
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the blocks `apply` removes: `lines` lines from zero-based `start` in `doc_id`.

        Each block has `chars` characters and also occurs at line `source_start` of `source_id`.
        Blocks from different sources may overlap.
        """
        ids = F.col("document.doc_id"), F.col("source.doc_id").alias("source_id")
        return self._blocks(docs).select(
            ids[0], "start", "lines", "chars", ids[1], "source_start"
        )

    def _blocks(self, docs: DataFrame) -> DataFrame:
        batches.limit_arrow_batch_size(docs.sparkSession)
        hashed_df = materialize(_hash_lines(docs))
        sections = self._sections(hashed_df)
        pairs = self._overlapping(self._repeats(hashed_df))
        for side in ("later", "earlier"):
            content = F.struct("document", "start", "hashes", "sizes").alias(
                f"{side}_section"
            )
            pairs = lookup_join(
                pairs, sections.select(F.col("section").alias(side), content), [side]
            )

        later = F.col("later_section")
        earlier = F.col("earlier_section")
        fields = ", ".join(f"{name}: int" for name in _RUN_FIELDS)
        find_runs_udf = F.arrow_udf(_find_common_runs, f"array<struct<{fields}>>")
        runs = pairs.select(
            later["document"].alias("document"),
            earlier["document"].alias("source"),
            later["start"].alias("start"),
            earlier["start"].alias("source_start"),
            F.inline(
                find_runs_udf(
                    later["hashes"], later["sizes"], earlier["hashes"], "shifts"
                )
            ),
        )
        return _merge_adjacent_runs(runs).filter(F.col("chars") >= self.min_block_chars)

    def _sections(self, hashed_df: DataFrame) -> DataFrame:
        """Split each document into one row per `section`, with its line hashes and sizes."""

        def slice_section(start: Column) -> Column:
            cols = [
                F.slice(n, start + 1, self.section_lines).alias(n)
                for n in ("hashes", "sizes")
            ]
            return F.struct(start.alias("start"), *cols)

        starts = F.sequence(F.lit(0), F.size("hashes") - 1, F.lit(self.section_lines))
        sections = hashed_df.select(
            "row_id", "document", F.inline(F.transform(starts, slice_section))
        )
        return sections.withColumn("section", self._section("row_id", F.col("start")))

    def _section(self, row_id_col: str, line: Column) -> Column:
        start = line - line % self.section_lines
        return F.struct(F.col(row_id_col).alias("row_id"), start.alias("start"))

    def _repeats(self, hashed_df: DataFrame) -> DataFrame:
        """Match passages in `later` rows to their first `earlier` occurrence, offset by `shift`."""
        min_chars = self.min_block_chars

        @F.arrow_udf(_PASSAGES_TYPE)
        def passages_udf(hashes: pa.Array, sizes: pa.Array) -> pa.Array:
            return _extract_passages(hashes, sizes, min_chars)

        location = F.struct("document.*", "start", "row_id").alias("place")
        passages = hashed_df.select(
            "row_id", "document", F.inline(passages_udf("hashes", "sizes"))
        )
        passages = passages.select(location, "hash", "lines", "fills_block")
        is_rare = F.count("*") <= self.rare_count
        first_occurrences = materialize(
            passages.groupBy("hash")
            .agg(
                F.min("place").alias("first"),
                F.max("place.doc_id").alias("last_id"),
                (F.bool_or("fills_block") | is_rare).alias("pairs"),
            )
            .filter(F.col("pairs") & (F.col("last_id") > F.col("first.doc_id")))
            .select("hash", "first")
        )
        return (
            lookup_join(passages, first_occurrences, ["hash"], "inner")
            .filter(F.col("place.doc_id") > F.col("first.doc_id"))
            .select(
                F.col("place.row_id").alias("later"),
                F.col("first.row_id").alias("earlier"),
                (F.col("first.start") - F.col("place.start")).alias("shift"),
                "place.start",
                (F.col("place.start") + F.col("lines")).alias("end"),
            )
        )

    def _overlapping(self, matches: DataFrame) -> DataFrame:
        """Return the `later` and `earlier` section pairs that `matches` span, with `shifts`."""
        window = Window.partitionBy("later", "earlier", "shift").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        line = F.col("line")
        source_line = F.col("line") + F.col("shift")
        shift = source_line % self.section_lines - line % self.section_lines
        return (
            # Blank lines let passages overlap by any length, so explode only lines not yet covered.
            matches.withColumn("start", F.greatest("start", prev_max_end))
            .filter(F.col("start") < F.col("end"))
            .withColumn("line", F.explode(F.sequence("start", F.col("end") - 1)))
            .groupBy(
                self._section("later", line).alias("later"),
                self._section("earlier", source_line).alias("earlier"),
            )
            .agg(F.collect_set(shift).alias("shifts"))
        )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Assign each `document` a unique `row_id` and compute its trimmed lines' hashes and sizes."""
    trimmed = F.transform(
        _split_lines(F.col("text")), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return (
        docs.dropna(subset=["doc_id", "text"])
        .select(_document_key().alias("document"), with_pushdown_barrier(lines=trimmed))
        .select(
            F.monotonically_increasing_id().alias("row_id"),
            "document",
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", F.length).alias("sizes"),
        )
    )


def _extract_passages(
    hashes: pa.ListArray, sizes: pa.ListArray, min_chars: int
) -> pa.ListArray:
    """Extract short lines and the shortest runs of `min_chars` that start or end at each line."""
    offsets = batches.lengths_to_offsets(sizes.value_lengths().to_numpy())
    char_offsets = batches.lengths_to_offsets(sizes.flatten().to_numpy())
    line_idx = np.arange(offsets[-1])
    text_idx = batches.parent_indices(offsets)
    run_ends = np.maximum(
        np.searchsorted(char_offsets, char_offsets[:-1] + min_chars), line_idx + 1
    )
    run_starts = np.minimum(
        np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1,
        line_idx,
    )
    is_short = (np.diff(char_offsets) > 0) & (run_ends > line_idx + 1)
    starts_run = run_ends <= offsets[text_idx + 1]
    ends_distinct_run = (run_starts >= offsets[text_idx]) & (
        run_ends[run_starts] != line_idx + 1
    )
    mask = np.column_stack([is_short, starts_run, ends_distinct_run])
    starts = np.column_stack([line_idx, line_idx, run_starts])[mask]
    ends = np.column_stack([line_idx + 1, run_ends, line_idx + 1])[mask]
    values = hashes.flatten().to_numpy().view(np.uint64)
    fields = {
        "hash": batches.span_hashes(values, starts, ends).view(np.int64),
        "start": (starts - offsets[text_idx[starts]]).astype(np.int32),
        "lines": (ends - starts).astype(np.int32),
        "fills_block": char_offsets[ends] - char_offsets[starts] >= min_chars,
    }
    passages = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return batches.to_list_array(
        passages, batches.lengths_to_offsets(mask.sum(axis=1))[offsets]
    )


def _document_key() -> Column:
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge per-section runs into blocks where they are contiguous in both documents."""
    start = F.col("start") + F.col("offset")
    shift = F.col("source_start") + F.col("source_offset") - start
    keys = ["document", "source", "shift"]
    runs = runs.withColumns({"start": start, "shift": shift}).repartition("document")
    runs = runs.select(*keys, "start", "lines", "chars").distinct()
    prev_end = F.lag(F.col("start") + F.col("lines")).over(
        Window.partitionBy(keys).orderBy("start")
    )
    return (
        runs.withColumn("opens", ~prev_end.eqNullSafe(F.col("start")))
        .withColumn(
            "block", F.count_if("opens").over(cumulative_window(keys, ["start"]))
        )
        .groupBy(*keys, "block")
        .agg(
            F.min("start").alias("start"),
            *[F.sum(n).alias(n) for n in ("lines", "chars")],
        )
        .withColumn("source_start", F.col("start") + F.col("shift"))
        .withColumn("lines", F.col("lines").cast("int"))
    )


def _find_common_runs(
    later: pa.Array, sizes: pa.Array, earlier: pa.Array, shifts: pa.Array
) -> pa.Array:
    runs = map(
        _find_pair_runs,
        _iter_lists(later),
        _iter_lists(sizes),
        _iter_lists(earlier),
        _iter_lists(shifts),
    )
    return pa.array(
        list(runs), pa.list_(pa.struct(dict.fromkeys(_RUN_FIELDS, pa.int32())))
    )


def _iter_lists(list_array: pa.ListArray) -> Iterator[list[int]]:
    values = list_array.values.to_numpy()
    offsets = list_array.offsets.to_pylist()
    return (values[span].tolist() for span in map(slice, offsets, offsets[1:]))


def _find_pair_runs(
    later: list[int], sizes: list[int], earlier: list[int], shifts: list[int]
) -> list[tuple]:
    """Find runs of aligned lines that are consecutive in both sections.

    Patience diff can fragment a passage whose lines also occur elsewhere in a section, so equal
    lines are aligned at the `shifts` of the shared passages as well.
    """
    aligned = set(align_with_moves(later, earlier))
    for shift in shifts:
        overlap = range(max(0, -shift), min(len(later), len(earlier) - shift))
        aligned.update(
            (i, i + shift) for i in overlap if later[i] == earlier[i + shift]
        )
    runs = []
    matches = enumerate(sorted(aligned, key=lambda m: (m[1] - m[0], m[0])))
    for _, group in groupby(matches, key=lambda m: (m[1][0] - m[0], m[1][1] - m[0])):
        (i, j), *rest = (match for _, match in group)
        runs.append((i, j, len(rest) + 1, sum(sizes[i : i + len(rest) + 1])))
    return runs
