"""Mix data sources using weights that change over the course of training.

Training runs from position 0 to position 1. A source's schedule is a list of weights at evenly
spaced positions, linearly interpolated; a single weight is constant. The area under the schedule
sets the source's share of the budget, and the cumulative area at a position sets how much of that
share should be consumed by then.

Each source's documents are shuffled and concatenated, and that order repeats every epoch. A
document is scheduled at the position where its source's cumulative demand reaches its midpoint.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.rows import pack_columns, unpack_columns
from tickertone.operators.ordered import preceding_rows_window
from tickertone.session import materialize


@dataclass(frozen=True)
class Curriculum:
    """Data mixing configuration. Each row of `schedules` holds a `source` and its `weights`.

    The mix is `budget` times the total corpus size and includes each document at most `max_epochs`
    times. A source's shortfall is redistributed to the others by weight. `identity` lists the
    document key columns, which together with `seed` make the shuffle deterministic.

    Null is treated as a regular source. A source without a schedule gets no budget, and one with
    several uses the lexicographically largest. Null, negative and non-finite weights count as 0.
    """

    schedules: DataFrame
    budget: float = 1.0
    max_epochs: int = 3
    identity: Sequence[str] = ("doc_id",)
    seed: int = 0

    def plan(self, docs: DataFrame, size: Column) -> DataFrame:
        """Add the sampling plan to each row of `docs`, which must have a `source` column.

        Adds or overwrites `size`, the source's `source_size` and `target`, the `positions` at which
        the document is scheduled, and `taken`, its total sampled size. Documents are never split,
        so a source misses its target by at most half a document. A null or negative size counts as
        0, and such documents are never sampled. Duplicate rows are treated as separate documents.
        Empty input returns no rows.
        """
        plan_df = self._plan(docs, size)
        size_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
        sampled_size = F.col("size") * F.size("positions")
        return unpack_columns(
            plan_df, **size_cols, taken=sampled_size, positions=F.col("positions")
        )

    def mix(self, docs: DataFrame, size: Column) -> DataFrame:
        """Explode the `plan` to one row per sample, with `epoch` and `position`, in training order.

        Rows are globally sorted by position, with ties broken by source and then by shuffle order.
        """
        exploded = F.posexplode("positions").alias("epoch", "position")
        samples = self._plan(docs, size).select("row", "source", "draw", exploded)
        sorted_df = samples.orderBy("position", "source", "draw")
        return unpack_columns(
            sorted_df, epoch=F.col("epoch"), position=F.col("position")
        )

    def _plan(self, docs: DataFrame, size: Column) -> DataFrame:
        """Compute positions, bucketing each source by the leading bits of the `draw` hash.

        Buckets are summed in parallel and only their totals are combined, which avoids hot keys.
        """
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sort_hash = F.xxhash64(F.lit(self.seed), *self.identity)
        df = pack_columns(
            docs,
            source=F.struct("source"),
            size=F.greatest(size.cast("long"), F.lit(0)),
            draw=sort_hash,
            slice=F.shiftright(sort_hash, 62 - num_partitions.bit_length()),
        )
        keys = ["source", "slice"]
        bucket_sizes = materialize(df.groupBy(keys).agg(F.sum("size").alias("size")))
        offset = F.zeroifnull(
            F.sum("size").over(preceding_rows_window(["source"], ["slice"]))
        )
        bucket_offsets = bucket_sizes.select(*keys, offset.alias("opening"))
        df = df.join(bucket_offsets.join(self._targets(bucket_sizes), "source"), keys)

        local_offset = F.zeroifnull(
            F.sum("size").over(preceding_rows_window(keys, ["draw", "size"]))
        )
        df = df.withColumn(
            "middle", F.col("opening") + local_offset + F.col("size") / 2
        )
        midpoints = [
            F.col("middle") + n * F.col("source_size") for n in range(self.max_epochs)
        ]
        scheduled = F.filter(
            F.array(*midpoints), lambda m: (m < F.col("target")) & (F.col("size") > 0)
        )

        def to_position(midpoint: Column) -> Column:
            area = midpoint / F.col("target") * F.col("weight")
            return _position_at_area(area, F.col("weights"), F.col("areas"))

        return df.withColumn("positions", F.transform(scheduled, to_position))

    def _targets(self, bucket_sizes: DataFrame) -> DataFrame:
        """Compute each source's total size, integrated schedule and `target` size."""
        schedules = self.schedules.groupBy(F.struct("source").alias("source")).agg(
            F.max(F.col("weights").cast("array<double>")).alias("weights")
        )
        sources = materialize(
            bucket_sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"))
            .join(schedules, "source", "left")
            .withColumn("weights", _sanitize_knots(F.col("weights")))
            .withColumn("areas", _cumulative_areas(F.col("weights")))
            .withColumn("weight", F.element_at("areas", -1))
        )
        weight = F.col("weight")
        cap = F.col("source_size") * float(self.max_epochs)
        # Water-filling: raise the size per unit weight until uncapped sources absorb the remainder.
        level = 0.0
        while True:
            below_cap = weight * level < cap
            remaining = F.sum(
                self.budget * F.col("source_size")
                - F.when(below_cap, 0.0).otherwise(cap)
            )
            next_level = sources.agg(
                F.try_divide(remaining, F.sum(F.when(below_cap, weight)))
            ).first()[0]
            if next_level is None or next_level <= level:
                return sources.withColumn("target", F.least(weight * level, cap))
            level = next_level


def assign_round_robin_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources in `docs`, sorted by code point, nulls last.

    Scales to any number of sources: each range partition is numbered independently, and only the
    partition counts are combined.
    """
    choices = F.array(
        *[F.lit([float(weight) for weight in weights]) for weights in schedules]
    )
    sort_order = F.asc_nulls_last("source")
    partitioned_df = docs.select("source").distinct().repartitionByRange(sort_order)
    sources = materialize(partitioned_df.withColumn("range", F.spark_partition_id()))
    offset = F.zeroifnull(F.sum("count").over(preceding_rows_window([], ["range"])))
    partition_offsets = (
        sources.groupBy("range").count().select("range", offset.alias("opening"))
    )
    index = (
        F.col("opening")
        + F.row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    weights = choices[(index % len(schedules)).cast("int")]
    return sources.join(partition_offsets, "range").select(
        "source", weights.alias("weights")
    )


def _sanitize_knots(weights: Column) -> Column:
    """Coerce `weights` to an array of at least two finite, non-negative values."""
    cleaned = F.transform(
        weights, lambda w: F.when((w > 0) & (w < float("inf")), w).otherwise(0.0)
    )
    constant = F.array_repeat(F.coalesce(F.get(cleaned, 0), F.lit(0.0)), 2)
    return F.when(F.size(weights) > 1, cleaned).otherwise(constant)


def _cumulative_areas(weights: Column) -> Column:
    """Return the cumulative area under the schedule at each knot."""
    num_segments = F.size(weights) - 1

    def append_area(areas: Column, knot: Column) -> Column:
        trapezoid = (weights[knot - 1] + weights[knot]) / 2 / num_segments
        return F.array_append(areas, areas[knot - 1] + trapezoid)

    return F.aggregate(
        F.sequence(F.lit(1), num_segments), F.array(F.lit(0.0)), append_area
    )


def _position_at_area(area: Column, weights: Column, areas: Column) -> Column:
    """Return the position where the cumulative area reaches `area`, which must be positive."""
    num_segments = F.size(weights) - 1
    knot = (
        F.least(
            F.size(F.filter(areas, lambda knot_area: knot_area < area)), num_segments
        )
        - 1
    )
    start = weights[knot]
    slope = weights[knot + 1] - weights[knot]
    residual = (area - areas[knot]) * num_segments
    # Solve start * x + slope * x^2 / 2 = residual, in a form that also holds when the slope is 0.
    x = (
        2
        * residual
        / (start + F.sqrt(F.greatest(start * start + 2 * slope * residual, F.lit(0.0))))
    )
    return (knot + F.least(x, F.lit(1.0))) / num_segments
