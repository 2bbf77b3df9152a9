"""Curriculum-based source mixing using only built-in DataFrame functions.

A source's *schedule* gives its weight at evenly spaced points from the start of training to the
end, with linear interpolation in between. Its integral determines the source's share of the word
budget. Its cumulative integral, scaled to that allocation, is the number of words to have been read
from the source so far. A document's position is the point at which this reaches the document's
midpoint, so sorting by position interleaves the sources according to their schedules.

Each source is read in a fixed shuffled order, repeated every epoch until its target is reached. The
cumulative sum over that order is computed in hash buckets, so no source is processed by a single
task. Only the source table, with one row per source, is ranked in a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cuffline.llm import columns
from cuffline.storage import pin

Schedule = Sequence[float]

_BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True)
class Curriculum:
    """Mixing configuration. Build `schedules` with `schedule_by_source` or `schedule_round_robin`.
    The total word budget is `budget` times the corpus word count. Each source is capped at
    `max_epochs` epochs, and any shortfall is redistributed to the other sources by weight.
    """

    schedules: Column
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def schedule_by_source(
    schedules: Mapping[str | None, Schedule], default: Schedule = (0,)
) -> Column:
    """Assign schedules by source name, falling back to `default` for unlisted sources."""
    schedule_col = _build_knots(default)
    for source, schedule in schedules.items():
        schedule_col = when(
            col("source").eqNullSafe(source), _build_knots(schedule)
        ).otherwise(schedule_col)
    return schedule_col


def schedule_round_robin(*schedules: Schedule) -> Column:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    return get(array(*map(_build_knots, schedules)), (col("rank") - 1) % len(schedules))


def build_sampling_plan(
    docs: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> DataFrame:
    """Return each `row` with its `size`, `source_size`, its source's `target`, and its `positions`.

    `positions` has one value from 0 to 1 for each time the document is sampled. Documents are never
    split, so a source deviates from its target by at most half a document. `size` defaults to the
    word count; documents of size zero, such as those with null text, are never sampled. A null
    source is treated as its own source. Each row is a separate document regardless of its id; the
    order is deterministic except among rows with the same source, id and size. Other columns are
    preserved inside `row`, and empty input returns no rows.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (num_partitions * _BUCKETS_PER_PARTITION).bit_length()
    size = columns.word_count() if size is None else coalesce(size.cast("long"), lit(0))
    source = col("source").cast("string")
    sort_hash = xxhash64(columns.doc_id(), lit(curriculum.seed))
    bucketed_df = docs.select(
        columns.row_struct(),
        coalesce(concat(lit("="), source), lit("")).alias("name"),
        shiftrightunsigned(sort_hash, 64 - bucket_bits).alias("bucket"),
        shiftrightunsigned(sort_hash, 1).alias("lot"),
        size.alias("size"),
    )
    bucket_sizes_df = pin(
        bucketed_df.groupBy("name", "bucket").agg(F.sum("size").alias("words"))
    )
    sources_df = bucket_sizes_df.groupBy("name").agg(
        F.sum("words").alias("source_size")
    )
    bucket_offsets_df = pin(
        bucket_sizes_df.withColumn(
            "opening", _exclusive_cumsum("words", ["name"], ["bucket"])
        ).join(_with_targets(sources_df, curriculum), "name")
    )
    offset_in_bucket = _exclusive_cumsum(
        "size", ["name", "bucket"], ["lot", "row.doc_id", "size"]
    )
    midpoint = col("opening") + offset_in_bucket + col("size") / 2
    epochs = sequence(lit(0), lit(math.ceil(curriculum.max_epochs) - 1))
    epoch_offsets = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_offsets, lambda offset: _inverse_cdf(offset / col("target"))
    )
    return (
        bucketed_df.join(bucket_offsets_df, ["name", "bucket"])
        .withColumn("middle", midpoint)
        .select("row", "size", "source_size", "target", positions.alias("positions"))
    )


def mix(
    docs: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> DataFrame:
    """Return unmodified rows in training order, once per position from `build_sampling_plan`."""
    sampled_df = build_sampling_plan(docs, curriculum, size).select(
        "row", explode("positions").alias("position")
    )
    return sampled_df.orderBy("position", "row.source", "row.doc_id").select("row.*")


def _build_knots(schedule: Schedule) -> Column:
    if not schedule or not all(0 <= weight < math.inf for weight in schedule):
        raise ValueError(
            "a schedule is one or more finite weights, none of them negative"
        )
    weights = [*schedule] * (2 if len(schedule) == 1 else 1)
    return array(*(lit(float(weight)) for weight in weights))


def _exclusive_cumsum(
    value_col: str, partition_cols: list[str], order_cols: list[str | Column]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _with_targets(sources_df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add each source's schedule `knots`, the cumulative `areas` at each knot, and its `target`.

    Targets are allocated by water-filling: `min(cap, level * weight)` at the level that exhausts
    the budget. Assuming the first k sources to saturate are capped gives a candidate level for each
    k; the maximum is the correct one.
    """
    areas_sql = """
        aggregate(
            sequence(1, size(knots) - 1),
            array(0D),
            (sums, k) -> array_append(
                sums, sums[k - 1] + (knots[k - 1] + knots[k]) / 2 / (size(knots) - 1)))
    """
    global_window = Window.partitionBy()
    saturation_order = [try_divide("cap", "weight"), "name"]
    uncapped_window = Window.orderBy(*(desc(key) for key in saturation_order))
    budget = curriculum.budget * F.sum("source_size").over(global_window)
    level = try_divide(
        budget - _exclusive_cumsum("cap", [], saturation_order),
        F.sum("weight").over(uncapped_window),
    )
    cap = when(col("weight") > 0, col("source_size") * float(curriculum.max_epochs))
    allocation = coalesce(F.max("level").over(global_window), lit(0)) * col("weight")
    return (
        sources_df.withColumn("source", expr("substring(nullif(name, ''), 2)"))
        .withColumn("rank", row_number().over(Window.orderBy(asc_nulls_last("source"))))
        .withColumn("knots", curriculum.schedules)
        .withColumn("areas", expr(areas_sql))
        .withColumn("weight", element_at("areas", -1))
        .withColumn("cap", cap.otherwise(0.0))
        .withColumn("level", level)
        .select(
            "name",
            "source_size",
            "knots",
            "areas",
            least("cap", allocation).alias("target"),
        )
    )


def _inverse_cdf(fraction: Column) -> Column:
    """Solve a quadratic for the position at which a schedule reaches `fraction` of its area."""
    knots, areas = col("knots"), col("areas")
    num_segments = F.size(knots) - 1
    target_area = fraction * element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    residual = (target_area - get(areas, segment)) * num_segments
    weight = get(knots, segment)
    sqrt_discriminant = sqrt(
        greatest(weight**2 + 2 * (get(knots, segment + 1) - weight) * residual, lit(0))
    )
    return least(
        (segment + 2 * residual / (weight + sqrt_discriminant)) / num_segments, lit(1.0)
    )
