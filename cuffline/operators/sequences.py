"""Exact, skew-tolerant window operations over ordered rows per key.

A plain window sends all rows of a key through one task. These operators split each key's rows
into consecutive *slices*, usually by time, and process the slices in parallel. Only a fixed number
of rows per slice is combined to carry state across slice boundaries. Slices get shorter as the
number of shuffle partitions grows, so parallelism scales with the size of the job.

A slice expression must be non-decreasing in the row order.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    floor,
    get,
    greatest,
    lag,
    least,
    lit,
    percentile_approx,
    row_number,
    struct,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from cuffline.functions.times import DAY, MICROS_PER_SECOND, MINUTE
from cuffline.operators.columns import repartition_for_reuse, union_by_name

# Shorter slices spread a hot key over more tasks, but leave more boundary rows to combine.
SLICE_SETTING = "spark.cuffline.sliceSeconds"
MAX_SLICE_SECONDS = 30 * MINUTE


def slice_micros() -> int:
    """Return the slice length. By default, one key's day can span all shuffle partitions."""
    conf = SparkSession.active().conf
    default_secs = min(
        DAY / int(conf.get("spark.sql.shuffle.partitions")), MAX_SLICE_SECONDS
    )
    return math.ceil(
        float(conf.get(SLICE_SETTING, str(default_secs))) * MICROS_PER_SECOND
    )


def time_slice(timestamp: Column | str) -> Column:
    """Return the slice expression for rows ordered by `timestamp`."""
    return floor(unix_micros(timestamp) / slice_micros())


def arrival_bucket(df: DataFrame, n: int) -> Column:
    """Return a zero-based index that splits `received_at` into `n` approximate quantile buckets.

    Rows with the same timestamp share a bucket. Each row's bucket is found by binary search.
    """
    quantiles = [i / n for i in range(1, n)]
    arrival = unix_micros("received_at")
    splits = (
        quantiles and df.agg(percentile_approx(arrival, quantiles, 100 * n)).first()[0]
    )
    if not splits:
        return lit(0)
    bounds = expr(f"array({', '.join(f'{split}L' for split in splits)})")

    def bisect(index: Column, step: Column) -> Column:
        return when(arrival > get(bounds, index + step - 1), index + step).otherwise(
            index
        )

    steps = [2**power for power in reversed(range(len(splits).bit_length()))]
    return F.aggregate(lit(steps), lit(0), bisect)


def trailing_week_window(key: str) -> WindowSpec:
    """Return a window of seven calendar days ending on `day`. Expects one row per key and day."""
    return Window.partitionBy(key).orderBy(unix_date("day")).rangeBetween(-6, 0)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the first `count` rows per key, with a one-based `position` column.

    Spark also applies the limit before the shuffle (for counts up to 1000), so each task emits
    at most `count` rows per key, regardless of skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= count)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the last `count` rows per key, limited before the shuffle as in `top_per_key`."""
    return top_per_key(df, keys, [desc(name) for name in order], count).drop("position")


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    slice_of: Column,
    value: Column,
    depth: int,
    earlier: DataFrame | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Add `previous`: an array of `depth` lagged values per key, most recent first, null-padded.

    Most lags resolve within a slice. Only the last `depth` values of each slice are shuffled by
    key, then joined back to the already partitioned rows. The input is computed and shuffled once,
    with all its columns. `tasks` sizes that shuffle as in `repartition_by_key`.

    `earlier` holds a few rows per key that precede all of `df`, regardless of their `order` values.
    They are only combined with each slice's last values, so they skip the main shuffle.
    """

    def build_lags(window: WindowSpec) -> Column:
        return array(
            *(lag("_value", offset).over(window) for offset in range(1, depth + 1))
        )

    slice_window = Window.partitionBy("_cell").orderBy(*order)
    slice_key = struct(col(key).alias("key"), slice_of.alias("slice"))
    sliced = repartition_for_reuse(
        df.withColumns({"_cell": slice_key, "_value": value}), "_cell", tasks=tasks
    )
    slice_tails = last_per_key(
        sliced.select("_cell", "_value", *order), ["_cell"], order, depth
    )
    slice_tails = slice_tails.withColumn(key, col("_cell.key"))
    if earlier is not None:
        slice_tails = union_by_name(
            [slice_tails, earlier.select(key, value.alias("_value"), *order)]
        )
    key_window = Window.partitionBy(key).orderBy(col("_cell").isNotNull(), *order)
    is_new_slice = ~lag("_cell").over(key_window).eqNullSafe(col("_cell"))
    boundary_lags = slice_tails.select(
        "_cell", build_lags(key_window).alias("_carried"), is_new_slice.alias("opens")
    )
    slice_columns = {
        "previous": build_lags(slice_window),
        "_place": row_number().over(slice_window),
    }
    merged_lags_sql = (
        f"slice(concat(slice(previous, 1, _place - 1), _carried), 1, {depth})"
    )
    return (
        sliced.withColumns(slice_columns)
        .join(boundary_lags.where("opens").drop("opens"), "_cell", "left")
        .withColumn("previous", expr(merged_lags_sql))
        .drop("_cell", "_value", "_place", "_carried")
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum column for each entry in `amounts`, including ties in `order`.

    The input is read twice, so materialize it with `pin` if it is expensive to compute.
    """
    return _scan(df, keys, order, slice_of, amounts, F.sum, _null_safe_add)


def with_last_known(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    slice_of: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a running maximum column for each entry in `values`, ignoring nulls.

    For an as-of join, union both sides and give one of them a struct that starts with `order`.
    The input is read twice, so materialize it with `pin` if it is expensive to compute.
    """
    return _scan(df, keys, order, slice_of, values, F.max, greatest)


def with_next_known(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add the minimum non-null value from each row onward, the reverse of `with_last_known`."""
    reverse_order = [desc(name) for name in order]
    return _scan(df, keys, reverse_order, -slice_of, values, F.min, least)


def _null_safe_add(earlier: Column, within: Column) -> Column:
    return zeroifnull(earlier) + zeroifnull(within)


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    slice_of: Column,
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate by combining results from the preceding and current slices."""
    sliced = df.withColumn("_cell", struct(*keys, slice_of.alias("_slice")))
    prefix_window = (
        Window.partitionBy(*(f"_cell.{key}" for key in keys))
        .orderBy("_cell._slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        sliced.groupBy("_cell")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            "_cell",
            *(aggregate(n).over(prefix_window).alias(f"_before_{n}") for n in values),
        )
    )
    slice_window = Window.partitionBy("_cell").orderBy(*order)
    running_aggs = {
        name: combine(col(f"_before_{name}"), aggregate(value).over(slice_window))
        for name, value in values.items()
    }
    return (
        sliced.join(prefix_aggs, "_cell", "left")
        .withColumns(running_aggs)
        .drop(*prefix_aggs.columns)
    )
