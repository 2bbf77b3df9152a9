"""Compute each observation's systolic trend relative to the patient's previous observations."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc, get, when

from cuffline.functions.clinical import TREND_WINDOW_SIZE, trend
from cuffline.operators.columns import union_by_name
from cuffline.operators.sequences import time_slice, with_previous
from cuffline.schemas import MESSAGE_ARRIVAL_ORDER, TREND_HISTORY


def mean_of_previous(previous: Column) -> Column:
    """Return the mean of the values in the trend window, or null if any is missing."""
    return (
        reduce(add, (get(previous, i) for i in range(TREND_WINDOW_SIZE)))
        / TREND_WINDOW_SIZE
    )


def with_trend(
    records: DataFrame,
    history: DataFrame | None = None,
    keep: Iterable[str] | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Add `previous_mean` and `indicateur_tendance`. Rejected rows pass but feed no trend.

    `history`, made by `trend_history`, stands for what was processed before these records.
    Given `keep`, only those columns and the trend's own inputs are computed and shuffled.
    `tasks`, from `task_count`, sizes that shuffle.
    """
    if keep is not None:
        required_columns = {"reason", *TREND_HISTORY, *keep}
        records = records.select(
            *(name for name in records.columns if name in required_columns)
        )
    series_key = when(col("reason").isNull(), col("id_patient"))
    if history is not None:
        history = history.withColumn("_series", col("id_patient"))
    return (
        with_previous(
            records.withColumn("_series", series_key),
            key="_series",
            order=MESSAGE_ARRIVAL_ORDER,
            slice_of=time_slice("received_at"),
            value=col("pression_systolique").cast("bigint"),
            depth=TREND_WINDOW_SIZE,
            earlier=history,
            tasks=tasks,
        )
        .withColumn("previous_mean", mean_of_previous(col("previous")))
        .withColumn(
            "indicateur_tendance",
            trend(col("pression_systolique"), col("previous_mean")),
        )
        .drop("_series", "previous")
    )


def trend_history(*parts: DataFrame) -> DataFrame:
    """Build trend state from valid records or prior histories: each patient's latest three rows."""
    combined = union_by_name(df.select(*TREND_HISTORY) for df in parts)
    recency_window = Window.partitionBy("id_patient").orderBy(
        *map(desc, MESSAGE_ARRIVAL_ORDER)
    )
    ranked = combined.withColumn("age", dense_rank().over(recency_window))
    return ranked.where(col("age") <= TREND_WINDOW_SIZE).drop("age").distinct()
