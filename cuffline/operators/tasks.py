"""Repartitioning helpers that scale the number of tasks with the input row count.

Spark sizes tasks by compressed input bytes and caps their number at the session's shuffle partition
count. That is too coarse when rows expand or are sorted repeatedly within a task.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK_SETTING = "spark.cuffline.rowsPerTask"
ROWS_PER_TASK = 160_000


def task_count(df: DataFrame, row_count: int | None = None) -> int:
    """Return the number of tasks needed for `df`. Triggers a count unless `row_count` is given."""
    rows_per_task = int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK))
    )
    return math.ceil((df.count() if row_count is None else row_count) / rows_per_task)


def repartition_by_key(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by key. Spark picks the count unless `tasks` exceeds the default parallelism."""
    return df.repartition(*_num_partitions_args(df, tasks), *keys)


def repartition_by_range(df: DataFrame, tasks: int, *order: str) -> DataFrame:
    """Range-partition by `order`, choosing the partition count as in `repartition_by_key`."""
    return df.repartitionByRange(*_num_partitions_args(df, tasks), *order)


def _num_partitions_args(df: DataFrame, tasks: int) -> list[int]:
    return [tasks] if tasks > df.sparkSession.sparkContext.defaultParallelism else []
