"""Helpers that control how derived columns are evaluated in a query plan."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exists, spark_partition_id

from cuffline.operators.tasks import repartition_by_key

# Ordered groups of derived columns; each may reference columns from earlier groups. Modules build
# their stages once and cache them, since a stream would otherwise rebuild them for every micro-batch.
Stages = Sequence[Mapping[str, Column]]


def with_staged_columns(df: DataFrame, stages: Stages) -> DataFrame:
    """Add each stage's columns in a separate projection so that no column is computed twice."""
    return reduce(lambda acc, columns: acc.withColumns(columns), stages, df)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed below the columns computed so far.

    Predicate pushdown inlines column expressions into the filter, which would parse each document
    many times. Catalyst does not push filters through a projection with a non-deterministic column,
    but still prunes that projection's unused columns.
    """
    return (
        df.selectExpr("*", "spark_partition_id() AS _task")
        .where("_task >= 0")
        .drop("_task")
    )


def repartition_for_reuse(df: DataFrame, *keys: str, tasks: int = 0) -> DataFrame:
    """Repartition a DataFrame so that several branches of one plan reuse the same shuffle exchange.

    Catalyst would otherwise prune each branch's columns below the shuffle and recompute the input
    per branch. A filter that references every column, but short-circuits before evaluating any,
    blocks that pruning; references inside a lambda add no generated code. All columns are shuffled,
    so select the required ones first. See `repartition_by_key` for `tasks`.
    """
    all_columns_ref = exists(array(), lambda _: F.hash(*df.columns) == 0)
    return repartition_by_key(df, tasks, *keys).where(
        (spark_partition_id() >= 0) | all_columns_ref
    )
