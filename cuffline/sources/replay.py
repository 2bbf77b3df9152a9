"""Replay a stored table as a stream, in arrival order."""

import datetime as dt
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from cuffline.operators.sequences import arrival_bucket
from cuffline.operators.tasks import task_count
from cuffline.sources.streams import read_folder_stream
from cuffline.storage import PARQUET_CODEC, Location

MIN_DELIVERIES = 3
ROWS_PER_DELIVERY = 10_000_000


def delivery_count(df: DataFrame, rows_per_delivery: int = ROWS_PER_DELIVERY) -> int:
    """Return the number of deliveries needed to keep the micro-batch size bounded."""
    return max(math.ceil(df.count() / rows_per_delivery), MIN_DELIVERIES)


def assign_delivery_by_cutoffs(cutoffs: Sequence[dt.datetime]) -> Column:
    """Assign delivery 1 to rows received before the first cutoff, 2 before the second, etc."""
    return sum(
        ((col("received_at") >= cutoff).cast("int") for cutoff in cutoffs), lit(1)
    )


def assign_deliveries_by_step(
    df: DataFrame, cutoffs: Sequence[dt.datetime]
) -> tuple[Column, list[range]]:
    """Return the delivery number column and the range of delivery numbers for each step.

    Steps are defined by `assign_delivery_by_cutoffs`. A large step is split into several
    deliveries to keep the micro-batch size bounded as the table grows.
    """
    num_buckets = max(math.ceil(df.count() / ROWS_PER_DELIVERY), 1)
    steps = [
        range(step * num_buckets, (step + 1) * num_buckets)
        for step in range(1, len(cutoffs) + 2)
    ]
    return (
        assign_delivery_by_cutoffs(cutoffs) * num_buckets
        + arrival_bucket(df, num_buckets),
        steps,
    )


class Replay:
    """Stages a table as deliveries and moves them one at a time into the source folder of `stream`.

    Each delivery is a folder with at most a few files per core, regardless of the table's layout.
    """

    def __init__(
        self, df: DataFrame, workspace: Location, delivery: Column | None = None
    ) -> None:
        self._staged = workspace / "staged"
        self._inbox = workspace / "inbox"
        delivery_col = (
            arrival_bucket(df, delivery_count(df)) if delivery is None else delivery
        )
        spark = df.sparkSession
        salt = pmod(
            F.hash("received_at"), lit(4 * spark.sparkContext.defaultParallelism)
        )
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")), task_count(df)
        )
        partitioned_df = df.withColumn("delivery", delivery_col).repartition(
            num_partitions, "delivery", salt
        )
        partitioned_df.write.partitionBy("delivery").parquet(
            self._staged.path, compression=PARQUET_CODEC
        )
        self._inbox.make_folder()
        self.stream = read_folder_stream(spark, self._inbox.path, dict(df.dtypes))

    def deliveries(self) -> Iterator[int]:
        """Move each staged delivery into the source folder in order, yielding its number."""
        for delivery_number in sorted(map(int, self._staged.names("delivery="))):
            self.deliver(delivery_number)
            yield delivery_number

    def deliver(self, delivery_number: int) -> bool:
        """Move one delivery into the source folder and return whether it had any rows."""
        folder = self._staged / f"delivery={delivery_number}"
        if has_rows := folder.exists():
            folder.move_to(self._inbox / f"delivery-{delivery_number}")
        return has_rows
