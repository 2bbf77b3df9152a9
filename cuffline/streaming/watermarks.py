"""Stateful streaming queries that capture the late rows dropped by their watermark."""

import json
from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter

from cuffline.operators.columns import union_by_name
from cuffline.storage import pin
from cuffline.streaming.job import BatchwiseJob


class WatermarkedJob(BatchwiseJob):
    """A job that uses Spark's RocksDB state store, with watermark-based eviction.

    Spark silently drops rows behind the watermark. To capture them, the raw input is unioned with
    the stateful query's output, and each batch filters that input to the rows the query dropped.
    """

    output_mode = "append"

    @abstractmethod
    def results(self, stream: DataFrame) -> DataFrame:
        """Build the stateful query."""

    @abstractmethod
    def is_passed_over(self, watermark: Column) -> Column:
        """Return a predicate for the rows dropped when event times up to `watermark` are late."""

    @abstractmethod
    def store(self, results: DataFrame, dropped_rows: DataFrame, batch_id: int) -> None:
        """Write one batch. Must be idempotent."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        combined = union_by_name(
            [self.results(stream).select(struct("*").alias("result")), stream]
        )
        return super().writer(combined).outputMode(self.output_mode)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_result = col("result").isNotNull()
        rows = pin(
            batch.where(is_result | self.is_passed_over(self._watermark(batch_id)))
        )
        self.store(
            rows.where(is_result).select("result.*"), rows.where(~is_result), batch_id
        )

    def _watermark(self, batch_id: int) -> Column:
        """Read this batch's late-row cutoff, the prior batch's watermark, from the offset log."""
        watermark_ms = 0
        if batch_id:
            entry = (self.checkpoint / "offsets" / str(batch_id - 1)).read_text()
            watermark_ms = json.loads(entry.splitlines()[1])["batchWatermarkMs"]
        return timestamp_millis(lit(watermark_ms))
