"""Event-time windows over the readings, with state bounded by watermarks.

A window is written once, when the watermark passes it, and its state is then evicted. Windows
still open when the job stops remain in the checkpoint, where `read` can load them, so stopping
neither hides them nor finalizes them early. A reading that arrives behind the watermark can no
longer update a window; it is quarantined in `set_aside` with the reason 'late'.
"""

import logging
from abc import abstractmethod
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, session_window, when, window

from cuffline.functions.times import MICROS_PER_SECOND, MINUTE, seconds_between, utc_day
from cuffline.operators.readings import is_usable
from cuffline.schemas import READING, Fields, to_ddl
from cuffline.sinks.daily import DailyPartitionedTable
from cuffline.storage import Location, empty_dataframe
from cuffline.streaming.watermarks import WatermarkedJob

log = logging.getLogger(__name__)


def _deduplicate_readings(
    stream: DataFrame, event_time_col: str, watermark_delay: str
) -> DataFrame:
    """Set the watermark and drop duplicate readings.

    Streaming `dropDuplicates` has no map-side step, so each task deduplicates its Arrow batches
    before the shuffle. This avoids skew when a monitor keeps resending the same reading.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["reading_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    locally_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    return locally_deduplicated.withWatermark(
        event_time_col, watermark_delay
    ).dropDuplicates(["reading_id", event_time_col])


class _WindowedJob(WatermarkedJob):
    """Aggregates with count, sum, min and max only, so a window's state equals its result."""

    def __init__(
        self, output: Location, progress: Location, output_fields: Fields, start: str
    ) -> None:
        super().__init__(progress)
        self.finished = DailyPartitionedTable(output / "windows", output_fields)
        self.set_aside = DailyPartitionedTable(
            output / "set-aside", READING | {"reason": "string"}
        )
        self._start = start

    def store(self, results: DataFrame, dropped_rows: DataFrame, batch_id: int) -> None:
        self.finished.write(results.withColumn("day", utc_day(self._start)), batch_id)
        if dropped_count := dropped_rows.count():
            quarantine_columns = {
                "reason": self._reason(),
                "day": utc_day("received_at"),
            }
            self.set_aside.write(dropped_rows.withColumns(quarantine_columns), batch_id)
            log.info("batch %d: %d readings set aside", batch_id, dropped_count)

    def open_windows(self) -> DataFrame:
        if not self.next_batch_id():
            return empty_dataframe(self.spark, self.finished.fields)
        state = self.spark.read.format("statestore").load(self.checkpoint.path)
        return self._totals_of(state).select(*self.finished.fields)

    def _all_windows(self) -> DataFrame:
        return self.finished.read().drop("day").unionByName(self.open_windows())

    def _reason(self) -> Column:
        return lit("late")

    @abstractmethod
    def _totals_of(self, state: DataFrame) -> DataFrame:
        """Extract the window output columns from the state store's `key` and `value`."""

    @staticmethod
    def _with_named_value(state: DataFrame, value_fields: Fields) -> DataFrame:
        """Rename `value`'s fields with a cast, as Spark's function-based names can collide."""
        return state.withColumn(
            "value", col("value").cast(f"struct<{to_ddl(value_fields)}>")
        )


class PressureWindowJob(_WindowedJob):
    """Aggregates each patient's readings in one-minute tumbling windows of measurement time.

    Usable readings received more than `tolerance_seconds` before or after their measurement time
    are quarantined as 'untimely'.
    """

    TOTALS = {
        "id_patient": "string",
        "window_start": "timestamp",
        **dict.fromkeys(("readings", "sum_sys", "sum_dia"), "bigint"),
        **dict.fromkeys(("max_sys", "min_dia"), "int"),
    }

    def __init__(
        self, output: Location, progress: Location, tolerance_seconds: int = 10 * MINUTE
    ):
        super().__init__(output, progress, self.TOTALS, "window_start")
        self._tolerance = tolerance_seconds

    def results(self, stream: DataFrame) -> DataFrame:
        """Aggregate with a watermark delay just over twice the tolerance. Timely readings can be
        off by the tolerance either way, so this ensures none is late when read in arrival order.
        """
        timely = stream.where(is_usable() & self._is_timely())
        required_columns = (
            "reading_id",
            "id_patient",
            "measured_at",
            "systolique",
            "diastolique",
        )
        watermark_delay = f"{2 * self._tolerance + 1} seconds"
        return (
            _deduplicate_readings(
                timely.select(*required_columns), "measured_at", watermark_delay
            )
            .groupBy("id_patient", window("measured_at", "1 minute"))
            .agg(
                count("*").alias("readings"),
                F.sum("systolique").alias("sum_sys"),
                F.sum("diastolique").alias("sum_dia"),
                F.max("systolique").alias("max_sys"),
                F.min("diastolique").alias("min_dia"),
            )
            .withColumn("window_start", col("window.start"))
        )

    def is_passed_over(self, watermark: Column) -> Column:
        return is_usable() & (~self._is_timely() | (col("measured_at") <= watermark))

    def read(self) -> DataFrame:
        return self._all_windows().selectExpr(
            "id_patient",
            "window_start",
            "readings",
            "sum_sys / readings AS mean_sys",
            "sum_dia / readings AS mean_dia",
            "max_sys",
            "min_dia",
        )

    def _is_timely(self) -> Column:
        return F.abs(seconds_between("measured_at", "received_at")) <= self._tolerance

    def _reason(self) -> Column:
        return when(self._is_timely(), "late").otherwise("untimely")

    def _totals_of(self, state: DataFrame) -> DataFrame:
        _, _, *aggregate_fields = self.TOTALS.items()
        renamed = self._with_named_value(state, dict(aggregate_fields))
        return renamed.selectExpr(
            "key.id_patient", "key.window.start AS window_start", "value.*"
        )


class SessionizationJob(_WindowedJob):
    """Splits each patient's readings into sessions at inactivity gaps of `gap_seconds` or more."""

    TOTALS = {
        "id_patient": "string",
        **dict.fromkeys(("first_at", "last_at"), "timestamp"),
        **dict.fromkeys(("readings", "usable", "sum_sys"), "bigint"),
        "max_sys": "int",
    }

    def __init__(
        self,
        output: Location,
        progress: Location,
        gap_seconds: int = MINUTE,
        watermark_delay: str = "1 minute",
    ) -> None:
        super().__init__(output, progress, self.TOTALS, "first_at")
        self._gap_seconds = gap_seconds
        self._lateness = watermark_delay

    def results(self, stream: DataFrame) -> DataFrame:
        """Aggregate by session. Tasks merge sessions before the shuffle, limiting hot-key skew.

        Spark also merges exactly adjacent sessions, so the gap is shortened by one microsecond.
        """
        gap = f"{self._gap_seconds * MICROS_PER_SECOND - 1} microseconds"
        systolic = when(is_usable(), col("systolique")).alias("systolique")
        readings = stream.select("reading_id", "id_patient", "received_at", systolic)
        return (
            _deduplicate_readings(readings, "received_at", self._lateness)
            .groupBy("id_patient", session_window("received_at", gap))
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                count("*").alias("readings"),
                count("systolique").alias("usable"),
                F.sum("systolique").alias("sum_sys"),
                F.max("systolique").alias("max_sys"),
            )
        )

    def is_passed_over(self, watermark: Column) -> Column:
        return col("received_at") <= watermark

    def read(self) -> DataFrame:
        return self._all_windows().selectExpr(
            "id_patient",
            "first_at",
            "last_at",
            "readings",
            "readings - usable AS unusable",
            "try_divide(sum_sys, usable) AS mean_sys",
            "max_sys",
        )

    def _totals_of(self, state: DataFrame) -> DataFrame:
        patient_field, *aggregate_fields = self.TOTALS.items()
        value_fields = dict(
            [
                patient_field,
                ("session", "struct<start:timestamp,end:timestamp>"),
                *aggregate_fields,
            ]
        )
        return self._with_named_value(state, value_fields).select("value.*")
