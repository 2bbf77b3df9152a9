"""Streaming jobs for crisis events, patient statuses, critical alerts and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    struct,
    timestamp_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from cuffline.concurrency import run_concurrently
from cuffline.functions.clinical import CRITICAL
from cuffline.functions.times import DAY, utc_day
from cuffline.operators.columns import union_by_name
from cuffline.operators.crises import RULE_COLUMNS
from cuffline.operators.observations import get_valid_records
from cuffline.operators.readings import classify, is_usable, get_usable_readings
from cuffline.operators.sequences import last_per_key, top_per_key
from cuffline.operators.tasks import task_count
from cuffline.schemas import MESSAGE_ARRIVAL_ORDER, ORIGIN
from cuffline.sinks.changes import ChangeLog
from cuffline.sinks.daily import DailyPartitionedTable
from cuffline.sinks.logs import AppendLog
from cuffline.storage import Location
from cuffline.streaming.following import CrisisTracker
from cuffline.streaming.job import BatchwiseJob, StreamJob
from cuffline.streaming.watermarks import WatermarkedJob

CRISIS_EVENT = {
    "reading_id": "bigint",
    "id_patient": "string",
    "event": "string",
    "received_at": "timestamp",
    "crisis_started_at": "timestamp",
}

PATIENT_STATUS = {
    "id_patient": "string",
    "reading_id": "bigint",
    "measured_at": "timestamp",
    **dict.fromkeys(
        ("id_praticien", "lecture_pa", "categorie", "niveau_alerte"), "string"
    ),
}

CRITICAL_ALERT = {
    **ORIGIN,
    "ts": "timestamp",
    **dict.fromkeys(("id", "id_patient", "nom_patient", "lecture_pa"), "string"),
}

FIRST_DELIVERY = {
    "id": "string",
    **ORIGIN,
    "id_patient": "string",
    "lecture_pa": "string",
}


class CrisisEventJob(BatchwiseJob):
    """Writes a start and an end event for every crisis in a stream of readings.

    A patient's state is evicted after `forget_after_seconds` of inactivity, so tracking restarts.
    """

    def __init__(
        self, output: Location, progress: Location, forget_after_seconds: int = DAY
    ):
        super().__init__(progress)
        self.events = DailyPartitionedTable(output, CRISIS_EVENT)
        self.crises = CrisisTracker(progress, forget_after_seconds)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        states = self.crises.states_for(batch, batch_id)
        usable = get_usable_readings(batch, *RULE_COLUMNS).selectExpr(
            "*", "string(NULL) AS reason"
        )
        labeled = self.crises.label(usable, states, batch_id, task_count(batch))
        events = labeled.where("event IN ('START', 'END')").withColumns(
            {
                "crisis_started_at": timestamp_micros("started"),
                "day": utc_day("received_at"),
            }
        )
        writes = [
            lambda: self.events.write(events, batch_id),
            lambda: self.crises.remember(labeled, states, batch_id),
        ]
        run_concurrently(self.spark, writes)


class PatientStatusJob(BatchwiseJob):
    """Maintains each patient's latest measurement, even when readings arrive out of order."""

    def __init__(self, output: Location, progress: Location) -> None:
        super().__init__(progress)
        self.statuses = ChangeLog(output, PATIENT_STATUS, self._latest)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.statuses.append(classify(self._latest(batch.where(is_usable()))), batch_id)

    @staticmethod
    def _latest(readings: DataFrame) -> DataFrame:
        return last_per_key(readings, ["id_patient"], ["measured_at", "reading_id"])


class CriticalAlertJob(StreamJob):
    """Stateless job that appends each critical observation to a log in the batch it arrives in."""

    def __init__(self, output: Location, progress: Location) -> None:
        super().__init__(progress)
        self.log = AppendLog(output, CRITICAL_ALERT)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        critical = get_valid_records(stream).where(col("niveau_alerte") == CRITICAL)
        return self.log.writer(critical.withColumnRenamed("received_at", "ts"))


class DeduplicationJob(WatermarkedJob):
    """Emits the first valid message for each observation id and UTC day as soon as it arrives.

    A day's ids are evicted from the state once arrival times are `lateness` past the end of that
    day. A late message for that day is still emitted, unless its id is already in the day's output.
    """

    output_mode = "update"

    def __init__(
        self, output: Location, progress: Location, watermark_delay: str = "1 hour"
    ) -> None:
        super().__init__(progress)
        self.kept = DailyPartitionedTable(output, FIRST_DELIVERY)
        self._lateness = watermark_delay

    def results(self, stream: DataFrame) -> DataFrame:
        """Deduplicate with `min`, since `dropDuplicates` keeps an arbitrary row within a batch.

        Each message is tagged with its batch timestamp to distinguish ids first seen in this batch
        from those already emitted.
        """
        message = struct(*MESSAGE_ARRIVAL_ORDER, "id_patient", "lecture_pa")
        return (
            get_valid_records(stream)
            .select("id", "id_patient", "lecture_pa", *MESSAGE_ARRIVAL_ORDER)
            .withColumn("batch_time", current_timestamp())
            .withWatermark("received_at", self._lateness)
            .groupBy("id", window("received_at", "1 day"))
            .agg(F.min(message).alias("first"), F.min("batch_time").alias("first_seen"))
            .where(col("first_seen") == current_timestamp())
            .select("id", "first.*", utc_day("window.start").alias("day"))
        )

    def is_passed_over(self, watermark: Column) -> Column:
        return utc_day("received_at") < utc_day(watermark)

    def store(self, results: DataFrame, dropped_rows: DataFrame, batch_id: int) -> None:
        if late_days := dropped_rows.agg(collect_set(utc_day("received_at"))).first()[
            0
        ]:
            existing = self.kept.read_except(batch_id).where(col("day").isin(late_days))
            deduplicated = top_per_key(
                get_valid_records(dropped_rows), ["id", "day"], MESSAGE_ARRIVAL_ORDER, 1
            )
            results = union_by_name(
                [results, deduplicated.join(existing, ["id", "day"], "left_anti")]
            )
        self.kept.write(results, batch_id)
