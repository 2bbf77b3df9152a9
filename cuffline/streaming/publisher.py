"""Publish a stream of monitor readings as Observation messages labeled with crisis status."""

import datetime as dt
import logging
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, timestamp_micros

from cuffline.concurrency import run_concurrently
from cuffline.functions.times import utc_day
from cuffline.operators import crisis_states, crisis_tracking, publishing
from cuffline.operators.crises import RULE_COLUMNS
from cuffline.operators.readings import unusable_reason
from cuffline.operators.register import register
from cuffline.operators.tasks import task_count
from cuffline.schemas import READING
from cuffline.sinks.layout import PublisherSinks
from cuffline.sinks.states import StateStore
from cuffline.sinks.topics import Topic
from cuffline.sources import tables
from cuffline.storage import Location, ScratchScope, pin
from cuffline.streaming.following import CrisisTracker
from cuffline.streaming.job import BatchwiseJob
from cuffline.streaming.metrics import PUBLISHER_METRICS, RunningMetrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublisherContext:
    """The publisher's startup inputs: profiles, practitioners, saved states and start time."""

    profiles: DataFrame
    practitioners: DataFrame
    saved_states: DataFrame
    started_at: dt.datetime

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, started_at: dt.datetime) -> Self:
        readers = (tables.profiles, tables.practitioners, tables.crisis_states)
        return cls(*(read(spark, data_dir) for read in readers), started_at)


class PublisherMetricsJob(BatchwiseJob):
    """Tracks crises for accepted patients and publishes metrics, but no observations."""

    _READING_COLUMNS = ("reading_id", "systolique", "diastolique", *RULE_COLUMNS)

    def __init__(
        self, context: PublisherContext, metrics_topic: Topic, progress: Location
    ) -> None:
        super().__init__(progress)
        self.ward = context
        self.metrics = RunningMetrics(
            PUBLISHER_METRICS, metrics_topic, progress / "counters"
        )
        self.crises = CrisisTracker(progress)
        self._pins = ScratchScope()

    def open(self) -> None:
        """Validate the patient profiles and restore the crisis states, once per run."""
        context = self.ward
        self._pins.release()
        with self._pins.owning():
            self._register = pin(register(context.profiles))
            self._patients = self._register.where("reason IS NULL").drop("reason")
            states = crisis_states.restore_states(
                context.saved_states, self._patients, context.started_at
            )
            self._restored = pin(crisis_tracking.init_tracked_states(states))
        in_crisis = self._restored.where("started IS NOT NULL")
        log.info("%d patients are restored in crisis", in_crisis.count())

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        patient_stats = pin(_summarize_by_patient(batch))
        row_count, non_null_id_count, last_received_at = patient_stats.selectExpr(
            "nvl(sum(readings), 0)",
            "nvl(sum(identified), 0)",
            "unix_micros(max(last_at))",
        ).first()
        num_tasks = task_count(batch, row_count)
        states = self.crises.states_for(patient_stats, batch_id, self._restored)
        labeled = self.crises.label(self._screen(batch), states, batch_id, num_tasks)
        now = timestamp_micros(lit(last_received_at).cast("bigint"))
        if non_null_id_count < row_count:
            # The crisis rule drops readings with a null id, so they must not advance `now`.
            now = labeled.agg(F.max("received_at")).scalar()
        steps = (
            partial(self._remember, states, now),
            self._count,
            partial(self._publish, num_tasks),
        )
        run_concurrently(
            self.spark, (partial(step, labeled, batch_id) for step in steps)
        )

    def close(self) -> None:
        self._pins.release()
        log.info("publisher stopped: %s", self.metrics.final_statistics())

    def _screen(self, batch: DataFrame) -> DataFrame:
        """Deduplicate readings, adding a `copies` count and a rejection `reason`, if any."""
        profile_status = self._register.selectExpr(
            "id_patient", "true AS registered", "reason AS profile_reason"
        )
        registration_error = expr(
            "nvl2(registered, nvl2(profile_reason, 'refused', NULL), 'unregistered')"
        )
        return (
            batch.groupBy(*self._READING_COLUMNS)
            .agg(count("*").alias("copies"))
            .join(profile_status, "id_patient", "left")
            .withColumn("reason", coalesce(unusable_reason(), registration_error))
            .drop("registered")
        )

    def _remember(
        self, states: DataFrame, now: Column, labeled: DataFrame, batch_id: int
    ) -> None:
        self.crises.remember(labeled, states, batch_id)

    def _count(self, labeled: DataFrame, batch_id: int) -> None:
        self.metrics.update(labeled.where("reason IS NULL"), batch_id)

    def _publish(self, num_tasks: int, labeled: DataFrame, batch_id: int) -> None:
        """No-op: this job only counts what would be published."""


class Publisher(PublisherMetricsJob):
    """Publishes patients and practitioners, then one Observation for every valid reading.

    Valid readings are published however late they arrive. Other rows are quarantined with a reason.
    `store`, located in the `states` directory, is initialized from the saved states. It receives
    every state change, plus a full snapshot on graceful shutdown. Its entries expire relative to
    the arrival time of the latest reading.
    """

    _READING_COLUMNS = tuple(READING)

    def __init__(
        self,
        context: PublisherContext,
        sinks: PublisherSinks,
        progress: Location,
        states: Location | None = None,
    ) -> None:
        super().__init__(context, sinks.metrics, progress)
        self.sinks = sinks
        self.store = StateStore(states or progress / "crisis-states")

    def open(self) -> None:
        super().open()
        context = self.ward
        patients = publishing.patient_messages(self._patients, context.started_at)
        practitioners = publishing.practitioner_messages(
            context.practitioners, context.started_at
        )
        writes = [
            partial(self.sinks.patients.write, patients),
            partial(self.sinks.practitioners.write, practitioners),
        ]
        if not self.store.changes.exists():
            writes.append(
                partial(self.store.put, context.saved_states, lit(context.started_at))
            )
        run_concurrently(self.spark, writes)

    def close(self) -> None:
        tracked_states = self.crises.tracked.read().join(
            self._patients, "id_patient", "left_semi"
        )
        states = crisis_tracking.get_latest_states(
            tracked_states.unionByName(self._restored)
        )
        now = self.store.clock()
        self.store.put(
            crisis_states.to_store_entries(
                crisis_tracking.snapshot_states(states, now)
            ),
            now,
        )
        super().close()

    def _remember(
        self, states: DataFrame, now: Column, labeled: DataFrame, batch_id: int
    ) -> None:
        updated_states = self.crises.remember(labeled, states, batch_id)
        entries = crisis_states.to_store_entries(
            crisis_tracking.get_changed_states(updated_states)
        )
        self.store.put(entries, now, batch_id)

    def _publish(self, num_tasks: int, labeled: DataFrame, batch_id: int) -> None:
        valid_readings = labeled.where("reason IS NULL")
        practitioners = self.ward.practitioners
        observations = publishing.with_observation(
            valid_readings, self._patients, practitioners, num_tasks
        )
        messages = publishing.observation_messages(observations)
        quarantined = labeled.withColumns(
            {
                "held_rows": expr("copies - int(reason IS NULL)"),
                "reason": expr("nvl(reason, 'repeated')"),
                "profile_reason": expr("IF(reason = 'refused', profile_reason, NULL)"),
                "day": utc_day("received_at"),
            }
        )
        writes = [
            partial(self.sinks.observations.write, messages, batch_id),
            partial(
                self.sinks.held_back.write, quarantined.where("held_rows > 0"), batch_id
            ),
        ]
        run_concurrently(self.spark, writes)


def _summarize_by_patient(batch: DataFrame) -> DataFrame:
    """Aggregate by patient to get a batch's patients, row count and latest arrival in one pass."""
    return batch.groupBy("id_patient").agg(
        count("*").alias("readings"),
        count("reading_id").alias("identified"),
        F.max("received_at").alias("last_at"),
    )
