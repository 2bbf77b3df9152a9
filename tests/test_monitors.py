"""Tests for the smaller streaming jobs: batching, out-of-order data, state eviction and shutdown."""

import json
import threading

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cuffline import schemas
from cuffline.operators.sequences import arrival_bucket
from cuffline.session import STREAM_SETTINGS
from cuffline.sources.replay import Replay, delivery_count
from cuffline.streaming.directory import DirectoryUpsertJob
from cuffline.streaming.job import BatchwiseJob
from cuffline.streaming.monitors import (
    CrisisEventJob,
    DeduplicationJob,
    PatientStatusJob,
)
from cuffline.streaming.windows import SessionizationJob, PressureWindowJob
from tests.builders import (
    DAY_SECONDS,
    timestamp_at,
    make_dataframe,
    make_message,
    make_observation,
    make_reading,
    rows_of,
)

HIGH_PRESSURE = (190, 100)


def run_deliveries(job_class, folder, fields, *deliveries):
    """Run a new job instance on each delivery in order and return the last instance."""
    rows = [
        row | {"part": index}
        for index, delivery in enumerate(deliveries)
        for row in delivery
    ]
    source_df = make_dataframe(folder.spark, rows, fields | {"part": "int"}).coalesce(1)
    replay = Replay(source_df, folder / "source", col("part"))
    for _ in replay.deliveries():
        job = job_class(folder / "output", folder / "progress")
        job.run(replay.stream.drop("part"))
    return job


def test_crisis_job_ignores_duplicates_and_evicts_inactive_patients(folder):
    first = [
        make_reading(1, 1, HIGH_PRESSURE, "silent"),
        make_reading(2, DAY_SECONDS, HIGH_PRESSURE),
        make_reading(3, DAY_SECONDS + 1, HIGH_PRESSURE),
    ]
    second = [first[-1], make_reading(4, DAY_SECONDS + 1, HIGH_PRESSURE)]
    job = run_deliveries(CrisisEventJob, folder, schemas.READING, first, second)
    assert rows_of(job.events.read(), "reading_id", "event") == [(4, "START")]
    assert rows_of(job.crises.tracked.read(), "id_patient") == [("p1",)]


def test_late_readings_emit_crisis_start_exactly_once(folder):
    evicted = [make_reading(n, n, HIGH_PRESSURE, "forgotten") for n in (11, 12, 13)]
    first = [
        *evicted,
        make_reading(8, 2 * DAY_SECONDS, HIGH_PRESSURE),
        make_reading(9, 2 * DAY_SECONDS + 1, HIGH_PRESSURE),
    ]
    late = [
        make_reading(n, 2 * DAY_SECONDS - 100 + n, HIGH_PRESSURE) for n in (1, 2, 3)
    ]
    last = [*evicted, *late, make_reading(10, 2 * DAY_SECONDS + 2, HIGH_PRESSURE)]
    job = run_deliveries(CrisisEventJob, folder, schemas.READING, first, late, last)
    assert rows_of(job.events.read(), "reading_id", "event") == [
        (n, "START") for n in (3, 10, 13)
    ]
    assert rows_of(job.crises.late_readings(), "reading_id") == [(1,), (2,), (3,)]


def test_older_measurement_does_not_overwrite_status(folder):
    newer = make_reading(2, 50, (150, 95))
    older = make_reading(3, 90, measured_at=timestamp_at(10), id_praticien="d1")
    job = run_deliveries(
        PatientStatusJob,
        folder,
        schemas.READING,
        [newer],
        [older, make_reading(1, 50), make_reading(4, 99, (0, 0))],
    )
    assert rows_of(job.statuses.read(), "reading_id", "id_praticien", "lecture_pa") == [
        (2, None, "150/95")
    ]


def test_late_update_does_not_undo_delete(folder):
    patient_json = json.dumps({"resourceType": "Patient", "gender": "femme"})
    first = [make_message(5, None, key="gone"), make_message(6, None, key="back")]
    second = [
        make_message(1, patient_json, key="gone"),
        make_message(7, patient_json, key="back"),
        make_message(8, "{", key="back"),
    ]
    job = run_deliveries(DirectoryUpsertJob, folder, schemas.MESSAGE, first, second)
    assert rows_of(job.read(), "id_patient", "updated_at") == [
        ("back", timestamp_at(7))
    ]
    assert rows_of(job.quarantine.read(), "msg_offset", "reason") == [(8, "json")]


def test_deduplication_state_is_scoped_to_one_day(spark, folder):
    first = [
        make_message(0, make_observation((300, 70))),
        make_message(2, make_observation()),
        make_message(1, make_observation()),
    ]
    second = [
        make_message(3, make_observation((120, 70))),
        make_message(4, make_observation(), 2 * DAY_SECONDS),
    ]
    job = run_deliveries(DeduplicationJob, folder, schemas.MESSAGE, first, second)
    assert rows_of(job.kept.read(), "msg_offset") == [(1,), (4,)]
    state_df = spark.read.format("statestore").load(job.checkpoint.path)
    assert state_df.count() == 1


def test_new_ids_from_lagging_partition_are_kept_after_state_eviction(folder):
    first = [
        make_message(0, make_observation(id="known"), DAY_SECONDS - 9),
        make_message(1, make_observation(), DAY_SECONDS + 7200),
    ]
    second = [
        make_message(
            2, make_observation(id="just in time"), DAY_SECONDS - 8, partition=1
        )
    ]
    obs_ids = ("known", "just in time", "new", "new")
    third = [
        make_message(n, make_observation(id=obs_id), DAY_SECONDS - 7, 1)
        for n, obs_id in enumerate(obs_ids, 3)
    ]
    fourth = [make_message(7, make_observation(id="new"), DAY_SECONDS - 6, partition=1)]
    job = run_deliveries(
        DeduplicationJob, folder, schemas.MESSAGE, first, second, third, fourth
    )
    assert rows_of(job.kept.read(), "msg_offset") == [(0,), (1,), (2,), (5,)]


def test_each_reading_is_sessionized_or_recorded_as_late(spark, folder):
    delayed = [
        make_reading(n, 1000 - lag, patient=f"p{n}")
        for n, lag in ((2, 100), (3, 60), (4, 59.999))
    ]
    job = run_deliveries(
        SessionizationJob, folder, schemas.READING, [make_reading(1, 1000)], delayed
    )
    assert rows_of(job.read(), "id_patient") == [("p1",), ("p4",)]
    assert rows_of(job.set_aside.read(), "id_patient", "reason") == [
        ("p2", "late"),
        ("p3", "late"),
    ]

    assert "RocksDB" in (job.checkpoint / "offsets" / "0").read_text()
    assert not any(spark.conf.get(name, None) for name in STREAM_SETTINGS)


def test_deliveries_are_bounded_and_contiguous(spark):
    df = spark.range(5000).selectExpr("id", "timestamp_seconds(id * id) AS received_at")
    grouped = df.groupBy(arrival_bucket(df, delivery_count(df, 100)).alias("part"))
    buckets = rows_of(grouped.agg(F.min("id"), count("*")))
    assert len(buckets) == 50 and max(size for *_, size in buckets) <= 103
    assert all(
        start + size == next_bucket[1]
        for (_, start, size), next_bucket in zip(buckets, buckets[1:])
    )


def test_reading_at_max_allowed_lateness_is_included_in_window(folder):
    future_dated = make_reading(2, 600, measured_at=timestamp_at(1200))
    delayed = make_reading(3, 600, (130, 60), measured_at=timestamp_at(0))
    too_late = make_reading(4, 601, measured_at=timestamp_at(0))
    job = run_deliveries(
        PressureWindowJob,
        folder,
        schemas.READING,
        [make_reading(1, 1), future_dated],
        [future_dated, delayed, too_late, make_reading(5, 9000)],
    )
    assert rows_of(job.read(), "window_start", "readings", "mean_sys", "min_dia") == [
        (timestamp_at(0), 2, 120.0, 60),
        (timestamp_at(1200), 1, 110.0, 70),
        (timestamp_at(9000), 1, 110.0, 70),
    ]
    assert rows_of(job.set_aside.read(), "reading_id", "reason") == [(4, "untimely")]
    assert rows_of(job.open_windows(), "window_start") == [(timestamp_at(9000),)]


def test_sessions_span_batches_and_split_at_exactly_one_minute_gap(folder):
    first = [make_reading(1, 0), make_reading(2, 59.999999, (None, 70))]
    second = [
        first[-1],
        make_reading(3, 100, (130, 70)),
        make_reading(4, 160),
        make_reading(5, 9000, (0, 0)),
    ]
    job = run_deliveries(SessionizationJob, folder, schemas.READING, first, second)
    assert rows_of(
        job.read(), "first_at", "last_at", "readings", "unusable", "mean_sys"
    ) == [
        (timestamp_at(0), timestamp_at(100), 3, 1, 120.0),
        (timestamp_at(160), timestamp_at(160), 1, 0, 110.0),
        (timestamp_at(9000), timestamp_at(9000), 1, 1, None),
    ]
    assert rows_of(job.open_windows(), "first_at") == [(timestamp_at(9000),)]


def test_stop_request_lets_running_batch_finish(spark, folder):
    calls = []

    class InterruptedJob(BatchwiseJob):
        def write_batch(self, batch_df, batch_id):
            self.stop_requested.set()
            threading.Event().wait(2)
            calls.append(batch_df.count())

        def close(self):
            calls.append("closed")

    replay = Replay(
        make_dataframe(spark, [make_reading(1, 0)], schemas.READING),
        folder / "source",
        lit(0),
    )
    list(replay.deliveries())
    InterruptedJob(folder / "progress").run(replay.stream, every_seconds=0.2)
    assert calls == [1, "closed"]
    InterruptedJob(folder / "progress").run(replay.stream)
    assert calls == [1, "closed", "closed"]
