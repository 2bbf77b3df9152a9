"""Tests for how often jobs scan their input. All readings and messages are synthetic."""

from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from cuffline import schemas
from cuffline.sinks.layout import PublisherSinks
from cuffline.storage import write_table
from cuffline.streaming.publisher import Publisher, PublisherContext
from tests.builders import (
    START,
    timestamp_at,
    make_dataframe,
    profile,
    make_reading,
    rows_of,
)

ROW_COUNT = 1000


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows read from files across all its stages."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_job_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = get_job_ids()
    action()
    stage_ids = {
        stage_id
        for job_id in get_job_ids() - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_stage_ids
    )


@pytest.fixture
def publisher(spark, folder) -> Publisher:
    context = PublisherContext(
        make_dataframe(spark, [profile()], schemas.PROFILE),
        make_dataframe(spark, [], schemas.PRACTITIONER),
        make_dataframe(spark, [], schemas.STATE_ENTRY),
        START,
    )
    job = Publisher(
        context, PublisherSinks.under(folder / "sinks"), folder / "progress"
    )
    job.open()
    return job


def test_publisher_scans_batch_a_bounded_number_of_times(spark, publisher, folder):
    readings_df = make_dataframe(
        spark, [make_reading(n, n) for n in range(ROW_COUNT)], schemas.READING
    )
    batch_df = write_table(readings_df, folder / "batch")
    assert (
        ROW_COUNT
        < count_rows_read(spark, lambda: publisher.write_batch(batch_df, 0))
        < 10 * ROW_COUNT
    )
    assert publisher.sinks.observations.read().count() == ROW_COUNT


def test_clock_tracks_last_retained_reading_for_edge_case_and_empty_batches(
    spark, publisher
):
    batches = [
        [
            make_reading(1, 1),
            make_reading(1, 1),
            make_reading(2, 5, patient=None),
            make_reading(3, 3, (None, None)),
        ],
        [],
        [make_reading(4, 6), make_reading(None, 7, (0, 0)), make_reading(None, 9)],
    ]
    clock_values = []
    for batch_id, rows in enumerate(batches):
        publisher.write_batch(make_dataframe(spark, rows, schemas.READING), batch_id)
        clock_values += rows_of(
            spark.range(1).select(publisher.store.clock().alias("now"))
        )
    assert clock_values == [(timestamp_at(5),), (timestamp_at(5),), (timestamp_at(7),)]
    assert rows_of(publisher.sinks.observations.read(), "msg_offset") == [(1,), (4,)]
    assert rows_of(publisher.sinks.held_back.read(), "reading_id", "reason") == [
        (None, "missing"),
        (1, "repeated"),
        (2, "unregistered"),
        (3, "missing"),
    ]
