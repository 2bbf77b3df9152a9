"""Run the consumer over the stored raw topic in streaming or batch mode."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring_index, when

from cuffline import recovery
from cuffline.backfill import backfill
from cuffline.functions.times import utc_day
from cuffline.operators import counters, routing
from cuffline.operators.columns import union_by_name
from cuffline.plans.dashboard import SAVED_FILTERS
from cuffline.reports import deliveries, live
from cuffline.schemas import ORIGIN
from cuffline.sinks.layout import ConsumerSinks
from cuffline.sources import tables
from cuffline.storage import Location, new_workspace, write_table
from cuffline.streaming.consumer import (
    Consumer,
    ConsumerMetricsPublisher,
    ResumingConsumer,
)
from cuffline.streaming.drill import run_outage_drill
from cuffline.streaming.monitors import CriticalAlertJob, DeduplicationJob

# Default times to snapshot a running consumer. A final snapshot follows the last message.
SNAPSHOT_TIMES = tuple(
    dt.datetime(2026, 3, 2, hour, tzinfo=dt.UTC) for hour in (12, 18)
)

_ENTRY_COLUMNS = ("sink", *ORIGIN, "sink_key", "day", "categorie", "tendance", "reason")


def route_observations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into all sinks, across restarts, and return each sink's entries."""
    workspace = new_workspace(spark, "consumer")
    consumer = Consumer(
        ConsumerSinks.under(workspace / "sinks"), workspace / "progress"
    )
    consumer.replay(tables.observation_messages(spark, data_dir))
    return deliveries.sink_entries(consumer.sinks).select(*_ENTRY_COLUMNS)


def route_observations_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole topic, reprocess its last day, and return daily counts per sink."""
    messages = tables.observation_messages(spark, data_dir)
    output_dir = new_workspace(spark, "backfill")
    sinks = backfill(messages, output_dir)
    if last_day := messages.agg(utc_day(F.max("received_at"))).first()[0]:
        backfill(messages, output_dir, last_day, last_day)
    return deliveries.daily_volumes(messages, sinks)


def route_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole topic and reconcile the sinks to detect missing or duplicate records."""
    messages = tables.observation_messages(spark, data_dir)
    return deliveries.reconcile(
        messages, backfill(messages, new_workspace(spark, "backfill"))
    )


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the router group's committed offsets and return the messages processed."""
    workspace = new_workspace(spark, "consumer")
    sinks = ConsumerSinks.under(workspace / "sinks")
    consumer = ResumingConsumer(
        sinks, workspace / "progress", tables.commits(spark, data_dir)
    )
    consumer.replay(tables.observation_messages(spark, data_dir))
    processed = deliveries.sink_entries(sinks).where(
        "sink IN ('validated', 'dead_letters')"
    )
    return processed.select(
        *ORIGIN, "reason", "id", "id_patient", "categorie", "tendance"
    )


def route_through_sink_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic while simulating the recorded outages, and return each sink's entries.

    Writes get three attempts with exponential backoff. Failed index writes are marked 'held' until
    the index recovers. Failed writes to other sinks become dead letters with reason 'delivery'.
    """
    sinks = ConsumerSinks.under(_run_outage_scenario(spark, data_dir))
    return deliveries.sink_entries(sinks).select(*_ENTRY_COLUMNS)


def recover_from_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the sinks after the recorded outages and tag each entry with how it was written."""
    load_type = substring_index("load", "-", 1)
    write_source = when(
        load_type.isin(recovery.FLUSH, recovery.REDELIVERY), load_type
    ).otherwise("live")
    sinks = recovery.recover(_run_outage_scenario(spark, data_dir))
    return deliveries.sink_entries(sinks).select(
        *_ENTRY_COLUMNS, write_source.alias("via")
    )


def live_dashboard_stream(
    spark: SparkSession, data_dir: str, cuts: Sequence[dt.datetime] = SNAPSHOT_TIMES
) -> DataFrame:
    """Refresh the dashboard from a running consumer's sinks, applying each saved filter."""
    workspace = new_workspace(spark, "consumer")
    output_dir, snapshots = workspace / "sinks", []
    consumer = Consumer(ConsumerSinks.under(output_dir), workspace / "progress")
    for step in consumer.replay_in_steps(
        tables.observation_messages(spark, data_dir), cuts
    ):
        panels = live.build_panels(output_dir, {"none": {}, **SAVED_FILTERS})
        snapshot = panels.select(lit(step).alias("refresh"), "*")
        snapshots.append(write_table(snapshot, workspace / f"refresh-{step}"))
    return union_by_name(snapshots)


def consumer_commits_stream(
    spark: SparkSession, data_dir: str, cuts: Sequence[dt.datetime] = SNAPSHOT_TIMES
) -> DataFrame:
    """Report a running consumer's progress from its commit log and sinks."""
    workspace = new_workspace(spark, "consumer")
    messages = tables.observation_messages(spark, data_dir)
    consumer = Consumer(
        ConsumerSinks.under(workspace / "sinks"), workspace / "progress"
    )
    snapshots = []
    for step in consumer.replay_in_steps(messages, cuts):
        report = deliveries.progress(messages, consumer.sinks, consumer.group)
        snapshot = report.select(lit(step).alias("delivery"), "*")
        snapshots.append(write_table(snapshot, workspace / f"report-{step}"))
    return union_by_name(snapshots)


def consumer_final_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer's final counters and throughput over the whole topic."""
    classified = routing.judge(tables.observation_messages(spark, data_dir))
    return counters.compute_final_totals(classified, counters.CONSUMER_COUNTERS)


def consumer_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the consumer's cumulative counters for each non-empty five-second interval."""
    workspace = new_workspace(spark, "consumer-metrics")
    publisher = ConsumerMetricsPublisher(
        ConsumerSinks.under(workspace / "sinks").metrics, workspace / "progress"
    )
    publisher.replay(tables.observation_messages(spark, data_dir))
    return publisher.metrics.read().selectExpr(
        "* EXCEPT (dlq, debit_msg_par_sec)", "dlq", "debit_msg_par_sec"
    )


def critical_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each critical observation in the micro-batch in which it arrives."""
    workspace = new_workspace(spark, "critical-alerts")
    job = CriticalAlertJob(workspace / "log", workspace / "progress")
    job.replay(tables.observation_messages(spark, data_dir))
    return job.log.read()


def dedup_observations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations by ID and day, keeping the first valid delivery."""
    workspace = new_workspace(spark, "deduplicated")
    job = DeduplicationJob(workspace / "kept", workspace / "progress")
    job.replay(tables.observation_messages(spark, data_dir))
    return job.kept.read().select("id", "day", *ORIGIN, "id_patient", "lecture_pa")


def _run_outage_scenario(spark: SparkSession, data_dir: str) -> Location:
    """Run a consumer while simulating the recorded outages, and return its output location."""
    workspace = new_workspace(spark, "drill")
    messages = tables.observation_messages(spark, data_dir)
    run_outage_drill(
        messages,
        tables.read_outages(spark, data_dir),
        workspace / "sinks",
        workspace / "progress",
    )
    return workspace / "sinks"
