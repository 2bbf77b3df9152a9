"""Detect and analyze sustained crises in the readings."""

from pyspark.sql import DataFrame, SparkSession

from cuffline.operators import crises
from cuffline.operators.readings import classify, get_usable_readings
from cuffline.operators.tasks import task_count
from cuffline.reports import crises as studies
from cuffline.sources import tables
from cuffline.storage import new_workspace
from cuffline.streaming.monitors import CrisisEventJob


def crisis_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each usable reading with the patient's crisis state transition."""
    return _load_labelled_readings(spark, data_dir).selectExpr(
        "reading_id", "id_patient", "event", "int(counter) AS counter", "flagged"
    )


def crisis_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crisis episode with its start, end and peak pressures."""
    return studies.build_episodes(
        _load_labelled_readings(spark, data_dir, "id_praticien")
    )


def abnormal_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive crisis-level readings, whether or not they triggered a crisis."""
    usable_readings = get_usable_readings(
        tables.read_readings(spark, data_dir), "id_patient", "received_at"
    )
    return studies.abnormal_runs(usable_readings)


def concurrent_crises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active crises for the ward and the practitioner at the start of each crisis."""
    return studies.count_concurrent_crises(
        _load_labelled_readings(spark, data_dir, "id_praticien")
    )


def alert_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time of threshold alerts in the two minutes before each crisis."""
    classified = classify(_load_labelled_readings(spark, data_dir, "niveau_stress"))
    return studies.alert_lead_time(
        classified, tasks=task_count(tables.read_readings(spark, data_dir))
    )


def crisis_stream_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crises in streamed readings, expiring patient state after 24 hours of inactivity."""
    workspace = new_workspace(spark, "crises")
    job = CrisisEventJob(workspace / "events", workspace / "progress")
    job.replay(tables.read_readings(spark, data_dir))
    return job.events.read().drop("day")


def _load_labelled_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return crises.crisis_events(tables.read_readings(spark, data_dir), *columns)
