"""Maintain the patient directory and validate observations against it."""

from pyspark.sql import DataFrame, SparkSession

from cuffline.operators import directory
from cuffline.operators.observations import get_valid_records
from cuffline.reports import identity
from cuffline.sources import tables
from cuffline.storage import new_workspace, pin
from cuffline.streaming.directory import ObservationAttributionJob, DirectoryUpsertJob


def patient_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream upserts and deletes from the patient topic into a table of current patients."""
    workspace = new_workspace(spark, "directory")
    job = DirectoryUpsertJob(workspace / "directory", workspace / "progress")
    job.replay(tables.patient_messages(spark, data_dir))
    return job.read()


def enrich_with_directory_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed observations from the patient directory and practitioner table."""
    workspace = new_workspace(spark, "attributed")
    effective_changes = directory.deciding_changes(
        _load_patient_changes(spark, data_dir)
    )
    patients = pin(directory.current_patients(effective_changes))
    practitioners = tables.practitioners(spark, data_dir)
    job = ObservationAttributionJob(
        patients, practitioners, workspace / "observations", workspace / "progress"
    )
    job.replay(tables.observation_messages(spark, data_dir))
    return job.attributed.read().drop("day")


def orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations that match no current patient, with the reason for each."""
    records = get_valid_records(tables.observation_messages(spark, data_dir))
    return identity.orphan_observations(
        records, directory.deciding_changes(_load_patient_changes(spark, data_dir))
    )


def identity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations whose embedded name differs from the point-in-time patient record."""
    records = get_valid_records(tables.observation_messages(spark, data_dir))
    return identity.identity_mismatches(records, _load_patient_changes(spark, data_dir))


def _load_patient_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return directory.changes(
        directory.inspect_patient_messages(tables.patient_messages(spark, data_dir))
    )
