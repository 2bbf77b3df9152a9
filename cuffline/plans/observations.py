"""Parse and validate the raw topic, and report on its data quality and health."""

from pyspark.sql import DataFrame, SparkSession

from cuffline.operators.observations import (
    HEADER_MEMBERS,
    inspect_messages,
    get_valid_records,
)
from cuffline.operators.trend import with_trend
from cuffline.reports import traffic
from cuffline.schemas import ORIGIN
from cuffline.sources import tables


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's header fields and whether its payload is a single JSON object."""
    header_columns = (*ORIGIN, "msg_key", "received_at", "kind", *HEADER_MEMBERS)
    return _load_inspected_messages(spark, data_dir).select(*header_columns)


def extract_pressures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each JSON object's last usable systolic and diastolic values, even if implausible."""
    return _load_json_objects(spark, data_dir).select(
        *ORIGIN, "systolique", "diastolique"
    )


def extract_patient_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract patient attributes from each JSON object's extensions, defaulting missing values."""
    return _load_json_objects(spark, data_dir).select(
        *ORIGIN,
        "prenom_patient",
        "nom_famille_patient",
        "nom_patient",
        "genre_patient",
        "groupe_age_patient",
        "age_patient",
        "niveau_stress",
        "imc_patient",
        "poids_patient",
        "taille_patient",
    )


def extract_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the patient, first performer and routing key from each valid message."""
    return _load_valid_records(spark, data_dir).selectExpr(
        *ORIGIN,
        "id_patient",
        "executant.reference AS executant_reference",
        "executant.display AS executant_display",
        "id_praticien",
        "routing_key",
    )


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message and report the first failed rule, if any."""
    return _load_inspected_messages(spark, data_dir).selectExpr(
        *ORIGIN, "reason IS NULL AS valid", "reason"
    )


def systolic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid observation's systolic trend against the patient's previous three."""
    return with_trend(_load_valid_records(spark, data_dir), keep=()).select(
        *ORIGIN,
        "id_patient",
        "pression_systolique",
        "previous_mean",
        "indicateur_tendance",
    )


def reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejections by day and reason, with the top offending sender."""
    return traffic.reject_rates(_load_inspected_messages(spark, data_dir))


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected observations were resent in valid form and which are still missing."""
    return traffic.dead_letter_recovery(_load_inspected_messages(spark, data_dir))


def repeated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation IDs, distinguishing redeliveries from corrections."""
    return traffic.repeated_observations(_load_valid_records(spark, data_dir))


def ingestion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion latency, with counts of unusable and future event times."""
    return traffic.ingestion_delay(_load_valid_records(spark, data_dir))


def message_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's top-level fields and JSON types to detect schema drift."""
    return traffic.message_shapes(_load_inspected_messages(spark, data_dir))


def crisis_mark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the senders' crisis flags with the categories assigned by the pipeline."""
    return traffic.crisis_mark_audit(_load_valid_records(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog size and start time per consumer group and partition."""
    messages = tables.observation_messages(spark, data_dir)
    return traffic.consumer_lag(messages, tables.commits(spark, data_dir))


def _load_inspected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspect_messages(tables.observation_messages(spark, data_dir))


def _load_json_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_inspected_messages(spark, data_dir).where("kind = 'object'")


def _load_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_records(tables.observation_messages(spark, data_dir))
