"""Validate, classify and analyze blood pressure monitor readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cuffline.operators import readings
from cuffline.operators.register import accepted_patients
from cuffline.reports import physiology, population, quality
from cuffline.sources import tables
from cuffline.storage import new_workspace
from cuffline.streaming.monitors import PatientStatusJob
from cuffline.streaming.windows import SessionizationJob, PressureWindowJob

_ADJUSTED_COLUMNS = ("systolique_ajustee", "diastolique_ajustee")


def screen_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reading's pressure ranges and pulse pressure, and count its occurrences."""
    return (
        tables.read_readings(spark, data_dir)
        .groupBy("reading_id", "id_patient", "systolique", "diastolique")
        .agg(count("*").alias("copies"))
        .withColumns(
            {
                "usable": readings.unusable_reason().isNull(),
                "reason": readings.unusable_reason(),
            }
        )
    )


def adjust_for_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable reading's stress-adjusted pressures, clamped to plausible values."""
    return _load_classified_readings(spark, data_dir).select(
        "reading_id", "level", "impact", *_ADJUSTED_COLUMNS
    )


def adjust_with_jitter(
    spark: SparkSession, data_dir: str, seed: int = readings.JITTER_SEED
) -> DataFrame:
    """Apply the stress adjustment with deterministic jitter based on the seed and reading ID."""
    return readings.classify(
        _load_usable_readings(spark, data_dir, "niveau_stress"), seed
    ).select(
        "reading_id",
        "impact",
        "factor_sys",
        "factor_dia",
        *_ADJUSTED_COLUMNS,
        "categorie"
    )


def classify_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable reading's category, anomaly type, risk score and alert level."""
    return _load_classified_readings(spark, data_dir, "id_patient").select(
        "reading_id",
        "id_patient",
        "lecture_pa",
        "categorie",
        "type_anomalie",
        "anomalie_detectee",
        "score_risque",
        "niveau_alerte",
    )


def profile_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles and readings that pass, fail or lack data for each plausibility rule."""
    return quality.rule_report(
        tables.profiles(spark, data_dir), tables.read_readings(spark, data_dir)
    )


def estimate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each patient's pressure means, variability and correlation from their readings."""
    return physiology.estimate_profiles(
        _load_usable_readings(spark, data_dir, "id_patient")
    )


def pressure_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's daily pressures with a seven-day moving average, for charting."""
    return physiology.daily_series(
        _load_usable_readings(spark, data_dir, "id_patient", "measured_at")
    )


def resting_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate resting pressure per reading by removing the circadian and then stress effects."""
    resting_df = physiology.with_resting_pressure(
        _load_patient_measurements(spark, data_dir), tables.profiles(spark, data_dir)
    )
    return resting_df.select(
        "reading_id",
        "id_patient",
        "detrended_sys",
        "detrended_dia",
        "resting_sys",
        "resting_dia",
    )


def baseline_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers from each patient's declared baseline, whether or not they raise an alert."""
    return physiology.baseline_outliers(
        _load_patient_measurements(spark, data_dir), tables.profiles(spark, data_dir)
    )


def baseline_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in each patient's resting systolic pressure across days."""
    return physiology.baseline_drift(
        _load_patient_measurements(spark, data_dir), tables.profiles(spark, data_dir)
    )


def fit_stress_and_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the stress factor and circadian amplitude per age group, to compare with the rules."""
    patients = accepted_patients(tables.profiles(spark, data_dir))
    return physiology.fit_stress_and_rhythm(
        _load_patient_measurements(spark, data_dir), patients
    )


def cohort_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hypertension and hypotension rates by age group and gender, with marginal totals."""
    patients = accepted_patients(tables.profiles(spark, data_dir))
    return population.cohort_prevalence(
        _load_classified_readings(spark, data_dir, "id_patient"), patients
    )


def top_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-risk patients per practitioner."""
    return population.top_risk_patients(
        _load_classified_readings(spark, data_dir, "id_patient", "id_praticien")
    )


def silent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered patients with no usable reading for 24 hours (a possible monitor fault)."""
    return population.silent_patients(
        tables.read_readings(spark, data_dir), tables.profiles(spark, data_dir)
    )


def stress_reclassification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings reclassified by the stress adjustment and alerts it raises or suppresses."""
    return population.stress_reclassification(
        _load_classified_readings(spark, data_dir, "id_patient")
    )


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category transition probabilities between consecutive measurements."""
    return population.category_transitions(_load_patient_measurements(spark, data_dir))


def pressure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentile bands for systolic and diastolic pressure."""
    return population.pressure_percentiles(
        _load_usable_readings(spark, data_dir, "measured_at")
    )


def distinct_alerted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct alerted patient counts by level, per day and over the trailing week."""
    return population.distinct_alerted_patients(
        _load_classified_readings(spark, data_dir, "id_patient", "received_at")
    )


def frequent_alert_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients who account for a disproportionate share of the alert topic."""
    return population.frequent_alert_patients(
        _load_classified_readings(spark, data_dir, "id_patient")
    )


def patient_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each patient's latest measurement, which late data cannot overwrite."""
    workspace = new_workspace(spark, "statuses")
    job = PatientStatusJob(workspace / "statuses", workspace / "progress")
    job.replay(tables.read_readings(spark, data_dir))
    return job.statuses.read()


def pressure_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time readings into one-minute event-time windows for the live chart."""
    workspace = new_workspace(spark, "windows")
    job = PressureWindowJob(workspace / "output", workspace / "progress")
    job.replay(tables.read_readings(spark, data_dir))
    return job.read()


def monitoring_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each patient's readings and report session duration and signal quality."""
    workspace = new_workspace(spark, "sessions")
    job = SessionizationJob(workspace / "sessions", workspace / "progress")
    job.replay(tables.read_readings(spark, data_dir))
    return job.read()


def _load_usable_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return readings.get_usable_readings(tables.read_readings(spark, data_dir), *columns)


def _load_classified_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return readings.get_classified_readings(
        tables.read_readings(spark, data_dir), *columns
    )


def _load_patient_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_classified_readings(spark, data_dir, "id_patient", "measured_at")
