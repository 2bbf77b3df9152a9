"""Train models on the stored readings and run inference."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cuffline.ml import clustering, features, training
from cuffline.ml.coefficients import hypertension_odds
from cuffline.operators.readings import get_classified_readings, get_usable_readings
from cuffline.reports.physiology import estimate_profiles
from cuffline.schemas import ANNOTATION, ORIGIN
from cuffline.sources import tables
from cuffline.storage import new_workspace, write_table
from cuffline.streaming.scoring import ScoringJob

# Default train/test cutoff for the early-warning model. The test set starts at this timestamp.
WARNING_TEST_FROM = dt.datetime(2026, 3, 5, tzinfo=dt.UTC)


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of features and threshold labels used to train the risk models."""
    features_df = features.risk_features(tables.read_readings(spark, data_dir))
    return write_table(features_df, new_workspace(spark, "features"))


def train_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the binary anomaly classifier, then reload it and score every reading."""
    model_dir = new_workspace(spark, "model")
    scored = training.train_anomaly_model(risk_features(spark, data_dir), model_dir)
    return scored.select(
        "reading_id", "is_test", "label_anomalie", "ml_proba", "ml_prediction"
    )


def train_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the six-category classifier, then score every reading."""
    model_dir = new_workspace(spark, "model")
    scored = training.train_category_model(risk_features(spark, data_dir), model_dir)
    return scored.select(
        "reading_id", "is_test", "label_categorie", "ml_prediction", "ml_proba"
    )


def cross_validate_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold anomaly scores for every reading, with folds grouped by patient."""
    scored = training.cross_validate(
        risk_features(spark, data_dir), new_workspace(spark, "folds")
    )
    return scored.select(
        "reading_id", "id_patient", "fold", "label_anomalie", "ml_proba"
    )


def crisis_early_warning(
    spark: SparkSession, data_dir: str, test_from: dt.datetime = WARNING_TEST_FROM
) -> DataFrame:
    """Predict the probability that a crisis starts within a minute of each non-crisis reading."""
    readings = tables.read_readings(spark, data_dir)
    scored = training.train_early_warning(
        readings, test_from, new_workspace(spark, "model")
    )
    return scored.select("reading_id", "id_patient", "is_test", "label", "ml_proba")


def fit_risk_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hypertension odds ratios for systolic pressure, diastolic pressure and stress."""
    return hypertension_odds(
        get_classified_readings(tables.read_readings(spark, data_dir))
    )


def cluster_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into eight groups by blood pressure profile."""
    usable_readings = get_usable_readings(
        tables.read_readings(spark, data_dir), "id_patient"
    )
    return clustering.cluster_patients(estimate_profiles(usable_readings))


def score_observations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the readings, then score the observation stream with the saved model."""
    workspace = new_workspace(spark, "scoring")
    train_df = features.risk_features(tables.read_readings(spark, data_dir)).where(
        "NOT is_test"
    )
    training.fit_anomaly_model(train_df).save(workspace / "model")
    job = ScoringJob(workspace / "model", workspace / "scored", workspace / "progress")
    job.replay(tables.observation_messages(spark, data_dir))
    return job.scored.read().select(
        *ORIGIN, "id", "id_patient", "anomalie_detectee", *ANNOTATION
    )
