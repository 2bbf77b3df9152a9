"""Training jobs. Each writes its model and a holdout evaluation report to a model folder."""

import datetime as dt
import json
import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from cuffline.concurrency import run_concurrently
from cuffline.ml import classifier, quality
from cuffline.ml.classifier import Classifier
from cuffline.ml.features import READING_FEATURES, WARNING_FEATURES, warning_features
from cuffline.operators.columns import union_by_name
from cuffline.storage import Location, pin

log = logging.getLogger(__name__)

FOLDS = 5


def fit_anomaly_model(features: DataFrame) -> Classifier:
    return Classifier.train(
        features, READING_FEATURES, "label_anomalie", classifier.decision_tree()
    )


def train_anomaly_model(features: DataFrame, folder: Location) -> DataFrame:
    """Train and save the binary anomaly classifier, then score all rows with the reloaded model."""
    fit_anomaly_model(features.where("NOT is_test")).save(folder)
    scored_df = Classifier.load(folder).score(features)
    _report(
        quality.compute_binary_metrics(
            scored_df.where("is_test"), "label_anomalie", "is_test"
        ),
        folder,
    )
    return scored_df


def train_category_model(features: DataFrame, folder: Location) -> DataFrame:
    """Train and save the multiclass category classifier, then score all rows."""
    train_df = features.where("NOT is_test")
    model = Classifier.train(
        train_df, READING_FEATURES, "label_categorie", classifier.decision_tree()
    )
    model.save(folder)
    scored_df = model.score(features)
    _report(
        quality.confusion_matrix(scored_df.where("is_test"), "label_categorie"), folder
    )
    return scored_df


def train_early_warning(
    readings: DataFrame, test_start: dt.datetime, folder: Location
) -> DataFrame:
    """Train a crisis early-warning model on data before `test_start`, then score all NORMAL events."""
    is_test = col("received_at") >= test_start
    features = pin(warning_features(readings)).withColumn("is_test", is_test)
    train_df = features.where("NOT is_test")
    model = Classifier.train(
        train_df, WARNING_FEATURES, "label", classifier.logistic_regression()
    )
    model.save(folder)
    scored_df = model.score(features)
    _report(
        quality.compute_binary_metrics(scored_df.where("is_test"), "label", "is_test"),
        folder,
    )
    return scored_df


def cross_validate(
    features: DataFrame, folder: Location, num_folds: int = FOLDS
) -> DataFrame:
    """Return out-of-fold anomaly predictions from k-fold cross-validation grouped by patient.

    A patient's `fold` depends only on their id. If only one fold is non-empty, there is no training
    data and its rows get a probability of 0.5.
    """
    folds_df = features.withColumn(
        "fold", pmod(xxhash64("id_patient"), lit(num_folds)).cast("int")
    )
    join_keys = [*READING_FEATURES, "label_anomalie", "fold"]
    examples_df = pin(classifier.collapse_to_weighted_rows(folds_df, *join_keys))
    non_empty_folds = sorted(examples_df.agg(collect_set("fold")).first()[0])

    def score_fold(fold: int) -> DataFrame:
        model = fit_anomaly_model(examples_df.where(col("fold") != fold))
        return model.score(examples_df.where(col("fold") == fold))

    if len(non_empty_folds) > 1:
        scored_folds = run_concurrently(
            folder.spark, [partial(score_fold, fold) for fold in non_empty_folds]
        )
        scored_df = pin(union_by_name(scored_folds))
    else:
        scored_df = examples_df.withColumns(
            {"ml_proba": lit(0.5), "ml_prediction": lit(True)}
        )
    _report(
        quality.compute_binary_metrics(
            scored_df, "label_anomalie", "fold", weight="weight"
        ),
        folder,
    )
    return folds_df.join(scored_df.drop("weight"), join_keys)


def _report(metrics_df: DataFrame, folder: Location) -> None:
    """Collect a small metrics DataFrame, log it and save it as JSON."""
    metrics = [row.asDict() for row in sorted(metrics_df.collect())]
    log.info("held-out quality: %s", metrics)
    (folder / "quality.json").write_text(json.dumps(metrics, indent=2))
