"""Tests for the ML models, using held-out metrics and NumPy reference implementations."""

import json

import numpy as np
import pandas as pd
import pytest

from cuffline import schemas
from cuffline.concurrency import run_concurrently
from cuffline.ml import clustering, features, training
from cuffline.ml.classifier import Classifier
from cuffline.ml.coefficients import hypertension_odds
from cuffline.operators.observations import get_valid_records
from cuffline.operators.readings import get_classified_readings
from cuffline.operators.trend import with_trend
from cuffline.plans import models
from cuffline.sources import tables
from cuffline.storage import Location
from cuffline.streaming.scoring import load_annotator
from tests.builders import make_dataframe, make_reading, rows_of
from tests.comparison import run_sql

PLANS = (
    models.train_category_model,
    models.cross_validate_risk_model,
    models.crisis_early_warning,
    models.fit_risk_coefficients,
    models.cluster_patients,
    models.score_observations_stream,
)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    jobs = [
        lambda plan=plan: plan(spark, data_dir).toArrow().to_pandas() for plan in PLANS
    ]
    return dict(zip(PLANS, run_concurrently(spark, jobs)))


@pytest.fixture(scope="module")
def feature_table(spark, data_dir):
    return models.risk_features(spark, data_dir)


@pytest.fixture(scope="module")
def model_folder(spark, feature_table, tmp_path_factory):
    folder = Location(spark, str(tmp_path_factory.mktemp("model")))
    training.train_anomaly_model(feature_table, folder)
    return folder


def test_anomaly_model_report_matches_held_out_metrics(feature_table, model_folder):
    scored_df = Classifier.load(model_folder).score(feature_table.where("is_test"))
    held_out = scored_df.toArrow().to_pandas()
    [report] = json.loads((model_folder / "quality.json").read_text())
    assert report["roc_auc"] == pytest.approx(
        roc_auc(held_out.label_anomalie, held_out.ml_proba)
    )
    assert report["accuracy"] == pytest.approx(
        (held_out.ml_prediction == held_out.label_anomalie).mean()
    )
    assert min(report["roc_auc"], report["accuracy"]) > 0.95


def test_scores_are_unaffected_by_model_reload_and_row_order(
    feature_table, model_folder
):
    retrained_model = training.fit_anomaly_model(
        feature_table.where("NOT is_test").repartition(5)
    )
    reloaded_df, retrained_df = (
        model.score(feature_table)
        for model in (Classifier.load(model_folder), retrained_model)
    )
    assert rows_of(reloaded_df, "reading_id", "ml_proba") == rows_of(
        retrained_df, "reading_id", "ml_proba"
    )


def test_streamed_scores_equal_batch_scores(
    spark, data_dir, outputs, model_folder, folder
):
    records_df = with_trend(
        get_valid_records(tables.observation_messages(spark, data_dir))
    )
    stream_scores = outputs[models.score_observations_stream]
    batch_scores = rows_of(
        load_annotator(model_folder, folder)(records_df), *stream_scores.columns
    )
    assert sorted(stream_scores.itertuples(index=False, name=None)) == batch_scores
    assert roc_auc(stream_scores.anomalie_detectee, stream_scores.ml_proba) > 0.95


def test_resuming_with_different_model_raises(model_folder, folder):
    (folder / "model-id").write_text("an earlier model")
    with pytest.raises(ValueError, match="another model"):
        load_annotator(model_folder, folder)


def test_category_model_has_high_recall_for_every_class(outputs):
    held_out = outputs[models.train_category_model].query("is_test")
    is_correct = held_out.ml_prediction == held_out.label_categorie
    recall = is_correct.groupby(held_out.label_categorie).mean()
    assert len(recall) == 6 and recall.min() > 0.8
    assert held_out.ml_proba.between(1 / 6, 1).all()


def test_cross_validation_folds_are_grouped_by_patient(outputs):
    predictions = outputs[models.cross_validate_risk_model]
    folds = predictions.drop_duplicates(["id_patient", "fold"])
    assert predictions.reading_id.is_unique and folds.id_patient.is_unique
    assert (
        folds.fold.value_counts(normalize=True)
        .reindex(range(5))
        .between(0.1, 0.3)
        .all()
    )
    assert roc_auc(predictions.label_anomalie, predictions.ml_proba) > 0.95


def test_early_warning_model_beats_chance_on_temporal_holdout(outputs):
    held_out = outputs[models.crisis_early_warning].query("is_test")
    assert roc_auc(held_out.label, held_out.ml_proba) > 0.72


def test_odds_ratios_match_newtons_method(outputs, data_dir):
    rows = run_sql("risk_features", data_dir).to_pandas()
    inputs = rows[["systolique", "diastolique", "stress_level"]]
    x = np.c_[np.ones(len(rows)), (inputs - inputs.mean()) / inputs.std(ddof=0)]
    y = rows.label_categorie.str.contains("HYPER")
    ridge = np.diag([0, 0.01, 0.01, 0.01])
    weights = np.zeros(4)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(x) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(x) + ridge @ weights)
    fitted = outputs[models.fit_risk_coefficients].set_index("term")
    assert list(fitted.odds_ratio[["intercept", *inputs]]) == pytest.approx(
        np.exp(weights), rel=1e-7
    )
    assert list(fitted.feature_sd[inputs.columns]) == pytest.approx(
        list(inputs.std(ddof=0))
    )


def test_clustering_converges_to_local_optimum(outputs):
    patients = outputs[models.cluster_patients]
    points = patients[["mean_sys", "mean_dia"]]
    centroids = patients.groupby("cluster")[["centre_sys", "centre_dia"]].first()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == list(range(8))
        and centroids.centre_sys.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == patients.cluster).all()
    assert np.allclose(
        points.groupby(patients.cluster).mean(), centroids, atol=0.05, rtol=0
    )
    assert (
        distances.min(axis=1).sum()
        < ((points - points.mean()) ** 2).to_numpy().sum() / 4
    )


def test_empty_cluster_is_reinitialized(spark):
    fields = dict.fromkeys((*clustering.FEATURE_COLUMNS, "weight"), "double")
    points_df = make_dataframe(
        spark, [dict(zip(fields, (x, 0, 1))) for x in (0, 2, 50, 100)], fields
    )
    assert clustering.refine_centroids(points_df, [(1.0, 0.0), (900.0, 0.0)], 3) == [
        (1, 0),
        (50, 0),
        (100, 0),
    ]


def test_models_handle_degenerate_training_data(spark, folder):
    rows = [
        make_reading(1, 1),
        make_reading(2, 2, (100, 70), "p2"),
        make_reading(3, 3, patient="p3"),
    ]
    readings_df = make_dataframe(spark, rows, schemas.READING)
    odds_df = hypertension_odds(get_classified_readings(readings_df))
    assert rows_of(odds_df, "odds_ratio") == [(None,)] * 4

    points_df = readings_df.selectExpr(
        "id_patient", "double(systolique) mean_sys", "70D mean_dia"
    )
    clusters_df = clustering.cluster_patients(points_df)
    assert rows_of(clusters_df, "id_patient", "cluster") == [
        ("p1", 1),
        ("p2", 0),
        ("p3", 1),
    ]

    scored_df = training.train_anomaly_model(
        features.risk_features(readings_df), folder
    )
    assert rows_of(scored_df, "ml_proba", "ml_prediction") == [(0.0, False)] * 3
