"""An interpretable logistic regression model of hypertension."""

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cuffline.ml.classifier import as_vector, weighted_examples

TERMS = ("systolique", "diastolique", "stress_level")

# L2 penalty: the loss is the mean log loss plus this factor times the sum of squared coefficients.
RIDGE_PENALTY = 0.005

_STAT_FIELDS = dict.fromkeys(("odds_ratio", "feature_mean", "feature_sd"), pa.float64())
_SCHEMA = pa.schema({"term": pa.string(), **_STAT_FIELDS})


def hypertension_odds(classified_df: DataFrame) -> DataFrame:
    """Return each term's odds ratio per standard deviation, and the odds at the means as 'intercept'.

    These values are null if all readings are hypertensive or none are.
    """
    labelled_df = classified_df.selectExpr(
        "*", "level AS stress_level", "double(type_anomalie = 'HYPERTENSION') AS label"
    )
    with weighted_examples(labelled_df, *TERMS, "label") as examples_df:
        scaling_stats, has_both_classes = _compute_scaling_stats(examples_df)
        odds = (
            _fit_odds_ratios(examples_df, scaling_stats)
            if has_both_classes
            else [None] * (len(TERMS) + 1)
        )
    means, stddevs = zip((None, None), *scaling_stats)
    summary = pa.table([("intercept", *TERMS), odds, means, stddevs], schema=_SCHEMA)
    return classified_df.sparkSession.createDataFrame(summary)


def _compute_scaling_stats(examples_df: DataFrame) -> tuple[list[tuple], bool]:
    """Return each term's mean and population stddev (from exact sums), and whether both classes occur."""
    sum_exprs = (
        f"array(sum(weight * {term}), sum(weight * {term} * {term}))" for term in TERMS
    )
    summary_df = examples_df.selectExpr(
        "sum(weight)", "min(label) < max(label)", *sum_exprs
    )
    n, has_both_classes, *moments = summary_df.first()
    if n is None:
        return [(None, None)] * len(TERMS), False
    scaling_stats = [
        (total / n, math.sqrt(n * sum_sq - total**2) / n) for total, sum_sq in moments
    ]
    return scaling_stats, has_both_classes


def _fit_odds_ratios(examples_df: DataFrame, scaling_stats: list[tuple]) -> list[float]:
    scaled_cols = {
        term: (col(term) - mean) / (stddev or 1.0)
        for term, (mean, stddev) in zip(TERMS, scaling_stats)
    }
    estimator = LogisticRegression(
        regParam=2 * RIDGE_PENALTY,
        standardization=False,
        weightCol="weight",
        tol=1e-12,
        maxIter=500,
    )
    model = estimator.fit(
        examples_df.withColumns(scaled_cols).withColumn("features", as_vector(TERMS))
    )
    return [math.exp(coef) for coef in (model.intercept, *model.coefficients.toArray())]
