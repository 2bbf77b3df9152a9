"""Evaluation metrics for classifier predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

# Scores are rounded to this many decimals before ranking, which bounds the number of ROC points.
_SCORE_DECIMALS = 5


def compute_binary_metrics(
    scored_df: DataFrame, label_col: str, group_col: str, weight: str = "1"
) -> DataFrame:
    """Compute the reading count, positive count, accuracy and ROC AUC per value of `group_col`.

    `weight` names a column holding the number of readings each row represents.
    """
    score_counts_df = scored_df.groupBy(
        group_col, F.round("ml_proba", _SCORE_DECIMALS).alias("score")
    ).agg(
        expr(f"sum(IF({label_col}, {weight}, 0)) AS yes"),
        expr(f"sum(IF({label_col}, 0, {weight})) AS no"),
        expr(f"sum(IF(ml_prediction = {label_col}, {weight}, 0)) AS hits"),
    )
    negatives_below = (
        F.sum("no").over(Window.partitionBy(group_col).orderBy("score")) - col("no") / 2
    )
    return (
        score_counts_df.withColumn("outranked", negatives_below)
        .groupBy(group_col)
        .agg(
            expr("sum(yes + no) AS readings"),
            expr("sum(yes) AS positives"),
            expr("sum(hits) / sum(yes + no) AS accuracy"),
            expr(
                "try_divide(sum(yes * outranked), double(sum(yes)) * sum(no)) AS roc_auc"
            ),
        )
    )


def confusion_matrix(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Count rows by label and prediction, with each count's share of the label's total."""
    counts_df = scored_df.groupBy(label_col, "ml_prediction").agg(
        count("*").alias("readings")
    )
    return counts_df.withColumn(
        "share", col("readings") / F.sum("readings").over(Window.partitionBy(label_col))
    )
