"""Model features and labels. No feature depends on a later reading (no look-ahead leakage)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    sequence,
    struct,
    when,
    zeroifnull,
)

from cuffline.functions import clinical
from cuffline.functions.times import DAY, MINUTE, period_number, seconds_between
from cuffline.operators.crises import crisis_events
from cuffline.operators.readings import classify, get_usable_readings
from cuffline.operators.sequences import time_slice, with_previous
from cuffline.operators.trend import mean_of_previous
from cuffline.schemas import READING_ARRIVAL_ORDER

# Threshold labels depend only on the current reading, so their models exclude the trend. This also
# bounds the number of distinct examples: 171 systolic x 101 diastolic values x 10 stress levels.
READING_FEATURES = (
    "systolique",
    "diastolique",
    "stress_level",
    "pulse_pressure",
    "mean_arterial",
)
FEATURES = (*READING_FEATURES, "trend_delta")

# `pause` is the number of seconds since the patient's previous reading, bucketed on a log2 scale.
WARNING_FEATURES = ("systolique", "diastolique", "stress_level", "trend_delta", "pause")
WARNING_HORIZON_SECONDS = MINUTE

# One in every N readings is held out for the test set.
HOLD_OUT_EVERY = 5


def risk_features(readings: DataFrame) -> DataFrame:
    """Return the `FEATURES`, threshold labels and `is_test` flag for each usable reading."""
    usable_df = get_usable_readings(
        readings, "id_patient", "received_at", "niveau_stress"
    )
    classified_df = classify(_with_history(usable_df, col("systolique")))
    return _with_features(classified_df, mean_of_previous(col("previous"))).selectExpr(
        "reading_id",
        "id_patient",
        *FEATURES,
        "categorie AS label_categorie",
        "anomalie_detectee AS label_anomalie",
        f"reading_id % {HOLD_OUT_EVERY} = 0 AS is_test",
    )


def record_features(records_df: DataFrame) -> DataFrame:
    """Add `FEATURES` to enriched records that already have their trend columns."""
    pressure_cols = {
        name: col(f"pression_{name}") for name in ("systolique", "diastolique")
    }
    return _with_features(records_df.withColumns(pressure_cols), col("previous_mean"))


def warning_features(readings: DataFrame) -> DataFrame:
    """Return the `WARNING_FEATURES` and `label` for each reading whose event is NORMAL.

    The label is true if a crisis starts within the warning horizon.
    """
    events_df = crisis_events(readings, "niveau_stress")
    history_df = _with_history(events_df, struct("systolique", "received_at"))
    gap_seconds = least(
        seconds_between(col("previous")[0]["received_at"], "received_at"), lit(DAY)
    )
    timeline_df = (
        _with_features(history_df, mean_of_previous(col("previous.systolique")))
        .withColumn("pause", floor(log2(gap_seconds + 1)))
        .where("event IN ('NORMAL', 'START')")
        .select("id_patient", *READING_ARRIVAL_ORDER, "event", *WARNING_FEATURES)
    )
    return _with_warning_label(timeline_df).where("event = 'NORMAL'").drop("event")


def _with_warning_label(timeline_df: DataFrame) -> DataFrame:
    """Add `label`, which is true if a crisis starts within the warning horizon.

    Rows are bucketed into horizon-length periods. Each START row is duplicated into the previous
    period so that the window can look ahead across the boundary.
    """
    period = period_number("received_at", WARNING_HORIZON_SECONDS)
    is_start = col("event") == "START"
    periods = sequence(period - is_start.cast("int"), period)
    lookahead_window = Window.partitionBy("id_patient", "period").orderBy(
        *map(desc, READING_ARRIVAL_ORDER)
    )
    next_start = F.min(when(is_start, col("received_at"))).over(lookahead_window)
    within_horizon = coalesce(
        seconds_between("received_at", next_start) <= WARNING_HORIZON_SECONDS,
        lit(False),
    )
    exploded_df = timeline_df.withColumn("period", explode(periods))
    return exploded_df.withColumn("label", within_horizon).drop("period")


def _with_history(usable_df: DataFrame, value: Column) -> DataFrame:
    return with_previous(
        usable_df,
        key="id_patient",
        order=READING_ARRIVAL_ORDER,
        slice_of=time_slice("received_at"),
        value=value,
        depth=clinical.TREND_WINDOW_SIZE,
    )


def _with_features(df: DataFrame, previous_mean: Column) -> DataFrame:
    return df.withColumns(
        {
            "stress_level": clinical.stress_level(col("niveau_stress")),
            "pulse_pressure": expr("systolique - diastolique"),
            "mean_arterial": expr("(systolique + 2 * diastolique) / 3"),
            "trend_delta": zeroifnull(col("systolique") - previous_mean),
        }
    )
