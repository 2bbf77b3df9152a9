"""Population-level statistics computed from classified readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    struct,
    when,
    xxhash64,
)

from cuffline.functions import clinical
from cuffline.functions.times import DAY, MINUTE, add_seconds, seconds_between, utc_day
from cuffline.operators.readings import (
    classify,
    deduplicate_readings,
    is_usable,
    unusable_reason,
)
from cuffline.operators.sequences import (
    last_per_key,
    time_slice,
    top_per_key,
    trailing_week_window,
    with_previous,
)
from cuffline.reports.dashboard import ALL, with_grand_total
from cuffline.schemas import READING_ARRIVAL_ORDER
from cuffline.storage import pin

PERCENTILES = {"p05": 5, "p50": 50, "p95": 95, "p99": 99}

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a 0.8% standard error.
_SKETCH_BITS = 14


def cohort_prevalence(classified_readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute hypertension and hypotension rates by age group and gender, with all subtotals."""
    per_patient = classified_readings.groupBy("id_patient").agg(
        count("*").alias("n"),
        expr("count_if(type_anomalie = 'HYPERTENSION') AS high"),
        expr("count_if(type_anomalie = 'HYPOTENSION') AS low"),
    )
    cohorts = (
        per_patient.join(patients, "id_patient")
        .cube("groupe_age", "genre_court")
        .agg(
            expr("sum(n) AS readings"),
            expr("count(*) AS patients"),
            expr("count_if(2 * high > n) AS hypertensive_patients"),
            expr("sum(high) / sum(n) AS hypertension_share"),
            expr("sum(low) / sum(n) AS hypotension_share"),
        )
        .fillna(ALL)
    )
    count_cols = ["readings", "patients", "hypertensive_patients"]
    return with_grand_total(cohorts, ["groupe_age", "genre_court"], count_cols)


def top_risk_patients(classified_readings: DataFrame, limit: int = 5) -> DataFrame:
    """Return each practitioner's top patients, ranked by critical readings and then by alerts."""
    alert_level = col("niveau_alerte")
    alerted_patients = (
        classified_readings.where("id_praticien IS NOT NULL")
        .groupBy("id_praticien", "id_patient")
        .agg(
            count("*").alias("readings"),
            count_if(clinical.is_alert_level(alert_level)).alias("alerts"),
            count_if(alert_level == clinical.CRITICAL).alias("critical"),
            avg("score_risque").alias("mean_risk"),
        )
        .where("alerts > 0")
    )
    order = [desc("critical"), desc("alerts"), asc("id_patient")]
    return top_per_key(alerted_patients, ["id_praticien"], order, limit).select(
        "id_praticien", "position", *alerted_patients.columns[1:]
    )


def silent_patients(
    readings: DataFrame, profiles: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Return registered patients with no usable reading in the last `lookback_seconds`.

    The lookback is measured from the arrival time of the latest raw reading.
    """
    cutoff = readings.agg(add_seconds(F.max("received_at"), -lookback_seconds)).scalar()
    latest_readings = classify(
        last_per_key(readings.where(is_usable()), ["id_patient"], READING_ARRIVAL_ORDER)
    )
    inactive_patients = pin(
        profiles.select("id_patient")
        .join(latest_readings, "id_patient", "left")
        .selectExpr(
            "id_patient", "received_at AS last_usable_at", "categorie AS last_categorie"
        )
        .where(isnull("last_usable_at") | (col("last_usable_at") <= cutoff))
    )
    unusable_readings = deduplicate_readings(
        readings.where(unusable_reason().isNotNull()), "id_patient", "received_at"
    )
    unusable_counts = (
        unusable_readings.join(inactive_patients, "id_patient")
        .where("last_usable_at IS NULL OR received_at > last_usable_at")
        .groupBy("id_patient")
        .agg(count("*").alias("unusable_since"))
    )
    return inactive_patients.join(unusable_counts, "id_patient", "left").fillna(
        0, ["unusable_since"]
    )


def stress_reclassification(classified_readings: DataFrame) -> DataFrame:
    """Count readings by category before and after stress adjustment, with the effect on alerts."""
    measured_category = clinical.classify_blood_pressure(
        col("systolique"), col("diastolique")
    )
    was_alert, is_alert = (
        clinical.is_alert_level(clinical.build_risk_columns(col(name))["niveau_alerte"])
        for name in ("measured_categorie", "adjusted_categorie")
    )
    effect = (
        when(was_alert == is_alert, "none")
        .when(is_alert, "alert_created")
        .otherwise("alert_hidden")
    )
    share = col("readings") / F.sum("readings").over(
        Window.partitionBy("measured_categorie")
    )
    return (
        classified_readings.groupBy(
            measured_category.alias("measured_categorie"),
            col("categorie").alias("adjusted_categorie"),
        )
        .agg(
            count("*").alias("readings"), count_distinct("id_patient").alias("patients")
        )
        .select(
            "measured_categorie",
            "adjusted_categorie",
            effect.alias("effect"),
            "readings",
            "patients",
            share.alias("share"),
        )
    )


def category_transitions(
    classified_readings: DataFrame, max_gap_seconds: int = MINUTE
) -> DataFrame:
    """Compute category transition probabilities between each patient's consecutive readings.

    Pairs of readings more than `max_gap_seconds` apart are excluded.
    """
    reading_pairs = with_previous(
        classified_readings.select(
            "id_patient", "measured_at", "reading_id", "categorie"
        ),
        key="id_patient",
        order=["measured_at", "reading_id"],
        slice_of=time_slice("measured_at"),
        value=struct("categorie", "measured_at"),
        depth=1,
    )
    previous = col("previous")[0]
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_categorie"))
    return (
        reading_pairs.where(
            seconds_between(previous["measured_at"], "measured_at") <= max_gap_seconds
        )
        .groupBy(
            previous["categorie"].alias("from_categorie"),
            col("categorie").alias("to_categorie"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("id_patient").alias("patients"),
        )
        .withColumn("probability", col("transitions") / total_outgoing)
    )


def pressure_percentiles(usable_readings: DataFrame) -> DataFrame:
    """Compute daily percentiles of systolic and diastolic pressure.

    Plausible pressures take fewer than 200 integer values, so a histogram is as compact as a
    sketch and gives exact results.
    """
    histogram = (
        usable_readings.withColumn("day", utc_day("measured_at"))
        .unpivot("day", ["systolique", "diastolique"], "measure", "pressure")
        .groupBy("day", "measure", "pressure")
        .count()
    )
    daily_window = Window.partitionBy("day", "measure")
    window_counts = {
        "total": F.sum("count").over(daily_window),
        "up_to": F.sum("count").over(daily_window.orderBy("pressure")),
    }
    percentiles = (
        expr(f"min(pressure) FILTER (WHERE 100 * up_to >= {percent} * total) AS {name}")
        for name, percent in PERCENTILES.items()
    )
    return (
        histogram.withColumns(window_counts)
        .groupBy("day", "measure")
        .agg(F.sum("count").alias("readings"), *percentiles)
    )


def distinct_alerted_patients(classified_readings: DataFrame) -> DataFrame:
    """Count alerts per day and level, with daily and trailing-week distinct patient estimates.

    Each day's HyperLogLog sketch is built once and merged into every week that includes that day.
    """
    daily_sketches = (
        _filter_alerts(classified_readings)
        .groupBy(utc_day("received_at").alias("day"), "niveau_alerte")
        .agg(
            count("*").alias("alerts"),
            hll_sketch_agg(xxhash64("id_patient"), _SKETCH_BITS).alias("sketch"),
        )
    )
    week_window = trailing_week_window("niveau_alerte")
    return daily_sketches.select(
        "day",
        "niveau_alerte",
        "alerts",
        hll_sketch_estimate("sketch").alias("patients"),
        hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
            "patients_7d"
        ),
    )


def frequent_alert_patients(
    classified_readings: DataFrame, share_threshold: float = 0.002
) -> DataFrame:
    """Return patients whose share of all alerts exceeds `share_threshold`, with exact counts."""
    counts = (
        _filter_alerts(classified_readings)
        .groupBy("id_patient")
        .agg(count("*").alias("alerts"))
    )
    total = counts.agg(F.sum("alerts")).scalar()
    is_frequent = col("alerts") > col("total_alerts") * share_threshold
    return counts.withColumn("total_alerts", total).where(is_frequent)


def _filter_alerts(classified_readings: DataFrame) -> DataFrame:
    return classified_readings.where(clinical.is_alert_level(col("niveau_alerte")))
