"""Per-patient blood pressure reports: profiles, resting levels, outliers, drift and predictors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    expr,
    regr_slope,
    regr_sxy,
    stddev_samp,
    try_divide,
    unix_date,
)

from cuffline.functions import clinical
from cuffline.functions.numbers import is_finite
from cuffline.functions.times import utc_day
from cuffline.operators.sequences import trailing_week_window

# The 99.9th percentile of the chi-squared distribution with two degrees of freedom.
OUTLIER_SQUARED_DISTANCE = 13.8

MIN_DRIFT_DAYS = 3

_MEASURES = {"sys": "systolique", "dia": "diastolique"}

# Tolerances for zero variance and perfect collinearity; smaller values count as rounding error.
_NEGLIGIBLE_VARIANCE = 1e-24
_NEGLIGIBLE_INDEPENDENCE = 1e-10


def estimate_profiles(usable_readings: DataFrame) -> DataFrame:
    """Compute the means, sample standard deviations and correlation of each patient's pressures."""
    stddevs = {suffix: stddev_samp(column) for suffix, column in _MEASURES.items()}
    correlation = try_divide(
        covar_samp(*_MEASURES.values()), stddevs["sys"] * stddevs["dia"]
    )
    return usable_readings.groupBy("id_patient").agg(
        count("*").alias("readings"),
        *(avg(column).alias(f"mean_{suffix}") for suffix, column in _MEASURES.items()),
        *(stddev.alias(f"sd_{suffix}") for suffix, stddev in stddevs.items()),
        correlation.alias("sys_dia_correlation"),
    )


def daily_series(usable_readings: DataFrame) -> DataFrame:
    """Aggregate pressures by patient and measurement day, with a 7-day moving mean of readings."""
    agg_funcs = {"mean": avg, "min": F.min, "max": F.max, "sum": F.sum}
    daily_stats = usable_readings.groupBy(
        "id_patient", utc_day("measured_at").alias("day")
    ).agg(
        count("*").alias("readings"),
        *(
            agg_func(column).alias(f"{prefix}_{suffix}")
            for suffix, column in _MEASURES.items()
            for prefix, agg_func in agg_funcs.items()
        ),
    )
    week_window = trailing_week_window("id_patient")
    moving_means = {
        f"mean_{suffix}_7d": F.sum(f"sum_{suffix}").over(week_window)
        / F.sum("readings").over(week_window)
        for suffix in _MEASURES
    }
    return daily_stats.withColumns(moving_means).drop("sum_sys", "sum_dia")


def with_resting_pressure(
    classified_readings: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Join patient profiles and add detrended and resting pressures.

    Detrended pressures exclude the circadian effect; resting pressures also exclude stress.
    """
    circadian_offset = clinical.circadian_amplitude(
        col("age")
    ) * clinical.circadian_factor("measured_at")
    detrended_sys = col("systolique") - circadian_offset
    detrended_dia = col("diastolique") - circadian_offset / 2
    return classified_readings.join(profiles, "id_patient", "left").withColumns(
        {
            "detrended_sys": detrended_sys,
            "detrended_dia": detrended_dia,
            "resting_sys": detrended_sys - col("impact"),
            "resting_dia": detrended_dia
            - col("impact") * clinical.RESTING_DIASTOLIC_SHARE,
        }
    )


def baseline_outliers(classified_readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return readings whose resting pressures are far from the profile by Mahalanobis distance."""
    r = col("correlation")
    valid_profiles = profiles.where(F.abs(r) < 1)
    for suffix in _MEASURES:
        stddev = col(f"ecart_type_{suffix}")
        valid_profiles = valid_profiles.where(
            is_finite(col(f"moyenne_{suffix}")) & is_finite(stddev) & (stddev > 0)
        )
    z_sys, z_dia = (
        expr(f"try_divide(resting_{s} - moyenne_{s}, ecart_type_{s})")
        for s in _MEASURES
    )
    squared_distance = try_divide(
        z_sys * z_sys - 2 * r * z_sys * z_dia + z_dia * z_dia, 1 - r * r
    )
    return (
        with_resting_pressure(classified_readings, valid_profiles)
        .withColumn("distance2", squared_distance)
        .where(col("distance2") > OUTLIER_SQUARED_DISTANCE)
        .select(
            "reading_id",
            "id_patient",
            "resting_sys",
            "resting_dia",
            "distance2",
            "niveau_alerte",
        )
    )


def baseline_drift(classified_readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fit a linear trend to each patient's daily resting systolic means and classify the drift.

    The circadian effect is linear in its amplitude, so days are averaged before joining profiles.
    """
    daily_means = classified_readings.groupBy(
        "id_patient", utc_day("measured_at").alias("day")
    ).agg(
        avg(col("systolique") - col("impact")).alias("unstressed"),
        avg(clinical.circadian_factor("measured_at")).alias("wave"),
    )
    x = unix_date("day")
    y = col("unstressed") - clinical.circadian_amplitude(col("age")) * col("wave")

    def predict(epoch_day: Column) -> Column:
        return avg(y) + regr_slope(y, x) * (epoch_day - avg(x))

    return (
        daily_means.join(profiles, "id_patient", "left")
        .groupBy("id_patient")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            predict(F.min(x)).alias("fitted_first"),
            predict(F.max(x)).alias("fitted_last"),
        )
        .where(col("days") >= MIN_DRIFT_DAYS)
        .withColumn("drift", clinical.trend(col("fitted_last"), col("fitted_first")))
    )


def fit_stress_and_rhythm(
    classified_readings: DataFrame, patients: DataFrame
) -> DataFrame:
    """Fit least-squares stress and circadian coefficients per age group and pressure measure.

    Fitting a per-patient intercept (fixed effects) is equivalent to summing the patients' centred
    cross-products, which leaves two equations in two unknowns per group.
    """
    pairs = {
        "ii": ("impact", "impact"),
        "iw": ("impact", "wave"),
        "ww": ("wave", "wave"),
    }
    pairs |= {
        f"{x[0]}_{y}": (x, y) for x in ("impact", "wave") for y in _MEASURES.values()
    }
    per_patient = (
        classified_readings.withColumn("wave", clinical.circadian_factor("measured_at"))
        .groupBy("id_patient")
        .agg(
            count("*").alias("n"),
            *(regr_sxy(*pair).alias(name) for name, pair in pairs.items()),
        )
    )
    per_group = (
        per_patient.join(patients, "id_patient")
        .groupBy("groupe_age")
        .agg(
            F.sum("n").alias("readings"),
            count("*").alias("patients"),
            *(F.sum(name).alias(name) for name in pairs),
        )
    )
    stack_args = ", ".join(f"'{y}', i_{y}, w_{y}" for y in _MEASURES.values())
    is_solvable = (
        f"least(ii, ww) > {_NEGLIGIBLE_VARIANCE} * readings"
        f" AND ii * ww - iw * iw > {_NEGLIGIBLE_INDEPENDENCE} * ii * ww"
    )
    return per_group.selectExpr(
        "*",
        f"IF({is_solvable}, ii * ww - iw * iw, NULL) AS determinant",
        f"stack({len(_MEASURES)}, {stack_args}) AS (measure, iy, wy)",
    ).selectExpr(
        "groupe_age",
        "measure",
        "readings",
        "patients",
        "(iy * ww - wy * iw) / determinant AS stress_factor",
        "(wy * ii - iy * iw) / determinant AS amplitude",
    )
