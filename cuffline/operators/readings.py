"""Validate, adjust and classify flat readings from the blood pressure monitors."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from cuffline.functions import clinical
from cuffline.functions.numbers import standard_normal
from cuffline.operators.columns import Stages, with_staged_columns

JITTER_SEED = 12345
JITTER_SPREAD = 0.1


@cache
def is_usable() -> Column:
    """Check that the pressures are plausible. Evaluates to null when a pressure is null.

    When used as a filter, the predicate is pushed down to the Parquet scan.
    """
    return clinical.is_plausible(col("systolique"), col("diastolique"))


@cache
def unusable_reason() -> Column:
    """Return the first failed check ('missing', 'range' or 'gap'), or null for a usable reading."""
    systolic = col("systolique")
    diastolic = col("diastolique")
    return (
        when((zeroifnull(systolic) == 0) | (zeroifnull(diastolic) == 0), "missing")
        .when(~clinical.in_range(systolic, diastolic), "range")
        .when(~clinical.has_valid_pulse_pressure(systolic, diastolic), "gap")
    )


def deduplicate_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate readings, selecting the ID, both pressures and the given columns.

    Rows with the same ID are identical, so only the requested columns are read and shuffled,
    and duplicates are combined map-side before the shuffle.
    """
    return readings.select(
        "reading_id", "systolique", "diastolique", *columns
    ).distinct()


def get_usable_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Filter to readings with plausible pressures and apply `deduplicate_readings`."""
    return deduplicate_readings(readings.where(is_usable()), *columns)


def get_classified_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return the result of `get_usable_readings` with the columns added by `classify`."""
    return classify(get_usable_readings(readings, "niveau_stress", *columns))


def classify(usable_readings: DataFrame, jitter_seed: int | None = None) -> DataFrame:
    """Add the stress `level` and `impact`, adjusted pressures, `categorie` and its risk columns.

    If a seed is given, the impact on each pressure is scaled by a normally distributed factor
    (`factor_sys`, `factor_dia`) that depends only on the seed and the reading ID.
    """
    return with_staged_columns(usable_readings, _classification_stages(jitter_seed))


@cache
def _classification_stages(jitter_seed: int | None) -> Stages:
    def build_jitter_factor(random_stream: str) -> Column:
        if jitter_seed is None:
            return lit(1.0)
        return (
            standard_normal(col("reading_id"), jitter_seed, random_stream)
            * JITTER_SPREAD
            + 1
        )

    stress = col("niveau_stress")
    impact = col("impact")
    systolic_adjusted = col("systolique_ajustee")
    systolic = clinical.adjusted_systolic(col("systolique"), impact * col("factor_sys"))
    diastolic = clinical.adjusted_diastolic(
        col("diastolique"), impact * col("factor_dia"), systolic_adjusted
    )
    return (
        {
            "lecture_pa": clinical.format_reading("systolique", "diastolique"),
            "level": clinical.stress_level(stress),
            "impact": clinical.stress_impact(stress),
            "factor_sys": build_jitter_factor("systolic"),
            "factor_dia": build_jitter_factor("diastolic"),
        },
        {"systolique_ajustee": systolic},
        {"diastolique_ajustee": diastolic},
        {
            "categorie": clinical.classify_blood_pressure(
                systolic_adjusted, col("diastolique_ajustee")
            )
        },
        clinical.build_risk_columns(col("categorie")),
    )
