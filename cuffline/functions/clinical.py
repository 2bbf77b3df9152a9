"""Clinical rules: plausibility, stress, circadian rhythm, categories, alerts and trends."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    element_at,
    greatest,
    least,
    lit,
    pmod,
    sin,
    when,
)

from cuffline.functions.text import lookup_value
from cuffline.functions.times import MINUTE, period_number

# Plausible ranges in mmHg (inclusive) and the minimum systolic-diastolic difference (exclusive).
SYSTOLIC_RANGE = (70, 240)
DIASTOLIC_RANGE = (40, 140)
MIN_PULSE_PRESSURE = 15

# Hypertensive crisis thresholds (inclusive).
CRISIS_SYSTOLIC = 180
CRISIS_DIASTOLIC = 120

# Systolic increase in mmHg at stress levels 1 to 10, and the fraction of it applied to the
# diastolic pressure when adjusting a reading and when estimating the resting pressure.
STRESS_IMPACT = (0.0, 0.0, 2.0, 4.0, 6.0, 9.0, 12.0, 15.0, 18.0, 21.0)
DEFAULT_STRESS = 5
ADJUSTED_DIASTOLIC_SHARE = 0.5
RESTING_DIASTOLIC_SHARE = 0.45

# Systolic circadian rhythm: amplitudes in mmHg and the UTC hour at which the pressure rises
# through its mean. The diastolic amplitude is half as large.
CIRCADIAN_AMPLITUDE = 6.0
CIRCADIAN_AMPLITUDE_YOUNG = 4.0
CIRCADIAN_RISING_HOUR = 4

ADULT_AGE = 18
SENIOR_AGE = 65

# Number of preceding values averaged for the trend baseline, and the tolerance in mmHg.
TREND_WINDOW_SIZE = 3
TREND_TOLERANCE = 5


class RiskAssessment(NamedTuple):
    """Risk attributes of a blood-pressure category. Field names match the record's columns."""

    type_anomalie: str
    anomalie_detectee: bool
    score_risque: float
    niveau_alerte: str


NORMAL = "NORMALE"

# Risk assessment per category, ordered from lowest to highest pressure.
RISK_BY_CATEGORY = {
    "HYPOTENSION": RiskAssessment("HYPOTENSION", True, 0.55, "MOYEN"),
    NORMAL: RiskAssessment("AUCUN", False, 0.05, "AUCUN"),
    "ELEVEE": RiskAssessment("ELEVEE", True, 0.25, "BAS"),
    "HYPERTENSION_STADE_1": RiskAssessment("HYPERTENSION", True, 0.55, "MOYEN"),
    "HYPERTENSION_STADE_2": RiskAssessment("HYPERTENSION", True, 0.80, "ELEVE"),
    "CRISE_HYPERTENSIVE": RiskAssessment("HYPERTENSION", True, 0.95, "CRITIQUE"),
}

CRITICAL = "CRITIQUE"
URGENT_LEVELS = ("ELEVE", CRITICAL)
ALERT_LEVELS = ("MOYEN", *URGENT_LEVELS)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [low, high]."""
    return greatest(least(value, lit(high)), lit(low))


def has_valid_pulse_pressure(systolic: Column, diastolic: Column) -> Column:
    return diastolic < systolic - float(MIN_PULSE_PRESSURE)


def in_range(systolic: Column, diastolic: Column) -> Column:
    return systolic.between(*SYSTOLIC_RANGE) & diastolic.between(*DIASTOLIC_RANGE)


def is_plausible(systolic: Column, diastolic: Column) -> Column:
    return in_range(systolic, diastolic) & has_valid_pulse_pressure(systolic, diastolic)


def is_crisis_level(systolic: Column, diastolic: Column) -> Column:
    return (systolic >= CRISIS_SYSTOLIC) | (diastolic >= CRISIS_DIASTOLIC)


def stress_level(raw_level: Column) -> Column:
    """Clamp the reported stress level to the valid range, using the default for null."""
    return clamp(coalesce(raw_level, lit(DEFAULT_STRESS)), 1, len(STRESS_IMPACT)).cast(
        "int"
    )


def stress_impact(raw_level: Column) -> Column:
    return element_at(lit(list(STRESS_IMPACT)), stress_level(raw_level))


def adjusted_systolic(systolic: Column, impact: Column) -> Column:
    return clamp(systolic + impact, *SYSTOLIC_RANGE)


def adjusted_diastolic(
    diastolic: Column, impact: Column, systolic_adjusted: Column
) -> Column:
    """Adjust for stress, staying in range and at least `MIN_PULSE_PRESSURE` below the systolic."""
    adjusted = clamp(diastolic + impact * ADJUSTED_DIASTOLIC_SHARE, *DIASTOLIC_RANGE)
    return least(adjusted, systolic_adjusted - MIN_PULSE_PRESSURE)


def classify_blood_pressure(systolic: Column, diastolic: Column) -> Column:
    """Return the 2017 ACC/AHA category, with hypotension taking precedence over all others."""
    return (
        when((systolic < 90) | (diastolic < 60), "HYPOTENSION")
        .when(is_crisis_level(systolic, diastolic), "CRISE_HYPERTENSIVE")
        .when((systolic >= 140) | (diastolic >= 90), "HYPERTENSION_STADE_2")
        .when((systolic >= 130) | (diastolic >= 80), "HYPERTENSION_STADE_1")
        .when(systolic >= 120, "ELEVEE")
        .otherwise(NORMAL)
    )


def build_risk_columns(category_name: Column) -> dict[str, Column]:
    """Return a category's anomaly type and flag, risk score and alert level by column name."""
    return {
        field: lookup_value(
            category_name,
            {name: getattr(risk, field) for name, risk in RISK_BY_CATEGORY.items()},
        )
        for field in RiskAssessment._fields
    }


def is_alert_level(level: Column) -> Column:
    return level.isin(*ALERT_LEVELS)


def format_reading(systolic: Column | str, diastolic: Column | str) -> Column:
    return concat_ws("/", systolic, diastolic)


def trend(value: Column, baseline: Column) -> Column:
    """Classify the trend as 'AUGMENTE', 'DIMINUE' or 'STABLE'. A null baseline gives 'STABLE'."""
    delta = value - baseline
    return (
        when(delta > TREND_TOLERANCE, "AUGMENTE")
        .when(delta < -TREND_TOLERANCE, "DIMINUE")
        .otherwise("STABLE")
    )


def age_group(age: Column) -> Column:
    return (
        when(age < ADULT_AGE, "jeune")
        .when(age < SENIOR_AGE, "adulte")
        .otherwise("senior")
    )


def circadian_factor(timestamp: Column | str) -> Column:
    """Return the circadian factor, from -1 to 1, at the timestamp's UTC hour and minute."""
    hour = pmod(period_number(timestamp, MINUTE), lit(24 * 60)) / 60
    return sin((hour - CIRCADIAN_RISING_HOUR) * math.tau / 24)


def circadian_amplitude(age: Column) -> Column:
    return when(age < ADULT_AGE, CIRCADIAN_AMPLITUDE_YOUNG).otherwise(
        CIRCADIAN_AMPLITUDE
    )
