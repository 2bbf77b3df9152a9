"""Data quality checks that apply plausibility rules to raw, uncleaned profiles and readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, isnan, lit, struct, when

from cuffline.functions import clinical
from cuffline.operators.readings import deduplicate_readings
from cuffline.operators.register import AGE_RANGE, BMI_RANGE


def rule_report(profiles: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per rule, counting rows that `passed`, `failed` or are `missing` a value."""
    profile_rules = {
        "profile_age": _nan_to_null("age").between(*AGE_RANGE),
        "profile_imc": _nan_to_null("imc").between(*BMI_RANGE),
        **_pressure_rules(
            "profile", _nan_to_null("moyenne_sys"), _nan_to_null("moyenne_dia")
        ),
    }
    reading_rules = _pressure_rules(
        "reading", _nan_to_null("systolique"), _nan_to_null("diastolique")
    )
    return _count_rule_results(profiles, profile_rules).unionByName(
        _count_rule_results(deduplicate_readings(readings), reading_rules)
    )


def _nan_to_null(column: str) -> Column:
    return when(~isnan(column), col(column))


def _pressure_rules(
    prefix: str, systolic: Column, diastolic: Column
) -> dict[str, Column]:
    return {
        f"{prefix}_sys": systolic.between(*clinical.SYSTOLIC_RANGE),
        f"{prefix}_dia": diastolic.between(*clinical.DIASTOLIC_RANGE),
        f"{prefix}_gap": clinical.has_valid_pulse_pressure(systolic, diastolic),
    }


def _count_rule_results(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Count the results of all rules in one pass. A rule is null if one of its inputs is null."""
    rule_counts = (
        struct(
            lit(name).alias("rule"),
            count_if(condition).alias("passed"),
            count_if(~condition).alias("failed"),
            count_if(condition.isNull()).alias("missing"),
        )
        for name, condition in rules.items()
    )
    return df.agg(array(*rule_counts).alias("lines")).select(inline("lines"))
