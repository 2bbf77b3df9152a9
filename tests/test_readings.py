"""Tests for validation, adjustment and classification of flat readings."""

import math

import numpy as np
import pytest

from cuffline import schemas
from cuffline.functions.times import format_iso, utc_day
from cuffline.operators import readings
from cuffline.plans import readings as plans
from cuffline.reports.physiology import estimate_profiles, fit_stress_and_rhythm
from tests.builders import timestamp_at, make_dataframe, make_reading, rows_of
from tests.comparison import run_sql

PRESSURES_BY_CATEGORY = {
    "HYPOTENSION": [(89, 70), (90, 59), (200, 55)],
    "NORMALE": [(90, 60), (119, 79)],
    "ELEVEE": [(120, 79), (129, 60)],
    "HYPERTENSION_STADE_1": [(119, 80), (130, 79), (139, 89)],
    "HYPERTENSION_STADE_2": [(140, 89), (139, 90), (179, 119)],
    "CRISE_HYPERTENSIVE": [(180, 119), (179, 120)],
}


def test_classifies_boundary_values(spark):
    expected = [
        (*pair, category)
        for category, pairs in PRESSURES_BY_CATEGORY.items()
        for pair in pairs
    ]
    rows = [
        make_reading(reading_id, 0, case[:2])
        for reading_id, case in enumerate(expected)
    ]
    classified_df = readings.get_classified_readings(
        make_dataframe(spark, rows, schemas.READING)
    )
    assert rows_of(classified_df, "systolique", "diastolique", "categorie") == sorted(
        expected
    )


def test_stress_raises_both_pressures(spark):
    impact_by_level = {None: 6, -1: 0, 2: 0, 3: 2, 5: 6, 6: 9, 10: 21, 99: 21}
    rows = [
        make_reading(n, 0, (100, 70), niveau_stress=level)
        for n, level in enumerate(impact_by_level)
    ]
    adjusted_df = readings.get_classified_readings(
        make_dataframe(spark, rows * 2, schemas.READING)
    )
    assert rows_of(
        adjusted_df, "reading_id", "systolique_ajustee", "diastolique_ajustee"
    ) == [
        (n, 100 + impact, 70 + impact / 2)
        for n, impact in enumerate(impact_by_level.values())
    ]


def test_jitter_is_gaussian_independent_and_deterministic_per_reading(spark, data_root):
    result_pdf = (
        plans.adjust_with_jitter(spark, str(data_root / "sf0.01")).toArrow().to_pandas()
    )
    factors = result_pdf[["factor_sys", "factor_dia"]]
    tolerance = 0.5 / math.sqrt(len(result_pdf))
    assert np.allclose(factors.mean(), 1, atol=tolerance)
    assert np.allclose(factors.std(), 0.1, atol=tolerance)
    assert np.allclose(((factors - 1).abs() < 0.1).mean(), 0.6827, atol=0.01)
    assert abs(factors.corr().iloc[0, 1]) < 10 * tolerance

    sample = result_pdf.iloc[0]
    single_row_df = make_dataframe(
        spark, [make_reading(sample.reading_id, 0, niveau_stress=10)], schemas.READING
    )
    [recomputed] = readings.classify(single_row_df, readings.JITTER_SEED).collect()
    assert recomputed.systolique_ajustee == pytest.approx(110 + 21 * sample.factor_sys)
    assert recomputed.diastolique_ajustee == pytest.approx(
        70 + 10.5 * sample.factor_dia
    )


def test_timestamps_are_formatted_in_utc(spark):
    expected_iso = {
        0: "2026-02-23T00:00:00+00:00",
        -0.00025: "2026-02-22T23:59:59.999750+00:00",
        13 * 86_400 + 9_000.000001: "2026-03-08T02:30:00.000001+00:00",
    }
    timestamps_df = make_dataframe(
        spark,
        [{"t": timestamp_at(seconds)} for seconds in expected_iso],
        {"t": "timestamp"},
    )
    formatted_df = timestamps_df.select(
        format_iso("t").alias("text"), utc_day("t").cast("string").alias("day")
    )
    assert rows_of(formatted_df) == sorted(
        (text, text[:10]) for text in expected_iso.values()
    )


def test_undefined_statistics_are_null(spark):
    rows = [
        make_reading(1, 0, (120, 70)),
        make_reading(2, 1, (120, 80), niveau_stress=9),
        make_reading(3, 0, patient="p2"),
    ]
    classified_df = readings.classify(make_dataframe(spark, rows, schemas.READING))
    assert rows_of(
        estimate_profiles(classified_df), "id_patient", "sd_sys", "sys_dia_correlation"
    ) == [
        ("p1", 0.0, None),
        ("p2", None, None),
    ]
    patients_df = classified_df.selectExpr(
        "id_patient", "'adulte' AS groupe_age"
    ).distinct()
    fit_df = fit_stress_and_rhythm(classified_df, patients_df)
    assert (
        rows_of(fit_df, "readings", "stress_factor", "amplitude")
        == [(3, None, None)] * 2
    )


def test_approx_distinct_patient_counts_are_within_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact = sorted(
        tuple(row.values())
        for row in run_sql("exact_alerted_patients", data_dir).to_pylist()
    )
    estimated = rows_of(plans.distinct_alerted_patients(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for actual, expected in zip(estimated, exact):
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)
