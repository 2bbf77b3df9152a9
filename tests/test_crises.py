"""Tests comparing time-sliced crisis labelling with a sequential reference implementation."""

import math
import random
from functools import partial

import pytest

from cuffline import schemas
from cuffline.operators import crises
from cuffline.operators.sequences import SLICE_SETTING
from tests.builders import START, make_dataframe, make_reading, rows_of

HIGH, ORDINARY = (185, 95), (120, 80)


def expected_crisis_labels(
    readings: list[dict], states: dict | None = None, memory: float = math.inf
) -> list[tuple]:
    """Return each reading's event and counter. States are (counter, start, duration), with times in seconds."""
    states = dict(states or {})
    last_seen = {}
    labels = []
    for row in sorted(
        readings, key=lambda row: (row["received_at"], row["reading_id"])
    ):
        patient = row["id_patient"]
        now = (row["received_at"] - START).total_seconds()
        if now - last_seen.get(patient, now) >= memory:
            states.pop(patient)
        counter, start, duration = states.get(patient, (0, None, None))
        if start is not None and now - start < duration:
            event = "IN"
        elif start is not None or row["systolique"] < 180:
            event = "NORMAL" if start is None else "END"
            counter = 0
            start = None
        elif (counter := counter + 1) < 3:
            event = "COUNT"
        else:
            event = "START"
            start = now
            duration = row["duree_crise_secondes"]
        states[patient], last_seen[patient] = (counter, start, duration), now
        labels.append((row["reading_id"], event, counter))
    return sorted(labels)


def generate_readings(rng: random.Random, patients: int, each: int) -> list[dict]:
    rows = []
    for patient in range(patients):
        high_probability = rng.choice((0.5, 0.8, 1))
        span_seconds = rng.choice((20, 200, 2000))
        for _ in range(each):
            pressures = HIGH if rng.random() < high_probability else ORDINARY
            duration = rng.choice((-1, 0, 1, 2.5, 5, 7, 30, 300))
            rows.append(
                make_reading(
                    len(rows),
                    rng.randint(0, span_seconds),
                    pressures,
                    f"p{patient}",
                    duree_crise_secondes=duration,
                )
            )
    return rows


@pytest.fixture
def slice_by(spark):
    """Yield a slice length setter, and shrink Arrow batches so that slices often span two."""
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch_size_key, 97)
    yield partial(spark.conf.set, SLICE_SETTING)
    spark.conf.unset(SLICE_SETTING)
    spark.conf.unset(batch_size_key)


def collect_labels(labelled_df) -> list[tuple]:
    return rows_of(labelled_df, "reading_id", "event", "counter")


def test_crisis_state_transitions(spark):
    steps = [
        (0, HIGH, "COUNT", 1),
        (1, ORDINARY, "NORMAL", 0),
        (2, HIGH, "COUNT", 1),
        (90_000, (150, 120), "COUNT", 2),
        (90_001, HIGH, "START", 3),
        (90_031.099999, ORDINARY, "IN", 3),
        (90_031.1, HIGH, "END", 0),
        (90_031.1, HIGH, "COUNT", 1),
    ]
    rows = [
        make_reading(n, step[0], step[1], duree_crise_secondes=30.1)
        for n, step in enumerate(steps)
    ]
    labelled_df = crises.crisis_events(make_dataframe(spark, rows * 2, schemas.READING))
    assert collect_labels(labelled_df) == [
        (n, *step[2:]) for n, step in enumerate(steps)
    ]


@pytest.mark.parametrize("slice_seconds", [1, 7, 60, 3600])
def test_labels_are_independent_of_slice_length(spark, slice_by, slice_seconds):
    slice_by(slice_seconds)
    rows = generate_readings(random.Random(slice_seconds), patients=150, each=160)
    labelled_df = crises.label_crises(make_dataframe(spark, rows, schemas.READING))
    assert collect_labels(labelled_df) == expected_crisis_labels(rows)


def test_state_expires_after_inactivity(spark):
    rows = generate_readings(random.Random(1), patients=60, each=80)
    readings_df = make_dataframe(spark, rows, schemas.READING)
    labelled_df = crises.label_crises(readings_df, forget_after_seconds=20)
    assert collect_labels(labelled_df) == expected_crisis_labels(rows, memory=20)


def test_labelling_resumes_from_any_initial_state(spark, slice_by):
    slice_by(10)
    rng = random.Random(2)
    rows = generate_readings(rng, patients=200, each=40)
    states = {
        f"p{n}": (
            rng.choice((-30, -2, 0, 1, 2, 3, 8)),
            rng.choice((None, None, -50, -3, 90)),
            25,
        )
        for n in range(180)
    }

    def to_epoch_micros(seconds):
        return round((START.timestamp() + seconds) * 1e6)

    state_rows = [
        {"id_patient": patient, "counter": counter}
        | (
            {}
            if start is None
            else {
                "started": to_epoch_micros(start),
                "deadline": to_epoch_micros(start + duration),
            }
        )
        for patient, (counter, start, duration) in states.items()
    ]
    readings_df = make_dataframe(spark, rows, schemas.READING)
    labelled_df = crises.label_crises(
        readings_df, make_dataframe(spark, state_rows, crises.CARRIED_STATE_FIELDS)
    )
    assert collect_labels(labelled_df) == expected_crisis_labels(rows, states)
