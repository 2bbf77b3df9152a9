"""Test cases for the plans: small boundary-value inputs with hand-computed expected results.

All people and measurements are synthetic.
"""

import datetime as dt
import json
from typing import NamedTuple

from tests.builders import (
    ABSENT,
    DAY_SECONDS,
    timestamp_at,
    make_extension,
    make_message,
    make_observation,
    profile,
    make_reading,
    make_saved_state,
)

HOUR_SECONDS = 3600
# The circadian offset is zero at 04:00 and reaches its full amplitude at 10:00.
FOUR, TEN = 4 * HOUR_SECONDS, 10 * HOUR_SECONDS
FIRST = dt.date(2026, 2, 23)
SECOND = dt.date(2026, 2, 24)

CALM = (110, 70)
RAISED = (125, 70)
STAGE_1 = (135, 70)
STAGE_2 = (150, 95)
HIGH, LOW, WILD = (190, 100), (85, 50), (300, 70)
NORMAL, CRISIS = "NORMALE", "CRISE_HYPERTENSIVE"
STAFF = [{"id_praticien": "d1", "nom_praticien": "Dr A"}, {"id_praticien": "idle"}]


class PlanExample(NamedTuple):
    """A plan's input tables, columns to check and expected rows. Unlisted tables are empty."""

    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def make_message_input(
    *specs: str | None | tuple, name: str = "observation_messages"
) -> dict:
    """Build messages at offsets from 0. A spec is a value or the remaining `make_message` args."""
    rows = [
        make_message(offset, *spec if isinstance(spec, tuple) else [spec])
        for offset, spec in enumerate(specs)
    ]
    return {name: rows}


def make_reading_input(*specs: tuple | dict) -> dict:
    """Build readings with ids from 1, each duplicated. A spec's trailing dict overrides columns."""
    call_args = [
        (spec[:-1], spec[-1]) if isinstance(spec[-1], dict) else (spec, {})
        for spec in specs
    ]
    return {
        "bp_readings": [
            make_reading(n, *args, **overrides)
            for n, (args, overrides) in enumerate(call_args, 1)
        ]
        * 2
    }


def make_crisis_readings(start: float, patient: str = "p1", **overrides) -> list[tuple]:
    return [(start, HIGH, patient, overrides)] * 3


def make_performer_fields(practitioner: str) -> dict:
    return {"performer": [{"reference": f"Practitioner/{practitioner}"}]}


def make_name_fields(given: str, family: str) -> dict:
    names = {"patient-prenom": given, "patient-nom": family}
    return {
        "extension": [
            make_extension(url, valueString=name) for url, name in names.items()
        ]
    }


def make_patient_message(
    seconds: float, key: str, given: str | None = "Ana", family: str = "Zoé"
) -> tuple:
    resource = {
        "resourceType": "Patient",
        "name": [{"given": [given], "family": family}],
    }
    return json.dumps(resource), seconds, 0, key


def make_directory_input(*specs: tuple) -> dict:
    return make_message_input(*specs, name="patient_messages")


def make_crisis_flag_fields(value) -> dict:
    return {"extension": make_extension("crise-hypertensive", valueBoolean=value)}


def make_delayed_message(delay_seconds: float) -> tuple:
    return (
        make_observation(effectiveDateTime=timestamp_at(-delay_seconds).isoformat()),
        0,
    )


def make_active_crisis_state(
    name: str, start_seconds: float, saved_seconds: float = -60
) -> dict:
    return make_saved_state(
        name,
        saved_seconds,
        en_crise=True,
        ts_debut_crise=timestamp_at(start_seconds).timestamp(),
    )


PUBLISHER_TABLES = {
    "patient_profiles": [
        profile(),
        profile("p2"),
        profile("p3"),
        profile("refused", age=151),
    ],
    "crisis_states": [
        make_active_crisis_state("p2", -36),
        make_active_crisis_state("p3", -10),
        make_active_crisis_state("refused", -10),
    ],
    **make_reading_input(
        *make_crisis_readings(2),
        (9, CALM, "p2"),
        (10, CALM),
        (50, CALM, "refused"),
        (60, WILD),
    ),
}

STATE_STORE_TABLES = {
    "patient_profiles": [profile(), profile("p2"), profile("p3")],
    "crisis_states": [
        make_active_crisis_state("p1", -45, 0.000001 - DAY_SECONDS),
        make_active_crisis_state("p2", -45, -DAY_SECONDS),
        make_saved_state("p3", en_crise=True),
        make_active_crisis_state("stranger", -44),
        {
            "state_key": "CRISIS:state:p1",
            "state_json": "{}",
            "saved_at": timestamp_at(-9 * DAY_SECONDS),
        },
    ],
}

DIRECTORY_TABLES = {
    **make_directory_input(
        make_patient_message(0, "p1"),
        make_patient_message(0, "gone"),
        (None, 0, 0, "gone"),
        ("{", 0, 0, "cut"),
    ),
    **make_message_input(
        make_observation(**make_performer_fields("d1")),
        (make_observation(patient="gone", **make_performer_fields("D1")), 1, 0, None),
        (make_observation(patient="cut"), 2, 0, "gone"),
        make_observation(subject=ABSENT),
        make_observation(WILD, "gone"),
    ),
    "practitioners": STAFF,
}
