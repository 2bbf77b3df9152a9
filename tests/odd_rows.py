"""Synthetic edge-case rows to mix into the sample tables.

The rows cluster around slice, hour and day boundaries. They include ties, exact threshold values,
empty IDs, out-of-order offsets, and invalid durations and saved states.
"""

import json
import math
import random
from itertools import count

from cuffline import schemas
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

PATIENTS = (
    "odd-hot",
    "odd-hot",
    "odd-debt",
    "odd-ahead",
    "odd-resumed",
    "odd-stranger",
    "",
)
STAFF = ("odd-doctor", "odd-nurse", "odd-unlisted", "", None)
PRESSURES = (
    (185, 100),
    (180, 60),
    (150, 120),
    (240, 140),
    (200, 55),
    (179, 119),
    (110, 70),
)
INVALID_PRESSURES = ((None, 70), (0, 0), (241, 90), (100, 85), (-(2**31), 2**31 - 1))
DURATIONS = (30.0, 30.1, 45.0, 60.0, 0.0, -5.0, None, math.nan, 4000.0)
NAMES = ("Zélvane", " ZÉLVANE\t", "Zélvane", "Zelvane", "Ana-zélvane", "", 'A "b"\n')

# Burst start times, in seconds after startup. Each falls shortly before a time boundary.
BURST_START_SECONDS = (
    0,
    1_700,
    DAY_SECONDS - 120,
    2 * DAY_SECONDS + 3_500,
    9 * DAY_SECONDS + 500,
    13 * DAY_SECONDS + 19_700,
)


def generate_edge_case_tables(
    seed: int = 7,
) -> dict[str, tuple[list[dict], schemas.Fields]]:
    rng = random.Random(seed)
    return {
        "bp_readings": (_generate_readings(rng), schemas.READING),
        "observation_messages": (_generate_observations(rng), schemas.MESSAGE),
        "patient_messages": (_generate_patient_versions(rng), schemas.MESSAGE),
        "patient_profiles": (_make_profiles(), schemas.PROFILE),
        "practitioners": (_make_staff(), schemas.PRACTITIONER),
        "crisis_states": (_make_saved_states(), schemas.STATE_ENTRY),
        "consumer_commits": (_commits(), schemas.COMMIT),
        "sink_outages": ([], schemas.OUTAGE),
    }


def _generate_event_times(rng: random.Random, events_per_burst: int) -> list[float]:
    event_times = []
    for event_time in BURST_START_SECONDS:
        for _ in range(events_per_burst):
            event_time += rng.choice((0, 0, 0.1, 5, 5, 10, 10, 15, 30, 60))
            event_times.append(event_time)
    return event_times


def _generate_readings(rng: random.Random) -> list[dict]:
    ids = iter(rng.sample(range(-5_000, 5_000), 10_000))
    rows = []
    for patient in PATIENTS:
        for event_time in _generate_event_times(rng, 30):
            row = make_reading(
                next(ids),
                event_time,
                rng.choice(INVALID_PRESSURES if rng.random() < 0.05 else PRESSURES),
                patient,
                id_praticien=rng.choice(STAFF),
                measured_at=timestamp_at(
                    event_time + rng.choice((0, 0, 0, -600, 600, -600.001, 3_600))
                ),
                niveau_stress=rng.choice((None, -3, 1, 4, 10, 99)),
                duree_crise_secondes=rng.choice(DURATIONS),
            )
            rows += [row] * rng.choice((1, 1, 1, 3))
    for patient, gap_seconds in (
        ("odd-forgotten", DAY_SECONDS),
        ("odd-remembered", DAY_SECONDS - 0.001),
    ):
        rows += [
            make_reading(next(ids), s, (190, 90), patient)
            for s in (1, 2, 3, 3 + gap_seconds)
        ]
    infinite_crisis = {"patient": "odd-endless", "duree_crise_secondes": math.inf}
    rows += [
        make_reading(next(ids), seconds, (190, 90), **infinite_crisis)
        for seconds in BURST_START_SECONDS
    ]
    return [*rows, make_reading(next(ids), 1, (190, 90), "odd-leftover")]


def _generate_observations(rng: random.Random) -> list[dict]:
    event_times = _generate_event_times(rng, 60)
    dates = (
        ABSENT,
        None,
        "2026-02-23",
        "2026-02-30",
        "2026-02-23T05:30:00.5+05:30",
        " 2026-02-23",
    )
    rows = []
    for offset, event_time in zip(
        rng.sample(range(3_000_000), len(event_times)), event_times
    ):
        patient = rng.choice(PATIENTS)
        practitioner = rng.choice(STAFF)
        value = make_observation(
            rng.choice(
                (
                    *PRESSURES,
                    (110.9, 70.2),
                    ("125", " 75 "),
                    (100, 85),
                    (300, 80),
                    (None, 70),
                )
            ),
            patient,
            id=rng.choice(
                ("odd-a", "odd-a", "ODD-A", 12, f"odd-{offset}", f"odd-{offset}", "")
            ),
            effectiveDateTime=rng.choice(dates),
            performer=(
                ABSENT
                if practitioner is None
                else {"reference": f"Practitioner/{practitioner}"}
            ),
            extension=[
                make_extension("patient-prenom", valueString=rng.choice(NAMES)),
                make_extension("patient-nom", valueString="Test"),
                make_extension(
                    "niveau-stress", valueInteger=rng.choice((1, 1, 6, -4, " 9", 2**31))
                ),
                make_extension(
                    "crise-hypertensive", valueBoolean=rng.choice((True, False, "true"))
                ),
            ],
        )
        partition = rng.choice((7, 8))
        key = rng.choice((patient, "odd-hot", None))
        rows.append(make_message(offset, value, event_time, partition, key))
    return rows


def _generate_patient_versions(rng: random.Random) -> list[dict]:
    rows = []
    for offset, event_time in zip(count(), _generate_event_times(rng, 12)):
        name = {
            "use": "official",
            "given": [rng.choice((*NAMES, 5))],
            "family": rng.choice(("test", "Other", None)),
        }
        names = rng.choice(
            ([name], ["junk", {"use": "old", "family": "Old"}, name], [], name)
        )
        payload = json.dumps(
            {
                "resourceType": "Patient",
                "name": names,
                "gender": rng.choice(("femme", 2)),
            }
        )
        value = rng.choice((payload, payload, payload, None, "", payload + "x", "[]"))
        rows.append(
            make_message(
                offset, value, event_time, 7, rng.choice((*PATIENTS[:5], "", None))
            )
        )
    return rows


def _make_profiles() -> list[dict]:
    return [
        profile("odd-hot", age=17, prenom=' "Zoé" ', nom="ゼル\t"),
        profile("odd-debt", age=18, imc=9.96, taille=170.0),
        profile("odd-ahead", age=65, genre="homme", moyenne_dia=105.0, correlation=1.0),
        profile(
            "odd-resumed", age=150, imc=22.25, taille=1.625, ecart_type_sys=math.nan
        ),
        profile("odd-idle", age=0, prenom="", nom=""),
        profile("odd-leftover"),
        profile("odd-endless", ecart_type_dia=math.inf),
        profile("", ecart_type_sys=0.0),
        profile("odd-nan", moyenne_dia=math.nan),
        profile("odd-old", age=151),
        profile("odd-heavy", imc=60.06),
        profile("odd-high", moyenne_sys=200.0, moyenne_dia=190.0),
    ]


def _make_staff() -> list[dict]:
    names = {
        "odd-doctor": "\t Dr\t Ana  Test ",
        "odd-nurse": "Test ",
        "odd-idle": " ",
        "": "Nobody",
    }
    return [
        {"id_praticien": practitioner, "nom_praticien": name}
        for practitioner, name in names.items()
    ]


def _make_saved_states() -> list[dict]:
    start_ts = timestamp_at(-20).timestamp()
    return [
        make_saved_state("odd-hot", compteur_mesures_anormales=7, ts_debut_crise=5),
        make_saved_state("odd-leftover", ts_debut_crise=start_ts),
        make_saved_state(
            "odd-debt", compteur_mesures_anormales=-4, duree_crise_secondes=33
        ),
        make_saved_state(
            "odd-ahead",
            en_crise=True,
            ts_debut_crise=start_ts + 1_800,
            duree_crise_secondes=100,
        ),
        make_saved_state(
            "odd-resumed",
            en_crise=True,
            ts_debut_crise=start_ts,
            compteur_mesures_anormales=3.0,
        ),
        make_saved_state(
            "odd-idle", en_crise=True, ts_debut_crise=start_ts, duree_crise_secondes=20
        ),
        make_saved_state("odd-stranger", en_crise=True, ts_debut_crise=start_ts),
        make_saved_state(
            "odd-endless", -DAY_SECONDS, en_crise=True, ts_debut_crise=start_ts
        ),
        make_saved_state("odd-old", en_crise=True, ts_debut_crise=str(start_ts)),
        make_saved_state("", en_crise="true", compteur_mesures_anormales=True),
    ]


def _commits() -> list[dict]:
    log = [
        ("router", 7, 2_000_000, 10),
        ("router", 7, 500_000, 20),
        ("router", 7, 600_000, 20),
        ("Router", 8, 9_000_000, 10),
        ("odd-lost", 99, 5, 10),
    ]
    return [
        dict(zip(schemas.COMMIT, (*commit, timestamp_at(seconds))))
        for *commit, seconds in log
    ]
