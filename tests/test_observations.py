"""Tests for message parsing, field extraction and validation. All payloads are synthetic."""

import json
from collections import defaultdict

import pytest

from cuffline import schemas
from cuffline.operators import routing
from cuffline.operators.observations import inspect_messages, get_valid_records
from cuffline.sources.tables import read_parquet
from tests.builders import (
    ABSENT,
    timestamp_at,
    make_component,
    make_diastolic_component,
    make_extension,
    make_dataframe,
    make_message,
    make_observation,
    make_systolic_component,
)

VALID_OBSERVATION = make_observation()


def make_observation_with_components(*components) -> str:
    return make_observation(component=[*components, make_diastolic_component(70)])


def make_observation_with_extensions(*extensions) -> str:
    return make_observation(extension=list(extensions))


def make_age_extension(value) -> dict:
    return make_extension("patient-age", valueInteger=value)


PAYLOADS_BY_REASON = {
    None: [
        VALID_OBSERVATION,
        f" \n{VALID_OBSERVATION}\t\r\n",
        json.dumps(json.loads(VALID_OBSERVATION), indent=2, sort_keys=True),
        VALID_OBSERVATION.replace("Observation", "\\u004fbservation"),
        '{"resourceType": "Patient", ' + VALID_OBSERVATION[1:],
        *(
            make_observation(id=value)
            for value in ("0", "false", " ", 7, True, [0], {"a": None})
        ),
        *(
            make_observation(pressures)
            for pressures in ((70, 40), (240, 140), (100, 84.9))
        ),
        *(
            make_observation(subject=value)
            for value in (ABSENT, None, "x", [], [5], {})
        ),
        *(
            make_observation_with_extensions({"url": url})
            for url in (None, 0, 0.0, False, "", [], {})
        ),
        make_observation(status=ABSENT, effectiveDateTime="never", extension="x"),
    ],
    "json": [
        None,
        "",
        " ",
        VALID_OBSERVATION[:-1],
        VALID_OBSERVATION + " x",
        VALID_OBSERVATION + "]",
        VALID_OBSERVATION + VALID_OBSERVATION,
        VALID_OBSERVATION + ",1",
        VALID_OBSERVATION + ",1]",
        VALID_OBSERVATION.replace('"', "'"),
        VALID_OBSERVATION.replace("110", "NaN"),
        VALID_OBSERVATION.replace("110", "0110"),
        VALID_OBSERVATION.replace("final", "fi\tnal"),
        VALID_OBSERVATION[:-1] + ",}",
        "\ufeff" + VALID_OBSERVATION,
    ],
    "not_object": [
        "null",
        "12",
        "true",
        f"[{VALID_OBSERVATION}]",
        json.dumps(VALID_OBSERVATION),
    ],
    "type": [
        "{}",
        VALID_OBSERVATION.replace("resourceType", "ResourceType"),
        *(
            make_observation(resourceType=value)
            for value in ("observation", None, ["Observation"])
        ),
    ],
    "id": [
        make_observation(id=value)
        for value in (ABSENT, None, False, 0, 0.0, "", [], {})
    ],
    "comp": [
        *(
            make_observation(component=value)
            for value in (ABSENT, "120/80", make_systolic_component(120), [])
        ),
        *(
            make_observation_with_components(make_systolic_component(value))
            for value in (None, "120d", "NaN", "1_20", "", [120])
        ),
        make_observation_with_components(
            {**make_systolic_component(0), "valueQuantity": 120}
        ),
        make_observation_with_components(
            {
                **make_systolic_component(120),
                "code": {"coding": [{}, {"code": "8480-6"}]},
            }
        ),
        make_observation_with_components([make_systolic_component(120)]),
    ],
    "range": [
        *(
            make_observation(pressures)
            for pressures in ((69.9, 50), (240.1, 90), (120, 39), (200, 141))
        ),
        make_observation((True, 70)),
        make_observation((10**400, 70)),
    ],
    "gap": [make_observation((100, 85)), make_observation((90, 120))],
    "enrich": [
        *(make_observation_with_extensions({"url": url}) for url in (7, True, ["x"])),
        make_observation(extension={"url": 7}),
        make_observation(subject={"reference": None}),
        make_observation(subject=[{"reference": 7}]),
    ],
}

CASES = [
    *(
        (payload, {"reason": reason})
        for reason, payloads in PAYLOADS_BY_REASON.items()
        for payload in payloads
    ),
    (
        make_observation(id=12, status={"a": [1, "é"]}),
        {"id": "12", "statut": '{"a":[1,"é"]}'},
    ),
    (make_observation(id=12.0, status=1.5), {"id": "12.0", "statut": "1.5"}),
    (
        make_observation_with_components(
            make_systolic_component(99), make_systolic_component(121.9)
        ),
        {"systolique": 121.9, "lecture_pa": "121/70"},
    ),
    (
        make_observation_with_components(
            make_systolic_component(" +1.21e2\t"),
            None,
            "x",
            make_systolic_component("high"),
        ),
        {"systolique": 121.0},
    ),
    (
        make_observation_with_components(
            make_systolic_component("121."), make_component("8867-4", 60)
        ),
        {"systolique": 121.0},
    ),
    (
        make_observation_with_components(
            {**make_systolic_component(122), "code": {"coding": {"code": "8480-6"}}}
        ),
        {"systolique": 122},
    ),
    (
        make_observation(extension=ABSENT),
        {
            "nom_patient": "Inconnu Patient",
            "genre_patient": "H",
            "age_patient": 0,
            "groupe_age_patient": "adulte",
            "niveau_stress": 5,
            "imc_patient": 22.0,
            "poids_patient": 70.0,
            "taille_patient": 1.7,
            "crisis_marked": False,
        },
    ),
    (make_observation(extension=make_age_extension(45.7)), {"age_patient": 45}),
    (make_observation_with_extensions(make_age_extension(-45.7)), {"age_patient": -45}),
    (
        make_observation_with_extensions(
            make_age_extension(" +8 "),
            make_age_extension("45.7"),
            make_age_extension(2**63),
            make_age_extension(None),
        ),
        {"age_patient": 8},
    ),
    (
        make_observation_with_extensions(
            make_age_extension(30), "x", None, make_age_extension(True)
        ),
        {"age_patient": 1},
    ),
    (
        make_observation_with_extensions(make_extension("PATIENT-AGE", valueInteger=9)),
        {"age_patient": 0},
    ),
    (
        make_observation_with_extensions(make_age_extension(2**31)),
        {"age_patient": 2**31, "failed_field": "age_patient"},
    ),
    (
        make_observation_with_extensions(
            make_extension("patient-imc", valueDecimal="2,5")
        ),
        {"imc_patient": 22.0},
    ),
    (
        make_observation_with_extensions(make_extension("patient-nom", valueString=7)),
        {"nom_famille_patient": "Patient"},
    ),
    (
        make_observation_with_extensions(
            make_extension("patient-prenom", valueString="\t Zoé "),
            make_extension("patient-nom", valueString=""),
        ),
        {"prenom_patient": "\t Zoé ", "nom_patient": "Zoé"},
    ),
    (
        make_observation_with_extensions(
            make_extension("crise-hypertensive", valueBoolean=True)
        ),
        {"crisis_marked": True},
    ),
    (
        make_observation_with_extensions(
            make_extension("crise-hypertensive", valueBoolean=1)
        ),
        {"crisis_marked": False},
    ),
    (
        make_observation(subject=[{"reference": "http://a/Patient/P 2"}, {}]),
        {"routing_key": "P 2"},
    ),
    (
        make_observation(subject={"reference": "Patient/"}),
        {"id_patient": "", "routing_key": "o1"},
    ),
    (make_observation(subject=["x", {"reference": "p3"}]), {"id_patient": ""}),
    (
        make_observation(performer={"reference": "d1", "display": 5}),
        {"executant": {"reference": "d1", "display": None}, "id_praticien": "d1"},
    ),
    (make_observation(performer=["x", {"reference": "d1"}]), {"id_praticien": None}),
    (
        make_observation((238.5, 135), stress=14),
        {
            "niveau_stress": 14,
            "impact_stress_systolique": 21.0,
            "pression_systolique_ajustee": 240.0,
            "pression_diastolique_ajustee": 140.0,
        },
    ),
    *(
        (
            make_observation(effectiveDateTime=text),
            {"effective_at": timestamp_at(seconds), "failed_field": None},
        )
        for text, seconds in {
            "2026-02-23": 0,
            "2026-02-23T00:00:01": 1,
            "2026-02-23T00:00:01.123456789Z": 1.123456,
            "2026-02-22T20:30:02-03:30": 2,
        }.items()
    ),
    *(
        (
            make_observation(issued=text),
            {"issued_at": None, "failed_field": "dateEmise"},
        )
        for text in (
            "",
            "2026",
            "2026-02-29",
            "2026-02-23\n",
            "2026-02-23Z",
            "2026-02-23 10:00:00",
            "2026-02-23T10:00",
            "2026-02-23T24:00:00",
            "2026-02-23T10:00:00.1234567890",
        )
    ),
]


@pytest.fixture(scope="module")
def messages(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("messages") / "topic")
    rows = (make_message(offset, payload) for offset, (payload, _) in enumerate(CASES))
    make_dataframe(spark, rows, schemas.MESSAGE).write.parquet(path)
    return read_parquet(spark, path, schemas.MESSAGE)


@pytest.fixture(scope="module")
def judged(messages):
    """Return each message's extracted fields merged with its output record, keyed by offset."""
    records_by_offset = defaultdict(dict)
    for result_df in (
        inspect_messages(messages).drop("envelope"),
        routing.judge(messages),
    ):
        for row in result_df.toArrow().to_pylist():
            records_by_offset[row["msg_offset"]] |= row
    return records_by_offset


@pytest.mark.parametrize("number", range(len(CASES)))
def test_message_yields_expected_fields(number, judged):
    payload, expected = CASES[number]
    assert {name: judged[number][name] for name in expected} == expected, payload
    assert judged[number]["observation_complete"] == payload


def test_filtered_query_parses_once_and_prunes_unused_fields(messages, capsys):
    get_valid_records(messages).where("niveau_alerte = 'ELEVE' AND id != ''").select(
        "id"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson") == 1
    assert "/niveau-stress" in plan
    assert "/patient-imc" not in plan
