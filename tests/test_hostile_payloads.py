"""Tests that no payload crashes a job or is silently dropped. All payloads are synthetic."""

import json

import pytest
from pyspark.sql.functions import col

from cuffline import schemas
from cuffline.functions.json_values import (
    MAX_NUMBER_DIGITS,
    MAX_NESTING_DEPTH,
    diagnose_parser_limit,
)
from cuffline.operators import routing
from cuffline.operators.decoding import with_envelope
from cuffline.operators.observations import inspect_messages
from cuffline.reports.traffic import message_shapes
from cuffline.storage import pin
from tests.builders import (
    make_diastolic_component,
    make_extension,
    make_dataframe,
    make_message,
    make_observation,
    rows_of,
    make_systolic_component,
)

VALUES = [
    "[" * 980 + "]" * 980,
    '{"a":' * 980 + "1" + "}" * 980,
    "[" * 1_490 + "]" * 1_490,
    '{"a":' * 1_490 + "1" + "}" * 1_490,
    "[" * 5_000 + "]" * 5_000,
    "{" + ",".join(f'"é{n}":{n}' for n in range(300)) + ',"":null}',
    '[1, "a", 2.5, {"b": []}, null, 1e400, 99999999999999999999999999999999999999, 0.1]',
    "1e999999999",
    "-1e-999999999",
    "9" * 38,
    "9" * 1_500,
    "0." + "0" * 37 + "1",
    '"' + "9" * 100_000 + '"',
    '"' + "9" * 100_000 + 'x"',
    '"1e99999999999999999999"',
    '"\\u0000\\ud800\\u2028"',
    '"0001-01-01T00:00:00+18:00"',
    '"9999-12-31T23:59:59-18:00"',
]

PLACEHOLDER = "@"
TEMPLATES = [
    *(
        make_observation((150, 95), **{name: PLACEHOLDER})
        for name in ("id", "issued", "subject", "note")
    ),
    make_observation(
        component=[
            make_systolic_component(120),
            make_systolic_component(PLACEHOLDER),
            make_diastolic_component(70),
        ]
    ),
    make_observation(extension=[{"url": PLACEHOLDER}]),
    make_observation(
        performer={"reference": PLACEHOLDER},
        extension=[
            make_extension("patient-nom", valueString=PLACEHOLDER),
            make_extension("patient-age", valueInteger=PLACEHOLDER),
            make_extension("patient-imc", valueDecimal=PLACEHOLDER),
        ],
    ),
]

PAYLOADS = [
    template.replace(f'"{PLACEHOLDER}"', value)
    for template in TEMPLATES
    for value in VALUES
]


def make_observation_with_member(member: str) -> str:
    return f"{make_observation()[:-1]},{member}}}"


def get_rejection_reasons(spark, payloads: list[str]) -> list[str | None]:
    messages_df = make_dataframe(
        spark, [make_message(*args) for args in enumerate(payloads)], schemas.MESSAGE
    )
    reason_by_offset = dict(
        rows_of(inspect_messages(messages_df), "msg_offset", "reason")
    )
    return [reason_by_offset[offset] for offset in range(len(payloads))]


@pytest.fixture(scope="module")
def messages(spark):
    return pin(
        make_dataframe(
            spark,
            [make_message(*args) for args in enumerate(PAYLOADS)],
            schemas.MESSAGE,
        )
    )


def test_message_shapes_handles_all_payloads(messages):
    shapes_df = message_shapes(inspect_messages(messages)).where("member = 'note'")
    assert rows_of(shapes_df, "json_type") == [
        ("array",),
        ("number",),
        ("object",),
        ("string",),
    ]


@pytest.mark.parametrize(
    ("member", "limit"),
    [
        pytest.param(
            '"a":' + "[" * MAX_NESTING_DEPTH + "]" * MAX_NESTING_DEPTH,
            "999 levels",
            id="deep",
        ),
        pytest.param(
            '"a":' + "9" * (MAX_NUMBER_DIGITS + 1), "100,000 digits", id="number"
        ),
        pytest.param(f'"{"n" * 60_000}":1', "50,000 characters", id="name"),
        pytest.param('"a"', "exactly one JSON value", id="malformed"),
    ],
)
def test_dead_letter_reports_exceeded_parser_limit(spark, member, limit):
    messages = make_dataframe(
        spark, [make_message(0, make_observation_with_member(member))], schemas.MESSAGE
    )
    dead_letter = routing.dead_letter_messages(routing.judge(messages)).first()
    assert json.loads(dead_letter.msg_value)["raison"].endswith(limit)


def test_observation_with_large_unknown_field_is_valid(spark):
    inner_levels = MAX_NESTING_DEPTH - 1
    values = [
        "[" * inner_levels + "]" * inner_levels,
        "9" * MAX_NUMBER_DIGITS,
        f'"{"s" * 21_000_000}"',
    ]
    assert (
        get_rejection_reasons(
            spark, [make_observation_with_member(f'"a":{value}') for value in values]
        )
        == [None] * 3
    )


def test_fallback_parser_is_as_strict_as_primary_parser(spark):
    def make_payloads(number: str) -> list[str]:
        malformed_values = (
            "'x'",
            "NaN",
            "-Infinity",
            "01",
            "[1,]",
            '"\\x"',
            '"\t"',
            "1/**/",
            "{b:1}",
        )
        valid_payload = make_observation_with_member(f'"a":{number}')
        return [
            valid_payload,
            make_observation_with_member(f'"a":{number},"resourceType":"Patient"'),
            number,
            *(
                make_observation_with_member(f'"a":{number},"b":{value}')
                for value in malformed_values
            ),
            *(
                valid_payload + suffix
                for suffix in ("x", ",1", "]", "]]", f"],[{valid_payload}")
            ),
            valid_payload[:-1],
        ]

    expected = [None, "type", "not_object", *["json"] * 15]
    assert (
        get_rejection_reasons(spark, make_payloads("9") + make_payloads("9" * 1001))
        == expected * 2
    )


def test_value_exceeding_spark_size_limit_is_rejected(spark):
    oversized_df = spark.range(1, numPartitions=1).selectExpr(
        """concat('"', repeat('s', int(id) + 135000000), '"') AS msg_value"""
    )
    kind, limit = (
        with_envelope(oversized_df)
        .select("kind", diagnose_parser_limit(col("msg_value")))
        .first()
    )
    assert kind == "json"
    assert limit.endswith("128 MiB")
