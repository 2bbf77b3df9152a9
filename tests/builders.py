"""Test data builders. All people and measurements are synthetic."""

import datetime as dt
import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cuffline import schemas

START = dt.datetime(2026, 2, 23, tzinfo=dt.UTC)
DAY_SECONDS = 86_400
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def make_arrow_table(rows: Iterable[dict], fields: schemas.Fields) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in fields.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], fields: schemas.Fields
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, fields))


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the result as sorted tuples, with timestamps in UTC."""
    records = result.selectExpr(*columns or ["*"]).toArrow().to_pylist()
    rows = (tuple(row.values()) for row in records)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_component(code: str, value) -> dict:
    return {"code": {"coding": [{"code": code}]}, "valueQuantity": {"value": value}}


def make_systolic_component(value) -> dict:
    return make_component("8480-6", value)


def make_diastolic_component(value) -> dict:
    return make_component("8462-4", value)


def make_extension(name: str, **value_fields) -> dict:
    return {"url": f"http://clinic.example/{name}", **value_fields}


def make_observation(pressures=(110, 70), patient="p1", stress=1, **overrides) -> str:
    """Build an Observation as JSON. Overrides set fields, or remove them if `ABSENT`."""
    defaults = {
        "resourceType": "Observation",
        "id": "o1",
        "status": "final",
        "subject": {"reference": f"Patient/{patient}"},
        "component": [
            make_systolic_component(pressures[0]),
            make_diastolic_component(pressures[1]),
        ],
        "extension": [make_extension("niveau-stress", valueInteger=stress)],
    }
    return json.dumps(
        {k: v for k, v in (defaults | overrides).items() if v is not ABSENT}
    )


def make_message(
    offset: int, value: str | None, seconds=None, partition=0, key="p1"
) -> dict:
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "topic": "observations-raw",
        "received_at": timestamp_at(offset if seconds is None else seconds),
        "msg_key": key,
        "msg_value": value,
    }


def make_reading(
    reading_id: int, seconds: float, pressures=(110, 70), patient="p1", **overrides
) -> dict:
    return {
        "reading_id": reading_id,
        "id_patient": patient,
        "measured_at": timestamp_at(seconds),
        "received_at": timestamp_at(seconds),
        "systolique": pressures[0],
        "diastolique": pressures[1],
        "niveau_stress": 1,
        **overrides,
    }


def profile(patient="p1", **changes) -> dict:
    return {
        "id_patient": patient,
        "prenom": "Ana",
        "nom": "Test",
        "genre": "femme",
        "age": 40,
        "imc": 22.0,
        "taille": 1.7,
        "moyenne_sys": 120.0,
        "moyenne_dia": 75.0,
        "ecart_type_sys": 8.0,
        "ecart_type_dia": 5.0,
        "correlation": 0.6,
        **changes,
    }


def make_saved_state(patient: str, seconds: float = -60, **state_fields) -> dict:
    state_json = json.dumps(state_fields)
    return {
        "state_key": f"crisis:state:{patient}",
        "state_json": state_json,
        "saved_at": timestamp_at(seconds),
    }
