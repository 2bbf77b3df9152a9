"""Build the patient directory from a changelog topic of upserts and tombstones."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col, get, isnull, when

from cuffline.functions.json_values import exact_string, extract_field
from cuffline.operators.columns import (
    Stages,
    with_staged_columns,
    add_pushdown_barrier,
    union_by_name,
)
from cuffline.operators.decoding import with_envelope
from cuffline.operators.sequences import last_per_key
from cuffline.schemas import MESSAGE_ARRIVAL_ORDER, ORIGIN

PATIENT_DETAILS = dict.fromkeys(("prenom", "nom", "gender", "birth_date"), "string")

CHANGE_SCHEMA = {
    "id_patient": "string",
    "received_at": "timestamp",
    **ORIGIN,
    "deleted": "boolean",
    **PATIENT_DETAILS,
}

_NAMES_DDL = "array<struct<use:string,family:variant,given:array<variant>>>"


def inspect_patient_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into the `CHANGE_SCHEMA` columns, with a rejection `reason` if invalid."""
    return add_pushdown_barrier(
        with_staged_columns(with_envelope(messages), _inspection_stages()).drop(
            "envelope", "_names", "_name"
        )
    )


def changes(parsed_messages: DataFrame) -> DataFrame:
    """Return the valid change events: patient upserts and tombstones."""
    return parsed_messages.where("reason IS NULL").select(*CHANGE_SCHEMA)


def deciding_changes(*parts: DataFrame) -> DataFrame:
    """Return the latest change for each patient.

    Tombstones are retained so that a late-arriving older version cannot undo a delete.
    """
    return last_per_key(union_by_name(parts), ["id_patient"], MESSAGE_ARRIVAL_ORDER)


def current_patients(latest_changes: DataFrame) -> DataFrame:
    """Return the current directory: patients whose latest change is not a tombstone."""
    return latest_changes.where("NOT deleted").selectExpr(
        "id_patient", *PATIENT_DETAILS, "received_at AS updated_at"
    )


def enrich_with_directory(
    records: DataFrame, patients: DataFrame, practitioners: DataFrame
) -> DataFrame:
    """Left-join patient and practitioner details onto each record."""
    known_patients = patients.where("id_patient != ''").selectExpr(
        "id_patient", "true AS patient_known", *PATIENT_DETAILS
    )
    known_practitioners = practitioners.where("id_praticien != ''").selectExpr(
        "*", "true AS practitioner_known"
    )
    return (
        records.join(known_patients, "id_patient", "left")
        .join(known_practitioners, "id_praticien", "left")
        .fillna(False, ["patient_known", "practitioner_known"])
    )


@cache
def _inspection_stages() -> Stages:
    envelope, name = col("envelope"), col("_name")
    official_names = F.filter("_names", lambda item: item["use"] == "official")
    reason = (
        when(isnull("msg_key"), "key")
        .when(isnull("msg_value"), None)
        .when(col("kind") != "object", col("kind"))
        .when(
            ~extract_field(envelope, "resourceType", "string").eqNullSafe("Patient"),
            "type",
        )
    )
    return (
        {"_names": array_compact(extract_field(envelope, "name", _NAMES_DDL))},
        {"_name": coalesce(get(official_names, 0), get("_names", 0))},
        {
            "id_patient": col("msg_key"),
            "deleted": isnull("msg_value"),
            "prenom": exact_string(get(name["given"], 0)),
            "nom": exact_string(name["family"]),
            "gender": exact_string(extract_field(envelope, "gender")),
            "birth_date": exact_string(extract_field(envelope, "birthDate")),
            "reason": reason,
        },
    )
