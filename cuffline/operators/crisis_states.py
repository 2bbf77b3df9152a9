"""Crisis states stored as key-value entries, with a 24-hour TTL from the last write."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, substr, when

from cuffline.functions import json_values
from cuffline.functions.times import DAY, add_seconds
from cuffline.operators.columns import add_pushdown_barrier
from cuffline.operators.crises import DEFAULT_CRISIS_SECONDS
from cuffline.operators.decoding import with_envelope
from cuffline.schemas import CRISIS_STATE, STATE_ENTRY

KEY_PREFIX = "crisis:state:"
STATE_TTL_SECONDS = DAY

DEFAULT_STATE = {
    "en_crise": False,
    "compteur_mesures_anormales": 0,
    "ts_debut_crise": None,
    "duree_crise_secondes": DEFAULT_CRISIS_SECONDS,
}

_STRICT_READERS = {
    "boolean": json_values.exact_boolean,
    "bigint": json_values.exact_integer,
    "double": json_values.exact_number,
}


def state_key() -> Column:
    return concat(lit(KEY_PREFIX), "id_patient").alias("state_key")


def expires_at() -> Column:
    return add_seconds("saved_at", STATE_TTL_SECONDS)


def read_entries(store: DataFrame) -> DataFrame:
    """Parse crisis entries into `id_patient`, `expires_at`, `readable` and the state fields.

    A field with the wrong JSON type falls back to its default, as do all fields of an unreadable
    entry: one that is not a JSON object or has an active crisis without a start time.
    """
    state_fields = {
        name: _STRICT_READERS[data_type](
            json_values.extract_field(col("envelope"), name)
        )
        for name, data_type in CRISIS_STATE.items()
    }
    is_readable = expr(
        "kind = 'object' AND (en_crise IS NOT TRUE OR ts_debut_crise IS NOT NULL)"
    )
    entries = with_envelope(
        store.where(col("state_key").startswith(KEY_PREFIX)), "state_json"
    )
    return add_pushdown_barrier(entries.withColumns(state_fields)).select(
        substr("state_key", lit(len(KEY_PREFIX) + 1)).alias("id_patient"),
        expires_at().alias("expires_at"),
        is_readable.alias("readable"),
        *_state_columns_or_defaults(is_readable),
    )


def restore_states(
    store: DataFrame, patients: DataFrame, now: dt.datetime
) -> DataFrame:
    """Restore each patient's state at startup.

    `status` is absent, expired, unreadable or restored. The first three get the default state.
    """
    status = (
        when(col("expires_at").isNull(), "absent")
        .when(col("expires_at") <= now, "expired")
        .when(~col("readable"), "unreadable")
        .otherwise("restored")
    )
    return (
        patients.select("id_patient")
        .join(read_entries(store), "id_patient", "left")
        .withColumn("status", status)
        .select(
            "id_patient",
            "status",
            *_state_columns_or_defaults(col("status") == "restored"),
        )
    )


def list_states(store: DataFrame, patients: DataFrame, now: dt.datetime) -> DataFrame:
    """List unexpired entries, flagging `registered` patients and `overdue` crises."""
    deadline = col("ts_debut_crise") + col("duree_crise_secondes")
    return (
        read_entries(store.where(expires_at() > now))
        .join(
            patients.selectExpr("id_patient", "true AS registered"),
            "id_patient",
            "left",
        )
        .select(
            "id_patient",
            "expires_at",
            col("registered").isNotNull().alias("registered"),
            "en_crise",
            (col("en_crise") & (deadline <= now.timestamp())).alias("overdue"),
        )
    )


def to_store_entries(states: DataFrame) -> DataFrame:
    """Serialize rows with `id_patient`, `saved_at` and the state fields as store entries."""
    state_json = json_values.encode(*CRISIS_STATE).alias("state_json")
    return states.select(state_key(), state_json, "saved_at")


def upsert_entries(store: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert `entries` into the store by `state_key`. Expects one entry per key."""
    unchanged = store.join(entries.select("state_key"), "state_key", "left_anti")
    return unchanged.select(*STATE_ENTRY).unionByName(entries)


def describe_merge(
    old_store: DataFrame, upserts: DataFrame, new_store: DataFrame, now: Column
) -> DataFrame:
    """Report each key's merge action after `upsert_entries`, and the state written, if any."""
    state = when(col("saved"), json_values.decode("state_json", CRISIS_STATE))
    return (
        new_store.join(
            old_store.selectExpr("state_key", "true AS known"), "state_key", "left"
        )
        .join(upserts.selectExpr("state_key", "true AS saved"), "state_key", "left")
        .withColumn("state", state)
        .select(
            "state_key",
            expr("nvl2(saved, nvl2(known, 'updated', 'inserted'), 'kept') AS action"),
            "saved_at",
            (expires_at() <= now).alias("expired"),
            "state.*",
        )
    )


def drop_entries(store: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the store without the given patients' crisis entries."""
    return store.join(patients.select(state_key()), "state_key", "left_anti")


def purge_stale_entries(
    store: DataFrame, patients: DataFrame, now: dt.datetime
) -> DataFrame:
    """Drop crisis entries that have expired or whose patient is not in `patients`."""
    entries = read_entries(store)
    expired = entries.where(col("expires_at") <= now)
    unregistered = entries.join(patients, "id_patient", "left_anti")
    return drop_entries(store, expired.unionByName(unregistered))


def _state_columns_or_defaults(condition: Column) -> list[Column]:
    return [
        coalesce(when(condition, col(name)), lit(default)).alias(name)
        for name, default in DEFAULT_STATE.items()
    ]
