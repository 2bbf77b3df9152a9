"""Track per-patient crisis state across streaming micro-batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, least, lit, unix_micros, when

from cuffline.functions.times import MICROS_PER_SECOND
from cuffline.operators.crises import (
    CARRIED_STATE_FIELDS,
    crisis_duration_seconds,
    ceil_to_micros,
)
from cuffline.operators.sequences import last_per_key

# Extends the state machine's fields with the last reading seen, the crisis in key-value store
# format, and the timestamp and counter of the latest batch's last change that must be persisted.
TRACKED_STATE = {
    **CARRIED_STATE_FIELDS,
    "last_id": "bigint",
    "ts_debut_crise": "double",
    "duree_crise_secondes": "double",
    "saved_at": "timestamp",
    "saved_counter": "bigint",
}

# Leave room to increment a restored counter once without overflowing 64 bits.
_MAX_COUNTER = 2**63 - 2

_SAVE_CONDITION = (
    "event IN ('START', 'END', 'COUNT') OR event = 'NORMAL' AND counter_before > 0"
)

# Maps each group of columns updated together to a filter for the labelled readings that update it.
# A row with a null event holds the state from before the batch.
_UPDATE_CONDITIONS = {
    ("last_at", "last_id", "counter", "start_id", "started", "deadline"): "true",
    ("ts_debut_crise",): "event IS NULL OR event IN ('START', 'END')",
    ("duree_crise_secondes",): "event IS NULL OR event = 'START'",
    ("saved_at", "saved_counter"): _SAVE_CONDITION,
}


def init_tracked_states(restored_states: DataFrame) -> DataFrame:
    """Initialize tracked states from the states restored at startup."""
    started = when(col("en_crise"), ceil_to_micros(col("ts_debut_crise")))
    initial_values = {
        **{
            name: col(name)
            for name in ("id_patient", "ts_debut_crise", "duree_crise_secondes")
        },
        "counter": least("compteur_mesures_anormales", lit(_MAX_COUNTER)),
        "started": started,
        "deadline": started + ceil_to_micros(col("duree_crise_secondes")),
    }
    return restored_states.select(
        *(
            lit(initial_values.get(name)).cast(data_type).alias(name)
            for name, data_type in TRACKED_STATE.items()
        )
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each patient, based on the last reading processed."""
    return last_per_key(states, ["id_patient"], ["last_at", "last_id"])


def flag_late_readings(
    readings: DataFrame, states: DataFrame, watermark: int | None
) -> DataFrame:
    """Add `is_behind`, true for readings at or before the patient's last processed reading.

    For a patient without a state, readings at or before `watermark` (in microseconds) are late.
    """
    arrival_micros = unix_micros("received_at")
    is_late = coalesce(
        array(arrival_micros, "reading_id") <= col("reached"),
        arrival_micros <= lit(watermark),
        lit(False),
    )
    last_processed = states.selectExpr(
        "id_patient", "array(last_at, last_id) AS reached"
    )
    joined = readings.join(last_processed, "id_patient", "left")
    return joined.withColumn("is_behind", is_late).drop("reached")


def advance(states: DataFrame, labelled_readings: DataFrame) -> DataFrame:
    """Update the tracked states with a batch of labelled readings."""
    state_updates = labelled_readings.where(
        f"may_be_last OR {_SAVE_CONDITION}"
    ).selectExpr(
        "id_patient",
        "event",
        "counter_before",
        "counter",
        "unix_micros(received_at) AS last_at",
        "reading_id AS last_id",
        *(
            f"IF(flagged, {name}, NULL) AS {name}"
            for name in ("start_id", "started", "deadline")
        ),
        f"IF(flagged, started / {MICROS_PER_SECOND}, NULL) AS ts_debut_crise",
        "duree_crise_secondes",
        "received_at AS saved_at",
        "counter AS saved_counter",
    )
    latest_exprs = {
        f"group{index}": f"max_by(struct({', '.join(columns)}), struct(last_at, last_id))"
        f" FILTER (WHERE {condition})"
        for index, (columns, condition) in enumerate(_UPDATE_CONDITIONS.items())
    }
    return (
        state_updates.unionByName(states, allowMissingColumns=True)
        .groupBy("id_patient")
        .agg(*(F.expr(f"{expr} AS {alias}") for alias, expr in latest_exprs.items()))
        .select("id_patient", *(f"{alias}.*" for alias in latest_exprs))
        .withColumn(
            "duree_crise_secondes", crisis_duration_seconds(col("duree_crise_secondes"))
        )
    )


def get_changed_states(states: DataFrame) -> DataFrame:
    """Return each patient's state as of its last change in the latest batch, in store format."""
    return _to_store_format(states.where("saved_at IS NOT NULL"), "saved_counter")


def snapshot_states(states: DataFrame, now: Column) -> DataFrame:
    """Return every patient's current state in store format."""
    return _to_store_format(states.withColumn("saved_at", now), "counter")


def _to_store_format(states: DataFrame, counter_column: str) -> DataFrame:
    return states.selectExpr(
        "*",
        "started IS NOT NULL AS en_crise",
        f"{counter_column} AS compteur_mesures_anormales",
    )
