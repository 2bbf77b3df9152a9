"""Route messages and format them for each sink.

All valid messages go to the validated topic. Normal records are archived. Abnormal records are
indexed and also raise an alert at medium level or above. Invalid messages go to the dead-letter
queue.
"""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    translate,
    when,
)

from cuffline import schemas
from cuffline.functions import clinical, json_values
from cuffline.functions.text import lookup_value, null_if_empty
from cuffline.functions.times import parse_iso
from cuffline.operators.columns import Stages, with_staged_columns
from cuffline.operators.observations import enrich, inspect_messages
from cuffline.operators.sequences import last_per_key
from cuffline.operators.trend import with_trend

INDEX_PREFIX = "observations-"
DEAD_LETTER_KEY = "dlq"

# The columns that determine a message's route, and the filter condition for each destination.
ROUTE_COLUMNS = (
    "reason",
    "niveau_alerte",
    "anomalie_detectee",
    "failed_field",
    "missed",
)
ROUTES = {
    "validated": "reason IS NULL",
    "alerts": f"reason IS NULL AND niveau_alerte IN {clinical.ALERT_LEVELS}",
    "archive": "reason IS NULL AND NOT anomalie_detectee",
    "index": "reason IS NULL AND anomalie_detectee AND failed_field IS NULL",
    "index_rejects": "reason IS NULL AND anomalie_detectee AND failed_field IS NOT NULL",
    "dead_letters": "reason IS NOT NULL",
}

# Sinks for valid records, each of which can fail independently. "index" covers both the index and
# its rejects.
DESTINATIONS = {
    **{name: ROUTES[name] for name in ("validated", "alerts", "archive")},
    "index": "reason IS NULL AND anomalie_detectee",
}
UNDELIVERED_CONDITION = "size(array_remove(missed, 'index')) > 0"

# Maps alert fields to their source record columns, where the names differ.
_ALERT_SOURCES = {
    "ts": "horodatageIngestion",
    "pa": "lecture_pa",
    "categorie": "categorie_pression_arterielle",
    "tendance": "indicateur_tendance",
}

# The record columns required to build an alert.
ALERT_COLUMNS = (
    "routing_key",
    *(_ALERT_SOURCES.get(name, name) for name in schemas.ALERT),
)

# Maps each rejection reason to the failed stage and the error message for the producer.
_FAILURE_DETAILS = {
    "json": (
        "decodage_json_echoue",
        "the value could not be read as exactly one JSON value",
    ),
    "not_object": ("validation_echouee", "the value is not a JSON object"),
    "type": ("validation_echouee", "the resource is not an Observation"),
    "id": ("validation_echouee", "the observation has no id"),
    "comp": ("validation_echouee", "the systolic or the diastolic pressure is missing"),
    "range": ("validation_echouee", "the pressures are implausible"),
    "gap": ("validation_echouee", "the pressures are too close together"),
    "enrich": (
        "enrichissement_echoue",
        "an extension url or the subject reference is no string",
    ),
    "delivery": ("transaction_echouee", "a sink did not take the record"),
}


def judge(messages: DataFrame) -> DataFrame:
    """Parse and enrich each message and validate it against the index schema, without a shuffle.

    Schema validation adds `effective_at`, `issued_at` and the first `failed_field`, if any. A
    rejection reason may come with a `detail`. The `missed` array of failed sinks starts empty.
    """
    records = with_staged_columns(
        enrich(inspect_messages(messages)), _validation_stages()
    )
    return records.drop("kind", "systolique", "diastolique", "crisis_marked")


def route(
    messages: DataFrame,
    history: DataFrame | None = None,
    keep: Iterable[str] | None = None,
    num_tasks: int = 0,
) -> DataFrame:
    """Parse each message once and add the columns for all sinks. See `with_trend` for options."""
    return with_trend(judge(messages), history, keep, num_tasks)


def mark_missed(
    routed: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Set `missed` to the record's destinations whose delivery failure condition is true."""
    failed_sinks = (
        when(expr(DESTINATIONS[sink]) & failed, sink)
        for sink, failed in failure_conditions.items()
    )
    return routed.withColumn("missed", array_compact(array(*failed_sinks)))


def index_name(day: Column) -> Column:
    return concat(lit(INDEX_PREFIX), translate(day.cast("string"), "-", "."))


def validated_messages(
    routed: DataFrame, fields: Iterable[str] = schemas.RECORD
) -> DataFrame:
    """Serialize valid records as JSON, keyed by patient ID or, if missing, by observation ID."""
    return _messages(
        routed.where(ROUTES["validated"]), col("routing_key"), _encode_payload(*fields)
    )


def alert_messages(routed: DataFrame) -> DataFrame:
    """Build a compact message for each record that raises an alert, using the record's key."""
    field_exprs = (
        f"{_ALERT_SOURCES.get(name, name)} AS {name}" for name in schemas.ALERT
    )
    return _messages(
        routed.where(ROUTES["alerts"]),
        col("routing_key"),
        _encode_payload(*field_exprs),
    )


def dead_letter_messages(routed: DataFrame) -> DataFrame:
    """Build replayable dead letters with each rejected message's reason, origin and raw value."""
    rejected = routed.where(ROUTES["dead_letters"])
    return _messages(rejected, lit(DEAD_LETTER_KEY), _dead_letter_payload())


def undelivered_messages(routed: DataFrame) -> DataFrame:
    """Build a dead letter for each valid record that could not be delivered to a sink.

    Index failures are excluded because those records are buffered for the index instead.
    """
    undelivered = routed.where(UNDELIVERED_CONDITION).withColumn(
        "missed", array_remove("missed", "index")
    )
    failures = undelivered.withColumns(
        {"reason": lit("delivery"), "detail": array_join("missed", ", ")}
    )
    payload = _dead_letter_payload("missed", "indicateur_tendance AS tendance")
    return _messages(failures, lit(DEAD_LETTER_KEY), payload)


def parse_undelivered_messages(dead_letters: DataFrame) -> DataFrame:
    """Rebuild routed records from the payloads produced by `undelivered_messages`."""
    messages = dead_letters.selectExpr(
        "`partition` AS msg_partition",
        "`offset` AS msg_offset",
        "topic_original AS topic",
        "ts_echec AS received_at",
        "cle AS msg_key",
        "valeur AS msg_value",
        "struct(missed, tendance AS indicateur_tendance) AS noted",
    )
    return judge(messages).selectExpr("* EXCEPT (missed, noted)", "noted.*")


def archive_lines(routed: DataFrame) -> DataFrame:
    return routed.where(ROUTES["archive"])


def index_documents(routed: DataFrame) -> DataFrame:
    """Cast indexable abnormal records to the index schema, without deduplicating resends."""
    cast_exprs = (
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in schemas.INDEX_DOCUMENT.items()
    )
    return routed.where(ROUTES["index"]).selectExpr("day", *cast_exprs)


def index_rejects(routed: DataFrame) -> DataFrame:
    return routed.where(ROUTES["index_rejects"])


# Maps each sink to the function that formats valid records for it.
SINK_FORMATTERS = {
    "validated": validated_messages,
    "alerts": alert_messages,
    "archive": archive_lines,
    "index": index_documents,
    "index_rejects": index_rejects,
}


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document per observation ID and day, by arrival order."""
    return last_per_key(documents, ["id", "day"], schemas.RECORD_ARRIVAL_ORDER)


def _messages(df: DataFrame, key: Column, value: Column) -> DataFrame:
    return df.select(
        *schemas.MESSAGE_ARRIVAL_ORDER, key.alias("msg_key"), value.alias("msg_value")
    )


@cache
def _encode_payload(*members: str) -> Column:
    return json_values.encode(*map(expr, members))


@cache
def _dead_letter_payload(*more: str) -> Column:
    reason = col("reason")
    stage = lookup_value(
        reason, {code: stage for code, (stage, _) in _FAILURE_DETAILS.items()}
    )
    error_message = lookup_value(
        reason, {code: text for code, (_, text) in _FAILURE_DETAILS.items()}
    )
    parser_limit = when(
        reason == "json", json_values.diagnose_parser_limit(col("observation_complete"))
    )
    return json_values.encode(
        col("received_at").alias("ts_echec"),
        reason,
        stage.alias("stage"),
        concat_ws(": ", stage, error_message, "detail", parser_limit).alias("raison"),
        col("topic").alias("topic_original"),
        col("msg_partition").alias("partition"),
        col("msg_offset").alias("offset"),
        null_if_empty("msg_key").alias("cle"),
        col("observation_complete").alias("valeur"),
        *map(expr, more),
    )


@cache
def _validation_stages() -> Stages:
    typed_columns = {
        "dateTimeEffective": col("effective_at"),
        "dateEmise": col("issued_at"),
        "age_patient": col("age_patient").try_cast("int"),
        "niveau_stress": col("niveau_stress").try_cast("int"),
    }
    failed_fields = (
        when(isnotnull(name) & value.isNull(), name)
        for name, value in typed_columns.items()
    )
    return (
        {
            "effective_at": parse_iso(col("dateTimeEffective")),
            "issued_at": parse_iso(col("dateEmise")),
            "detail": expr(
                "IF(reason IN ('range', 'gap'), concat_ws('/', systolique, diastolique), NULL)"
            ),
        },
        {
            "failed_field": coalesce(*failed_fields),
            "missed": array().cast("array<string>"),
        },
    )
