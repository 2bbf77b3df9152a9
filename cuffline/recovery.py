"""Recover a consumer's file-based sinks after an outage, using the data stored in them."""

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, count, when

from cuffline import schemas
from cuffline.concurrency import run_concurrently
from cuffline.operators import routing
from cuffline.sinks.layout import ConsumerSinks
from cuffline.storage import Location, pin, releasing_pins

# Load ID prefixes for writes made during recovery.
FLUSH = "flush"
REDELIVERY = "redelivery"


def recover(output: Location) -> ConsumerSinks:
    """Index held records and redeliver dead letters caused only by a sink failure.

    Each sink receives only its missing records, and records are marked as done only after they
    are written. Recovery is therefore idempotent: reruns and restarts create no duplicates.
    """
    sinks = ConsumerSinks.under(output)
    sinks.index.declare()
    with releasing_pins():
        held_records = pin(sinks.held.read())
        held_count, held_days = held_records.agg(count("*"), collect_set("day")).first()
        if held_count:
            _deliver_missing_records(sinks, "index", held_records, held_days, FLUSH)
            sinks.held.release(held_records)

        dead_letters = sinks.open_letters(schemas.UNDELIVERED).where(
            "reason = 'delivery'"
        )
        records = pin(routing.parse_undelivered_messages(dead_letters))
        retry_filters = {
            name: array_contains("missed", name) for name in routing.DESTINATIONS
        }
        days_by_sink = records.agg(
            *(
                collect_set(when(retry_filters[name], col("day"))).alias(name)
                for name in retry_filters
            )
        ).first()
        writes = [
            partial(
                _deliver_missing_records,
                sinks,
                name,
                records.where(retry_filters[name]),
                days_by_sink[name],
                REDELIVERY,
            )
            for name in retry_filters
        ]
        run_concurrently(output.spark, writes)
        sinks.settled.write(records, _new_load_id(REDELIVERY))
    return sinks


def _deliver_missing_records(
    sinks: ConsumerSinks,
    name: str,
    records: DataFrame,
    days: Sequence[dt.date],
    kind: str,
) -> None:
    """Deliver the records not already in any of the destination's stores for the given `days`.

    Spark underestimates the size of a compressed store, so a merge hint prevents a broadcast join.
    """
    index_stores = [sinks.index.versions, sinks.index_rejects]
    if days:
        for store in index_stores if name == "index" else [getattr(sinks, name)]:
            existing = store.read().where(col("day").isin(days))
            records = records.join(
                existing.hint("merge"), list(schemas.ORIGIN), "left_anti"
            )
        sinks.deliver(name, records, _new_load_id(kind))


def _new_load_id(kind: str) -> str:
    return f"{kind}-{uuid.uuid4().hex}"
