"""Tests for consumer crash recovery, sink outages, resuming from offsets and backfills."""

import datetime as dt
import json
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit

from cuffline import schemas
from cuffline.operators import offsets
from cuffline.recovery import recover
from cuffline.reports import traffic
from cuffline.sinks.index import DailyIndex
from cuffline.sinks.layout import ConsumerSinks
from cuffline.sources import tables
from cuffline.sources.replay import Replay
from cuffline.storage import Location
from cuffline.streaming.consumer import Consumer
from cuffline.streaming.delivery import RetryingWriter, DeliveryPolicy
from tests.builders import (
    DAY_SECONDS,
    timestamp_at,
    make_dataframe,
    make_message,
    make_observation,
    rows_of,
)
from tests.outages import inject_outages

MESSAGES = [
    make_message(0, make_observation((110, 70), id="a")),
    make_message(1, make_observation((112, 70), id="b")),
    make_message(2, "{cut short for the test"),
    make_message(3, make_observation((150, 95), id="c"), DAY_SECONDS + 1),
    make_message(4, make_observation((185, 95), id="c"), DAY_SECONDS + 2),
    make_message(
        5, make_observation((125, 70), id="d", issued="never"), DAY_SECONDS + 9
    ),
]

EXPECTED_ENTRIES = [
    ("alerts", 3, "STABLE"),
    ("alerts", 4, "AUGMENTE"),
    ("archive", 0, "STABLE"),
    ("archive", 1, "STABLE"),
    ("dead_letters", 2, None),
    ("index", 4, "AUGMENTE"),
    ("index_rejects", 5, "DIMINUE"),
    ("validated", 0, "STABLE"),
    ("validated", 1, "STABLE"),
    ("validated", 3, "STABLE"),
    ("validated", 4, "AUGMENTE"),
    ("validated", 5, "DIMINUE"),
]

SECOND_DAY = dt.date(2026, 2, 24)


class CrashingConsumer(Consumer):
    """Consumer that crashes after writing a batch, before Spark commits it to the checkpoint."""

    def write_batch(self, batch_df, batch_id):
        super().write_batch(batch_df, batch_id)
        raise OSError("crash")


@pytest.fixture(scope="module")
def messages(spark):
    return make_dataframe(spark, MESSAGES, schemas.MESSAGE).coalesce(1)


@pytest.fixture(scope="module")
def streamed(spark, messages, tmp_path_factory):
    """Return the root directory of a run whose second batch crashed and was replayed on restart."""
    root = Location(spark, str(tmp_path_factory.mktemp("streamed")))
    replay = Replay(messages, root / "source", expr("int(msg_offset > 3)"))
    consumer_args = ConsumerSinks.under(root / "sinks"), root / "progress"
    for batch_id in replay.deliveries():
        if batch_id == 1:
            with pytest.raises(StreamingQueryException, match="crash"):
                CrashingConsumer(*consumer_args).run(replay.stream)
        Consumer(*consumer_args).run(replay.stream)
    return root


def test_counters_stay_correct_after_replay_within_window(streamed):
    metrics = Consumer(
        ConsumerSinks.under(streamed / "sinks"), streamed / "progress"
    ).metrics
    assert rows_of(metrics.read(), "ts", "consommes", "alertes", "dlq") == [
        (timestamp_at(5), 3, 0, 1),
        (timestamp_at(DAY_SECONDS + 5), 5, 2, 1),
        (timestamp_at(DAY_SECONDS + 10), 6, 2, 1),
    ]
    assert metrics.final_statistics()["duree_secondes"] == DAY_SECONDS + 9


def test_topic_payload_fields_match_schemas(streamed):
    sinks = ConsumerSinks.under(streamed / "sinks")
    schema_by_topic = {
        sinks.validated: schemas.RECORD,
        sinks.alerts: schemas.ALERT,
        sinks.dead_letters: schemas.DEAD_LETTER,
    }
    for topic, fields in schema_by_topic.items():
        assert list(json.loads(topic.read().first().msg_value)) == list(fields)


def test_consumer_lag_is_computed_from_commit_log(spark, streamed, messages):
    commits_df = tables.read_parquet(
        spark, (streamed / "sinks" / "commits").path, schemas.COMMIT
    )
    assert rows_of(commits_df, "group_id", "msg_offset") == [
        ("router", 3),
        ("router", 5),
    ]
    assert rows_of(
        traffic.consumer_lag(messages, commits_df), "committed_offset", "pending"
    ) == [(5, 0)]


def test_small_batch_is_flushed_to_index_without_shutdown(messages, folder):
    replay = Replay(messages, folder / "source", lit(0))
    replay.deliver(0)
    Consumer(ConsumerSinks.under(folder / "sinks"), folder / "progress").process(
        replay.stream
    )
    assert rows_of(DailyIndex(folder / "sinks" / "index").read(), "msg_offset") == [
        (4,)
    ]


def test_documents_are_buffered_during_index_outage(messages, folder):
    sinks = ConsumerSinks.under(folder / "sinks")
    all_attempts = range(100)
    failing_sinks = inject_outages(
        sinks,
        index=all_attempts,
        alerts=all_attempts,
        metrics=all_attempts,
        archive={1, 2},
    )
    consumer = Consumer(
        failing_sinks,
        folder / "progress",
        DeliveryPolicy(first_wait_seconds=0, keep_running=True),
    )
    consumer.replay(messages, lit(0))

    dead_letters_df = sinks.dead_letters.read_payloads(schemas.DEAD_LETTER).where(
        "reason = 'delivery'"
    )
    assert rows_of(dead_letters_df, "msg_offset", "stage", "valeur") == [
        (offset, "transaction_echouee", MESSAGES[offset]["msg_value"])
        for offset in (3, 4)
    ]
    totals = consumer.metrics.final_statistics()
    assert (totals["retries"], totals["dlq"], sinks.archive.read().count()) == (8, 3, 2)
    assert [totals[name] for name in ("valides", "alertes", "indexes_bulk")] == [
        5,
        0,
        0,
    ]
    assert sinks.index.read().isEmpty()

    restarted_consumer = Consumer(sinks, folder / "progress")
    restarted_consumer.open()
    restarted_consumer.close()
    assert rows_of(sinks.index.read(), "msg_offset") == [(4,)]
    assert restarted_consumer.metrics.final_statistics()["indexes_bulk"] == 2


def test_retries_with_exponential_backoff_then_raises():
    def failing_write():
        raise OSError("down")

    delays = []
    writer = RetryingWriter(DeliveryPolicy(sleep=delays.append))
    with pytest.raises(OSError):
        writer.attempt("sink", failing_write)
    assert (delays, writer.take_retries(), writer.take_retries()) == ([1.0, 2.0], 2, 0)
