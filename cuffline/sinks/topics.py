"""File-based and Kafka topic sinks for keyed JSON messages.

Both take rows with `msg_key`, `msg_value`, `received_at`, and the `msg_partition` and
`msg_offset` of the source record.
"""

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cuffline.functions import json_values
from cuffline.functions.times import utc_day
from cuffline.operators.sequences import arrival_bucket
from cuffline.schemas import MESSAGE, ORIGIN, Fields
from cuffline.sinks.daily import FULL_DAY_LOAD, DailyPartitionedTable
from cuffline.storage import DOCUMENT_WRITE_OPTIONS, Location, spooled

# Topic names.
RAW = "observations-raw"
VALIDATED = "observations-validees"
ALERTS = "alertes-pression-arterielle"
DEAD_LETTERS = "dead-letter-queue"
CONSUMER_METRICS = "metriques-surveillance"
PUBLISHER_METRICS = "metriques-producteur"
PATIENTS = "patients"
PRACTITIONERS = "practitioners"

# Require acks from all in-sync replicas, make retries idempotent and send in small batches.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.linger.ms": "20",
}

# Approximate limit on the messages per key that one task writes in a single send.
MESSAGES_PER_SEND = 200_000


class Topic(Protocol):
    """Interface for topic sinks. `load` identifies the write, for sinks that can overwrite it."""

    def write(self, messages: DataFrame, load: int | str = FULL_DAY_LOAD) -> None: ...


class FolderTopic:
    """A topic stored as day-partitioned Parquet, readable by other jobs as a table or a stream."""

    def __init__(self, root: Location, name: str) -> None:
        self.name = name
        self.location = root / name
        self._files = DailyPartitionedTable(
            self.location, MESSAGE, **(DOCUMENT_WRITE_OPTIONS if name == RAW else {})
        )

    def write(self, messages: DataFrame, load: int | str = FULL_DAY_LOAD) -> None:
        self._files.write(self._addressed(messages), load)

    def replace_days(
        self, messages: DataFrame, days: Sequence[dt.date], regroup: bool = True
    ) -> None:
        self._files.replace_days(self._addressed(messages), days, regroup)

    def read(self) -> DataFrame:
        return self._files.read()

    def read_payloads(self, fields: Fields) -> DataFrame:
        """Parse `fields` from each payload, keeping `ORIGIN` columns, `day`, `load` and `msg_key`."""
        payload = json_values.decode("msg_value", fields).alias("payload")
        metadata_columns = (*ORIGIN, "day", "load", "msg_key")
        return (
            self._files.read_loads()
            .select(*metadata_columns, payload)
            .select(*metadata_columns, "payload.*")
        )

    def _addressed(self, messages: DataFrame) -> DataFrame:
        return messages.withColumns(
            {"topic": lit(self.name), "day": utc_day("received_at")}
        )


class KafkaTopic:
    """A topic written through Spark's Kafka connector.

    Delivery is at least once. Headers carry the source partition and offset so consumers can
    deduplicate. Trends depend on the order of the raw topic, so each key is written by a single
    task to a single Kafka partition. If a key has more than `per_send` messages, the batch is split
    into time buckets that are sent sequentially. Other topics are written by all tasks in parallel.
    """

    def __init__(
        self,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
        per_send: int = MESSAGES_PER_SEND,
    ) -> None:
        self._per_send = per_send
        self.name = name
        self.options = {
            **PRODUCER_OPTIONS,
            "kafka.bootstrap.servers": bootstrap_servers,
            "topic": name,
            **(options or {}),
        }

    def write(self, messages: DataFrame, load: int | str = FULL_DAY_LOAD) -> None:
        if self.name != RAW:
            self._send(messages)
            return
        with spooled(messages) as staged_messages:
            hot_keys = (
                staged_messages.groupBy("msg_key")
                .count()
                .where(col("count") > self._per_send)
            )
            hot_key_messages = staged_messages.join(hot_keys, "msg_key", "left_semi")
            num_buckets = max(math.ceil(hot_key_messages.count() / self._per_send), 1)
            bucket = arrival_bucket(hot_key_messages, num_buckets)
            # Messages with a null key need no ordering, so distribute them by offset.
            partition_key = coalesce("msg_key", col("msg_offset").cast("string"))
            for bucket_id in range(num_buckets):
                self._send(
                    staged_messages.where(bucket == bucket_id).repartition(
                        partition_key
                    )
                )

    def _send(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.save(
            format="kafka", mode="append", **self.options
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, sorted by arrival within each Spark partition."""
    headers = ", ".join(
        f"named_struct('key', '{name}', 'value', binary(string({name})))"
        for name in ORIGIN
    )
    return messages.sortWithinPartitions("received_at", *ORIGIN).selectExpr(
        "msg_key AS key", "msg_value AS value", f"array({headers}) AS headers"
    )
