"""Cumulative counters, published as periodic snapshots and persisted across restarts."""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from cuffline.functions import json_values
from cuffline.functions.times import MICROS_PER_SECOND
from cuffline.operators import counters
from cuffline.operators.sequences import last_per_key
from cuffline.sinks.topics import Topic
from cuffline.storage import Location

DEFAULT_GROUP = "router"


@dataclass(frozen=True)
class MetricsSpec:
    """Defines a snapshot. `counters` count rows; `tallies` count job events such as retries."""

    key: str
    every_seconds: int
    counters: Mapping[str, str]
    tallies: tuple[str, ...] = ()
    labels: Mapping[str, str] = field(default_factory=dict)

    @property
    def fields(self) -> dict[str, str]:
        return {
            "ts": "timestamp",
            **dict.fromkeys(self.labels, "string"),
            **dict.fromkeys((*self.counters, *self.tallies), "bigint"),
            "debit_msg_par_sec": "double",
        }


PUBLISHER_METRICS = MetricsSpec("producteur", 10, counters.PUBLISHER_COUNTERS)


def consumer_metrics(group: str = DEFAULT_GROUP) -> MetricsSpec:
    return MetricsSpec(
        group, 5, counters.CONSUMER_COUNTERS, ("retries",), {"id_groupe": group}
    )


class RunningMetrics:
    """Publishes one snapshot for each non-empty arrival-time window.

    A window that spans two batches is published by both, and the later snapshot takes precedence.
    """

    def __init__(self, spec: MetricsSpec, topic: Topic, state_folder: Location) -> None:
        self._spec = spec
        self._topic = topic
        self._state = state_folder
        self._names = (*spec.counters, *spec.tallies)

    def update(self, batch_df: DataFrame, batch_id: int, **event_counts: int) -> None:
        """Add one batch to the counters, save the new totals, and publish the batch's snapshots.

        Totals are saved first so that they survive a topic outage. `batch_df` is read twice, so
        materialize it if it is expensive to compute.
        """
        spec, totals = self._spec, self._totals(before_batch=batch_id)
        for name, amount in event_counts.items():
            totals[name] += amount
        day_start_totals = {}
        daily_counts_df = counters.counts_by_day(
            batch_df, spec.counters, spec.every_seconds
        )
        for row in sorted(daily_counts_df.collect()):
            day_start_totals[row.day] = [totals[name] for name in spec.counters]
            totals |= {name: totals[name] + row[name] for name in spec.counters}
            totals["first_at"] = min(row.first_at, totals.get("first_at", row.first_at))
            totals["last_at"] = max(row.last_at, totals.get("last_at", row.last_at))
        self._save(totals | {"batch_id": batch_id})
        if day_start_totals:
            self._topic.write(
                self._messages(batch_df, day_start_totals, totals), batch_id
            )

    def add(self, amounts: Mapping[str, int], before_batch: float = math.inf) -> None:
        """Adjust the counters between batches. The change appears in the next snapshot."""
        totals = self._totals(before_batch)
        self._save(
            totals | {name: totals[name] + amount for name, amount in amounts.items()}
        )

    def final_statistics(self) -> dict[str, float]:
        """Return the counter totals, the duration they cover in seconds, and the throughput."""
        totals = self._totals()
        duration_micros = totals.get("last_at", 0) - totals.get("first_at", 0)
        duration_seconds = max(duration_micros / MICROS_PER_SECOND, 1.0)
        return {name: totals[name] for name in self._names} | {
            "duree_secondes": duration_seconds,
            "debit_msg_par_sec": totals[self._names[0]] / duration_seconds,
        }

    def read(self) -> DataFrame:
        """Return the latest snapshot for each window. Requires a readable topic."""
        snapshots_df = self._topic.read_payloads(self._spec.fields).select(
            *self._spec.fields
        )
        return last_per_key(snapshots_df, ["ts"], self._names[:1])

    def _messages(
        self, batch_df: DataFrame, day_start_totals: dict, totals: dict
    ) -> DataFrame:
        spec = self._spec
        literals = {**spec.labels, **{name: totals[name] for name in spec.tallies}}
        payload_columns = (
            lit(literals[name]).alias(name) if name in literals else name
            for name in spec.fields
        )
        window_counts_df = counters.counts_by_window(
            batch_df, spec.counters, spec.every_seconds
        )
        snapshots_df = counters.build_cumulative_snapshots(
            window_counts_df, list(spec.counters), day_start_totals, totals["first_at"]
        )
        return snapshots_df.select(
            expr("bigint(NULL) AS msg_partition"),
            expr("bigint(NULL) AS msg_offset"),
            col("ts").alias("received_at"),
            lit(spec.key).alias("msg_key"),
            json_values.encode(*payload_columns).alias("msg_value"),
        )

    def _save(self, totals: dict) -> None:
        (self._state / f"totals-{totals['batch_id'] % 2}.json").write_text(
            json.dumps(totals)
        )

    def _totals(self, before_batch: float = math.inf) -> dict:
        """Load the latest totals saved for a batch earlier than `before_batch`.

        Batches alternate between two files, so a crash while writing one leaves the other intact.
        """
        candidates = [dict.fromkeys(self._names, 0) | {"batch_id": -1}]
        for suffix in self._state.names("totals-"):
            text = (self._state / f"totals-{suffix}").read_text()
            if text.endswith("}"):
                candidates.append(json.loads(text))
        earlier_totals = (
            totals for totals in candidates if totals["batch_id"] < before_batch
        )
        return max(earlier_totals, key=lambda totals: totals["batch_id"])
