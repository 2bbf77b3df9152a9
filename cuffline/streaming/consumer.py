"""Consumer jobs that validate, enrich and route a stream of raw observations."""

import logging
import math
import threading
import time
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, count, lit

from cuffline import schemas
from cuffline.concurrency import run_concurrently
from cuffline.functions.times import utc_day
from cuffline.operators import offsets, routing
from cuffline.operators.columns import union_by_name
from cuffline.operators.trend import trend_history
from cuffline.sinks.changes import ChangeLog
from cuffline.sinks.layout import ConsumerSinks
from cuffline.sinks.topics import Topic
from cuffline.storage import DOCUMENT_WRITE_OPTIONS, Location, pin, releasing_pins
from cuffline.streaming.delivery import (
    RetryingWriter,
    DeliveryPolicy,
    WriteResult,
    try_write,
)
from cuffline.streaming.job import BatchwiseJob
from cuffline.streaming.metrics import DEFAULT_GROUP, RunningMetrics, consumer_metrics

log = logging.getLogger(__name__)

Annotate = Callable[[DataFrame], DataFrame]

IDLE_FLUSH_SECONDS = 5


class Consumer(BatchwiseJob):
    """Writes each message to its sinks, then commits the consumer group's offsets.

    Trend history and counters persist across restarts. `annotate`, if given, adds a model's
    `ml_proba` and `ml_prediction` to the validated records. Records that fail during an index
    outage are buffered and retried before each batch, after `IDLE_FLUSH_SECONDS` without a batch,
    and on shutdown.
    """

    def __init__(
        self,
        sinks: ConsumerSinks,
        progress: Location,
        policy: DeliveryPolicy = DeliveryPolicy(),
        group: str = DEFAULT_GROUP,
        annotate: Annotate | None = None,
    ) -> None:
        super().__init__(progress)
        self.sinks = sinks
        self.group = group
        self.metrics = RunningMetrics(
            consumer_metrics(group), sinks.metrics, progress / "counters"
        )
        self.history = ChangeLog(
            progress / "trend-history", schemas.TREND_HISTORY, trend_history
        )
        self._courier = RetryingWriter(policy)
        self._annotate = annotate
        self._writing = threading.Lock()
        self._flush_due = math.inf

    def open(self) -> None:
        self._courier.insist("index", self.sinks.index.declare)
        self._plan_flush()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._writing:
            self._flush(starting=True)
            routed_df = pin(
                routing.route(batch_df, self.history.read(before=batch_id)),
                **DOCUMENT_WRITE_OPTIONS,
            )
            steps = [
                partial(self._deliver, sink_name) for sink_name in routing.DESTINATIONS
            ]
            steps += [self._quarantine, self._count, self._remember]
            results = run_concurrently(
                self.spark, (partial(step, routed_df, batch_id) for step in steps)
            )
            self._account(dict(zip(routing.DESTINATIONS, results)), routed_df, batch_id)
            commits_df = self._positions(routed_df, batch_id).withColumn(
                "day", utc_day("committed_at")
            )
            self.sinks.commits.write(commits_df, batch_id)

    def tick(self) -> None:
        if time.monotonic() >= self._flush_due:
            with self._writing:
                self._flush()

    def close(self) -> None:
        self._flush()
        log.info("consumer stopped: %s", self.metrics.final_statistics())

    def _deliver(
        self, sink_name: str, routed_df: DataFrame, batch_id: int
    ) -> WriteResult:
        records_df = routed_df.where(routing.DESTINATIONS[sink_name])
        if sink_name == "validated" and self._annotate:
            records_df = self._annotate(records_df)
        return self._courier.attempt(
            sink_name, partial(self.sinks.deliver, sink_name, records_df, batch_id)
        )

    def _quarantine(
        self, routed_df: DataFrame, batch_id: int, *extra_dfs: DataFrame
    ) -> None:
        """Write dead letters. There is no further fallback, so a failure always fails the batch."""
        dead_letters_df = union_by_name(
            [routing.dead_letter_messages(routed_df), *extra_dfs]
        )
        write_fn = partial(self.sinks.dead_letters.write, dead_letters_df, batch_id)
        self._courier.insist("dead_letters", write_fn)

    def _count(self, routed_df: DataFrame, batch_id: int, retries: int = 0) -> None:
        update_fn = partial(self.metrics.update, routed_df, batch_id, retries=retries)
        self._courier.attempt("metrics", update_fn)

    def _remember(self, routed_df: DataFrame, batch_id: int) -> None:
        self.history.append(
            trend_history(routed_df.where(routing.ROUTES["validated"])), batch_id
        )

    def _account(
        self, results: dict[str, WriteResult], routed_df: DataFrame, batch_id: int
    ) -> None:
        """Reconcile the optimistically written dead letters and counters with the write results."""
        failures = {
            name: result.missed
            for name, result in results.items()
            if result.missed is not None
        }
        if failures:
            routed_df = routing.mark_missed(routed_df, failures)
            self._quarantine(
                routed_df, batch_id, routing.undelivered_messages(routed_df)
            )
        if "index" in failures:
            self.sinks.held.hold(
                routed_df.where(array_contains("missed", "index")), batch_id
            )
            self._plan_flush()
        if (retries := self._courier.take_retries()) or failures:
            self._count(routed_df, batch_id, retries)
        if rejected_count := results["index"].result:
            self.metrics.add(
                {"indexes_bulk": -rejected_count, "indexes_failed": rejected_count}
            )

    def _flush(self, starting: bool = False) -> None:
        """Retry indexing the records buffered by committed batches, counting them once delivered.

        Records buffered by an uncommitted batch are discarded when that batch is `starting` again.
        """
        if self._flush_due == math.inf:
            return
        next_batch_id = self.next_batch_id()
        load_id = f"held-{uuid.uuid4().hex}"
        is_committed = col("held_by") < next_batch_id
        with releasing_pins():
            buffered_df = pin(self.sinks.held.read())
            write_fn = partial(
                self.sinks.deliver, "index", buffered_df.where(is_committed), load_id
            )
            write_result = try_write("index", write_fn)
            is_delivered = (
                is_committed
                if write_result.missed is None
                else is_committed & ~write_result.missed
            )
            total_count, failed_count = (
                buffered_df.where(is_delivered)
                .agg(count("*"), count("failed_field"))
                .first()
            )
            to_release_df = buffered_df.where(
                is_delivered | (~is_committed & lit(starting))
            )
            if not to_release_df.isEmpty():
                self.sinks.held.release(to_release_df)
        if total_count:
            failed_count += write_result.result or 0
            self.metrics.add(
                {
                    "indexes_bulk": total_count - failed_count,
                    "indexes_failed": failed_count,
                },
                next_batch_id,
            )
        self._plan_flush()

    def _plan_flush(self) -> None:
        needs_flush = not self.sinks.held.is_empty()
        self._flush_due = (
            time.monotonic() + IDLE_FLUSH_SECONDS if needs_flush else math.inf
        )

    def _positions(self, processed_df: DataFrame, batch_id: int) -> DataFrame:
        return offsets.build_offset_commits(processed_df, self.group)


class ResumingConsumer(Consumer):
    """A consumer that resumes from its group's committed offsets and advances them."""

    def __init__(
        self, sinks: ConsumerSinks, progress: Location, commits: DataFrame, **options
    ):
        super().__init__(sinks, progress, **options)
        self._commits = commits
        self._start = ChangeLog(
            progress / "start-positions", schemas.COMMIT, lambda df: df
        )

    def open(self) -> None:
        super().open()
        if not self._start.exists():
            group_commits_df = self._commits.where(col("group_id") == self.group)
            self._start.append(offsets.positions(group_commits_df))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(
            offsets.filter_unprocessed_messages(batch_df, self._start.read()), batch_id
        )

    def _positions(self, processed_df: DataFrame, batch_id: int) -> DataFrame:
        previous_commits_df = self.sinks.commits.read_loads().where(
            col("load") == str(batch_id - 1)
        )
        commits_df = union_by_name([self._start.read(), previous_commits_df])
        return offsets.advance_offsets(commits_df, processed_df, self.group)


class ConsumerMetricsPublisher(BatchwiseJob):
    """Publishes the consumer's counters for a stream without delivering its messages."""

    def __init__(
        self, topic: Topic, progress: Location, group: str = DEFAULT_GROUP
    ) -> None:
        super().__init__(progress)
        self.metrics = RunningMetrics(
            consumer_metrics(group), topic, progress / "counters"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        classified_df = pin(
            routing.judge(batch_df).select("received_at", *routing.ROUTE_COLUMNS)
        )
        self.metrics.update(classified_df, batch_id)
