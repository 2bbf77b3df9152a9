"""Base classes that define the lifecycle of all streaming jobs."""

import datetime as dt
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cuffline.concurrency import run_concurrently
from cuffline.session import STREAM_SETTINGS, overridden, configure_session
from cuffline.sources.replay import Replay, assign_deliveries_by_step
from cuffline.storage import Location, releasing_pins, temporary_workspace


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and state in a folder and resumes from it."""

    def __init__(self, progress: Location) -> None:
        self.spark = configure_session(progress.spark)
        self.progress = progress
        self.checkpoint = progress / "checkpoint-main"
        self.stop_requested = threading.Event()

    def open(self) -> None:
        """Run setup before the first batch. Must be idempotent, as it runs again on restart."""

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the job's stream writer, configured except for its checkpoint and trigger."""

    def tick(self) -> None:
        """Run periodic tasks. Called every second, even while a batch is being written."""

    def close(self) -> None:
        """Clean up on graceful shutdown. No data is lost if a crash skips this."""

    def next_batch_id(self) -> int:
        """Return the ID of the first batch that Spark has not committed."""
        committed_ids = (
            int(name)
            for name in (self.checkpoint / "commits").names("")
            if name.isdigit()
        )
        return max(committed_ids, default=-1) + 1

    def run(self, stream_df: DataFrame, every_seconds: float | None = None) -> None:
        """Process the available data or, given a trigger interval, run until asked to stop."""
        self.open()
        self.process(stream_df, every_seconds)
        self.close()

    def replay(self, table_df: DataFrame, delivery: Column | None = None) -> None:
        """Replay a stored table, restarting the query from its checkpoint for each delivery."""
        with self._replaying(table_df, delivery) as replay:
            for _ in replay.deliveries():
                self.process(replay.stream)

    def replay_in_steps(
        self, table_df: DataFrame, cutoffs: Sequence[dt.datetime]
    ) -> Iterator[int]:
        """Replay the rows received before each cutoff, then the remaining rows.

        Yields the step number after each step, even an empty one, while the job is idle but open.
        """
        delivery, steps = assign_deliveries_by_step(table_df, cutoffs)
        with self._replaying(table_df, delivery) as replay:
            for step_number, delivery_numbers in enumerate(steps, 1):
                for delivery_number in delivery_numbers:
                    if (
                        replay.deliver(delivery_number)
                        or delivery_number == delivery_numbers[-1]
                    ):
                        self.process(replay.stream)
                yield step_number

    def process(self, stream_df: DataFrame, every_seconds: float | None = None) -> None:
        """Run the streaming query without calling `open` or `close`."""
        interval_trigger = {"processingTime": f"{every_seconds} seconds"}
        trigger = {"availableNow": True} if every_seconds is None else interval_trigger
        writer = self.writer(stream_df).trigger(**trigger)
        with overridden(stream_df.sparkSession, STREAM_SETTINGS):
            query = writer.start(checkpointLocation=self.checkpoint.path)
        try:
            while not self.stop_requested.is_set() and not query.awaitTermination(1):
                self.tick()
        except StreamingQueryException as error:
            if _Stopping.__name__ not in str(error):
                raise
        finally:
            if query.isActive:
                _stop_after_batch(query)

    @contextmanager
    def _replaying(
        self, table_df: DataFrame, delivery: Column | None
    ) -> Iterator[Replay]:
        with temporary_workspace(self.spark, "replay") as workspace:
            stage_replay = partial(Replay, table_df, workspace, delivery)
            yield run_concurrently(self.spark, [stage_replay, self.open])[0]
            self.close()


class BatchwiseJob(StreamJob):
    """A job that runs batch operators on each micro-batch.

    Per-patient sequential state is stored in tables, because Spark's keyed state store would send
    all rows for a hot key through a single task. Spark commits a batch only after `write_batch`
    returns, and otherwise reprocesses it with the same ID. Data pinned during a batch is released
    when the batch ends.
    """

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write all outputs and state for one batch. Must be idempotent."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._on_batch)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.stop_requested.is_set():
            raise _Stopping
        with releasing_pins():
            self.write_batch(batch_df, batch_id)


class _Stopping(Exception):
    """Aborts a batch that starts after a stop request, leaving it for the next run."""


def _stop_after_batch(query: StreamingQuery) -> None:
    """Stop the query once the in-flight batch commits, so the next run need not reprocess it."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return None if progress is None else progress.batchId

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        time.sleep(0.1)
    query.stop()
