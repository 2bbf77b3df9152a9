"""Retry and failure handling for sink writes."""

import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryPolicy:
    """Retry policy for sink writes, with exponential backoff.

    By default, the job fails once all attempts are exhausted and reprocesses the batch on restart.
    With `keep_running`, the job continues and is responsible for handling undelivered records.
    """

    attempts: int = 3
    first_wait_seconds: float = 1.0
    keep_running: bool = False
    sleep: Callable[[float], None] = time.sleep

    def waits(self) -> list[float]:
        return [
            self.first_wait_seconds * 2**attempt for attempt in range(self.attempts - 1)
        ]


class PartialDeliveryError(OSError):
    """Raised by a sink that wrote all records except those matching the `missed` condition."""

    def __init__(self, message: str, missed: Column) -> None:
        super().__init__(message)
        self.missed = missed


class WriteResult(NamedTuple):
    """A write's return value or, on failure, a `missed` condition matching undelivered records."""

    result: Any = None
    missed: Column | None = None


def try_write(sink_name: str, write_fn: Callable[[], Any]) -> WriteResult:
    """Run a write, reporting any failure in the result instead of raising."""
    try:
        return WriteResult(write_fn())
    except Exception as error:
        log.error("giving up on %s for now: %s", sink_name, error)
        return WriteResult(
            missed=(
                error.missed if isinstance(error, PartialDeliveryError) else lit(True)
            )
        )


class RetryingWriter:
    """Runs writes according to a `DeliveryPolicy` and counts the retries."""

    def __init__(self, policy: DeliveryPolicy) -> None:
        self._policy = policy
        self._retries = 0
        self._lock = threading.Lock()

    def insist(self, sink_name: str, write_fn: Callable[[], Any]) -> Any:
        """Write with retries, raising the last error if all attempts fail."""
        for backoff_seconds in self._policy.waits():
            try:
                return write_fn()
            except Exception as error:
                log.warning(
                    "writing to %s failed, next try in %.1f s: %s",
                    sink_name,
                    backoff_seconds,
                    error,
                )
            with self._lock:
                self._retries += 1
            self._policy.sleep(backoff_seconds)
        return write_fn()

    def attempt(self, sink_name: str, write_fn: Callable[[], Any]) -> WriteResult:
        """Retry like `insist`, but return the final failure if the policy sets `keep_running`."""
        if self._policy.keep_running:
            return try_write(sink_name, lambda: self.insist(sink_name, write_fn))
        return WriteResult(self.insist(sink_name, write_fn))

    def take_retries(self) -> int:
        """Return the retry count and reset it to zero."""
        with self._lock:
            retries, self._retries = self._retries, 0
        return retries
