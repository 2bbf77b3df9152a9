"""Outage drills: simulate recorded sink outages to test a consumer's failure handling."""

from collections import Counter, defaultdict
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, exists, expr, lit, unix_micros

from cuffline.functions.times import MICROS_PER_SECOND
from cuffline.sinks.layout import ConsumerSinks
from cuffline.storage import Location
from cuffline.streaming.consumer import Consumer
from cuffline.streaming.delivery import DeliveryPolicy, PartialDeliveryError

MAX_OUTAGES = 10_000


def run_outage_drill(
    messages_df: DataFrame, outages_df: DataFrame, output: Location, progress: Location
) -> Consumer:
    """Replay messages through a consumer that tolerates the outages, skipping backoff sleeps."""
    policy = DeliveryPolicy(keep_running=True, sleep=lambda seconds: None)
    sinks = SimulatedOutageSinks(ConsumerSinks.under(output), outages_df, policy)
    consumer = Consumer(sinks, progress, policy)
    consumer.replay(messages_df)
    return consumer


class SimulatedOutageSinks:
    """Wraps a consumer's sinks so that writes fail during the intervals in `outages_df`.

    Time is simulated from the data's timestamps: a record is first attempted at its arrival time,
    then after each backoff delay. A buffered record is accepted once the stream has advanced past
    the end of its outage.

    Each attempt at a batch would overwrite the previous attempt's load, so only the last one
    writes. The first attempt caches the failure counts of all attempts, so retries can fail
    without rereading the batch.
    """

    def __init__(
        self, sinks: ConsumerSinks, outages_df: DataFrame, policy: DeliveryPolicy
    ) -> None:
        self._sinks = sinks
        self._down = _merge_outage_intervals(outages_df)
        self._delays = [
            round(s * MICROS_PER_SECOND) for s in accumulate(policy.waits(), initial=0)
        ]
        self._attempts: Counter[tuple[str, int]] = Counter()
        self._foreseen: dict[tuple[str, int], list[int]] = {}
        self._now = 0

    def __getattr__(self, name: str):
        return getattr(self._sinks, name)

    def deliver(self, name: str, records_df: DataFrame, load_id: int | str) -> int:
        arrival_time = unix_micros("horodatageIngestion")
        if isinstance(load_id, int):
            attempt_times = (arrival_time + delay for delay in self._delays)
            failure_conditions = list(
                accumulate((self._is_down(name, ts, ts) for ts in attempt_times), and_)
            )
            attempt = min(self._attempts[name, load_id], len(failure_conditions) - 1)
            self._attempts[name, load_id] += 1
        else:
            failure_conditions = [self._is_down(name, arrival_time, lit(self._now))]
            attempt = 0
        if not (failure_counts := self._foreseen.pop((name, load_id), None)):
            latest_arrival, *failure_counts = records_df.agg(
                F.max(arrival_time), *map(count_if, failure_conditions)
            ).first()
            if name == "validated":
                self._now = max(self._now, latest_arrival or 0)
        is_failed = failure_conditions[attempt]
        failed_count = failure_counts[attempt]
        if failed_count and attempt < len(failure_conditions) - 1:
            self._foreseen[name, load_id] = failure_counts
            raise OSError(f"drill: {name} is down for {failed_count} records")
        rejected_count = self._sinks.deliver(
            name, records_df.where(~is_failed), load_id
        )
        if failed_count:
            raise PartialDeliveryError(
                f"drill: {name} is down for {failed_count} records", is_failed
            )
        return rejected_count

    def _is_down(self, name: str, from_time: Column, to_time: Column) -> Column:
        """Return whether the sink is down continuously from `from_time` through `to_time`."""
        intervals_sql = ", ".join(
            f"array({start}L, {end}L)" for start, end in self._down[name] or [(0, 0)]
        )
        return exists(
            expr(f"array({intervals_sql})"),
            lambda x: (x[0] <= from_time) & (to_time < x[1]),
        )


def _merge_outage_intervals(outages_df: DataFrame) -> dict[str, list[list[int]]]:
    """Return each sink's outage intervals in microseconds, merging overlapping or adjacent ones."""
    outage_rows = (
        outages_df.where("down_from < down_until AND sink IS NOT NULL")
        .select(unix_micros("down_from"), unix_micros("down_until"), "sink")
        .take(MAX_OUTAGES + 1)
    )
    if len(outage_rows) > MAX_OUTAGES:
        raise ValueError(f"a drill takes at most {MAX_OUTAGES} outages")
    intervals = defaultdict(list)
    for start, end, sink in sorted(outage_rows):
        if intervals[sink] and start <= intervals[sink][-1][1]:
            intervals[sink][-1][1] = max(intervals[sink][-1][1], end)
        else:
            intervals[sink].append([start, end])
    return intervals
