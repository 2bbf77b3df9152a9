"""Consumer and publisher counters, aggregated as final totals or periodic snapshots."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    expr,
    greatest,
    lit,
    timestamp_micros,
)

from cuffline.functions.times import (
    period_number,
    period_start,
    seconds_between,
    utc_day,
)
from cuffline.operators.routing import ROUTES, UNDELIVERED_CONDITION


def _delivered_condition(route: str, destination: str | None = None) -> str:
    return f"{ROUTES[route]} AND NOT array_contains(missed, '{destination or route}')"


# Map each counter to the SQL condition under which a routed message or published reading increments it.
# A sink's counter counts the messages that sink accepted, regardless of delivery to other sinks.
CONSUMER_COUNTERS = {
    "consommes": "true",
    "valides": _delivered_condition("validated"),
    "indexes_bulk": _delivered_condition("index"),
    "indexes_failed": _delivered_condition("index_rejects", "index"),
    "archives_normal": _delivered_condition("archive"),
    "alertes": _delivered_condition("alerts"),
    **dict.fromkeys(
        ("erreurs", "dlq"), f"{ROUTES['dead_letters']} OR {UNDELIVERED_CONDITION}"
    ),
}
PUBLISHER_COUNTERS = {
    "observations_envoyees": "true",
    "crises_declenchees": "event = 'START'",
    "crises_terminees": "event = 'END'",
}


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds used to compute throughput, with a minimum of one second."""
    return greatest(seconds_between(start, end), lit(1.0))


def compute_final_totals(df: DataFrame, counters: Mapping[str, str]) -> DataFrame:
    """Return one row with the counter totals, the duration in seconds and the throughput."""
    duration = elapsed_seconds(F.min("received_at"), F.max("received_at"))
    return df.agg(
        *_build_count_exprs(counters),
        duration.alias("duree_secondes"),
        (count("*") / duration).alias("debit_msg_par_sec"),
    )


def counts_by_window(
    df: DataFrame, counters: Mapping[str, str], window_seconds: int
) -> DataFrame:
    """Aggregate counters per tumbling arrival-time window. `ts` and `day` refer to the window end."""
    window_end = _window_end(window_seconds)
    return df.groupBy(window_end.alias("ts"), utc_day(window_end).alias("day")).agg(
        *_build_count_exprs(counters)
    )


def counts_by_day(
    df: DataFrame, counters: Mapping[str, str], window_seconds: int
) -> DataFrame:
    """Aggregate counters and the first and last arrival times by window end date."""
    return df.groupBy(utc_day(_window_end(window_seconds)).alias("day")).agg(
        expr("unix_micros(min(received_at)) AS first_at"),
        expr("unix_micros(max(received_at)) AS last_at"),
        *_build_count_exprs(counters),
    )


def build_cumulative_snapshots(
    windows_df: DataFrame,
    counter_names: Sequence[str],
    daily_offsets: Mapping[dt.date, Sequence[int]],
    start_micros: int,
) -> DataFrame:
    """Return running totals at each window end, and the first counter's rate since `start_micros`.

    `daily_offsets` holds the counter values at the start of each day, so each day's cumulative sum
    can be computed independently.
    """
    map_entries_sql = ", ".join(
        f"DATE '{day}', array({', '.join(map(str, values))})"
        for day, values in daily_offsets.items()
    )
    running_totals = (
        f"opening[{index}] + sum({name}) OVER (PARTITION BY day ORDER BY ts) AS {name}"
        for index, name in enumerate(counter_names)
    )
    rate = col(counter_names[0]) / elapsed_seconds(
        timestamp_micros(lit(start_micros)), "ts"
    )
    return (
        windows_df.selectExpr("*", f"map({map_entries_sql})[day] AS opening")
        .selectExpr("ts", *running_totals)
        .withColumn("debit_msg_par_sec", bround(rate, 3))
    )


def _window_end(window_seconds: int) -> Column:
    return period_start(
        period_number("received_at", window_seconds) + 1, window_seconds
    )


def _build_count_exprs(counters: Mapping[str, str]) -> list[Column]:
    return [
        expr(f"count_if({condition}) AS {name}") for name, condition in counters.items()
    ]
