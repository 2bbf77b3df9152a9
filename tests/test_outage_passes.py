"""Tests for how often outage drills and recovery scan their input. All messages are synthetic."""

from types import SimpleNamespace

from pyspark.sql import DataFrame

from cuffline import schemas
from cuffline.operators import routing
from cuffline.recovery import recover
from cuffline.sinks.layout import ConsumerSinks
from cuffline.storage import pin, write_table
from cuffline.streaming.delivery import RetryingWriter, DeliveryPolicy
from cuffline.streaming.drill import SimulatedOutageSinks
from tests.builders import (
    DAY_SECONDS,
    timestamp_at,
    make_dataframe,
    make_message,
    make_observation,
    rows_of,
)
from tests.test_passes import count_rows_read


def test_failures_for_three_attempts_are_counted_in_one_scan(spark, folder):
    arrival_times = [
        timestamp_at(0),
        timestamp_at(1),
        timestamp_at(3),
        timestamp_at(3),
        timestamp_at(9),
        None,
    ]
    fields = {"horodatageIngestion": "timestamp"}
    input_df = make_dataframe(
        spark, [dict.fromkeys(fields, ts) for ts in arrival_times], fields
    )
    records_df = write_table(input_df, folder / "records")
    delivered = []
    outage = {
        "sink": "alerts",
        "down_from": timestamp_at(0),
        "down_until": timestamp_at(3.5),
    }
    policy = DeliveryPolicy(keep_running=True, sleep=lambda seconds: None)
    stub_sinks = SimpleNamespace(deliver=lambda name, df, load_id: delivered.append(df))
    sinks = SimulatedOutageSinks(
        stub_sinks, make_dataframe(spark, [outage], schemas.OUTAGE), policy
    )
    writer = RetryingWriter(policy)

    def write_alerts(df: DataFrame, load_id: int) -> None:
        writer.attempt("alerts", lambda: sinks.deliver("alerts", df, load_id))

    rows_read = count_rows_read(spark, lambda: write_alerts(records_df, 0))
    assert writer.take_retries() == 2
    write_alerts(records_df.where(records_df.horodatageIngestion >= timestamp_at(3)), 1)
    assert writer.take_retries() == 1
    write_alerts(records_df.limit(0), 2)
    assert writer.take_retries() == 0
    later_rows = [(timestamp_at(3),), (timestamp_at(3),), (timestamp_at(9),)]
    assert list(map(rows_of, delivered)) == [
        [(timestamp_at(1),), *later_rows],
        later_rows,
        [],
    ]
    assert rows_read == len(arrival_times)


def test_recovery_scans_each_sink_for_its_own_dead_letter_dates(spark, folder):
    messages = [
        make_message(n, make_observation((150, 95)), n * DAY_SECONDS, key=None)
        for n in range(3)
    ]
    routed_df = pin(
        routing.judge(make_dataframe(spark, messages, schemas.MESSAGE)).selectExpr(
            "* EXCEPT (missed)",
            "'STABLE' AS indicateur_tendance",
            "array(IF(msg_offset = 0, 'validated', 'alerts')) AS missed",
        )
    )
    sinks = ConsumerSinks.under(folder)
    sinks.dead_letters.write(routing.undelivered_messages(routed_df), 0)
    sinks.deliver("alerts", routed_df.where("msg_offset = 2"), 0)
    recover(folder)
    assert rows_of(sinks.validated.read(), "msg_offset") == [(0,)]
    assert rows_of(sinks.alerts.read(), "msg_offset") == [(1,), (2,)]
