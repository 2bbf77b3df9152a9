"""Tests for physical plan scalability under data skew, with all rows belonging to one patient."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when
from cuffline.ml.features import risk_features
from cuffline.operators import crises, routing
from cuffline.operators.readings import get_classified_readings
from cuffline.operators.sequences import SLICE_SETTING
from cuffline.operators.trend import trend_history
from cuffline.plans.readings import adjust_for_stress
from cuffline.reports.physiology import with_resting_pressure
from cuffline.session import overridden
from cuffline.sources import tables
from cuffline.storage import pin
from tests.builders import make_dataframe, rows_of

ROW_COUNT = 40_000

# Lower the thresholds so Spark plans this small dataset as it would a large table.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
}


@pytest.fixture(scope="module")
def hot(spark):
    for name, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield pin(
        spark.range(ROW_COUNT).selectExpr(
            "id AS reading_id",
            "'p1' AS id_patient",
            "'d1' AS id_praticien",
            "timestamp_seconds(id * 10) AS measured_at",
            "timestamp_seconds(id * 10) AS received_at",
            "int(170 + id % 30) AS systolique",
            "90 AS diastolique",
            "1 AS niveau_stress",
            "45D AS duree_crise_secondes",
        )
    )
    for name in LARGE_DATA_SETTINGS:
        spark.conf.unset(name)


def executed_plan(df: DataFrame, capsys) -> str:
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("operator", [crises.crisis_events, risk_features])
def test_hot_key_is_spread_across_partitions(hot, operator):
    partition_sizes = [
        row["count"]
        for row in operator(hot).groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROW_COUNT
    assert max(partition_sizes) < ROW_COUNT / 4


def test_crisis_detection_reuses_readings_shuffle(hot, capsys):
    plan = executed_plan(crises.crisis_events(hot, "id_praticien"), capsys)
    reused_exchanges = [line for line in plan.splitlines() if "ReusedExchange" in line]
    assert len(reused_exchanges) == 2 and all(
        "slice" in line for line in reused_exchanges
    )
    assert plan.count("FileScan") == 1
    assert not any(
        "MapInArrow" in line and "id_praticien" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize("counter", [7, -2, -30_000])
def test_hot_key_with_out_of_range_restored_counter_is_spread_across_partitions(
    spark, hot, counter
):
    state_df = make_dataframe(
        spark, [{"id_patient": "p1", "counter": counter}], crises.CARRIED_STATE_FIELDS
    )
    labelled_df = crises.label_crises(hot.withColumn("systolique", lit(190)), state_df)
    first_start_id = F.min(when(col("event") == "START", col("reading_id")))
    partition_stats = (
        labelled_df.groupBy(spark_partition_id())
        .agg(count("*"), first_start_id)
        .collect()
    )
    assert max(size for _, size, _ in partition_stats) < ROW_COUNT / 4
    assert min(
        start_id for *_, start_id in partition_stats if start_id is not None
    ) == max(2 - counter, 0)


def test_raw_documents_are_parsed_once_and_shuffled_once(spark, hot, data_root, capsys):
    routed_df = routing.route(
        tables.observation_messages(spark, str(data_root / "sf0.001"))
    )
    assert executed_plan(routed_df, capsys).count("FileScan") == 1
    with overridden(spark, {"spark.sql.debug.maxToStringFields": "999"}):
        routed_df.explain("formatted")
    tree, _, details = capsys.readouterr().out.partition("== Initial Plan ==")
    exchange_ids = re.findall(r" Exchange \((\d+)\)", tree)
    exchange_inputs = [
        re.search(rf"\({exchange_id}\) Exchange\n(.*)", details)[1]
        for exchange_id in exchange_ids
    ]
    assert sum("observation_complete" in columns for columns in exchange_inputs) == 1


def test_skew_handling_does_not_split_slices(spark, hot):
    expected = rows_of(crises.crisis_events(hot), "reading_id", "event")
    spark.conf.set(SLICE_SETTING, 300_007)
    try:
        assert rows_of(crises.crisis_events(hot), "reading_id", "event") == expected
    finally:
        spark.conf.unset(SLICE_SETTING)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_root, capsys):
    adjust_for_stress(spark, str(data_root / "sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(systolique,70)" in plan
    assert "id_patient" not in plan


def test_trend_history_is_excluded_from_document_shuffle(spark, data_root, capsys):
    messages_df = tables.observation_messages(spark, str(data_root / "sf0.001"))
    history_df = pin(trend_history(routing.judge(messages_df).where("reason IS NULL")))
    plan_lines = executed_plan(
        routing.route(messages_df, history_df), capsys
    ).splitlines()
    scans = [line for line in plan_lines if "FileScan" in line]
    assert len(scans) == 2 and sum("msg_value" in line for line in scans) == 1
    shuffle = next(
        line for line in plan_lines if "Exchange hashpartitioning(_cell" in line
    )
    lines_from_shuffle = plan_lines[plan_lines.index(shuffle) :]
    shuffle_to_scan_lines = lines_from_shuffle[
        : lines_from_shuffle.index(next(line for line in scans if "msg_value" in line))
    ]
    assert not any("Union" in line for line in shuffle_to_scan_lines)
