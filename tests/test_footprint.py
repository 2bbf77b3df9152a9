"""Tests for disk usage and rows per task. All readings and messages are synthetic."""

import gzip
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from cuffline import schemas
from cuffline.operators.tasks import ROWS_PER_TASK_SETTING
from cuffline.plans import get_plans
from cuffline.recovery import recover
from cuffline.sinks import index
from cuffline.sinks.layout import ConsumerSinks, PublisherSinks
from cuffline.sources import replay, tables
from cuffline.storage import pin
from cuffline.streaming import following
from cuffline.streaming.consumer import Consumer
from cuffline.streaming.drill import run_outage_drill
from cuffline.streaming.publisher import Publisher, PublisherContext
from tests.builders import (
    timestamp_at,
    make_dataframe,
    make_message,
    make_observation,
    profile,
    make_reading,
    rows_of,
    make_arrow_table,
)

PLANS = get_plans()
ROWS_PER_TASK = 60


@pytest.fixture
def row_count(spark):
    """Lower the rows-per-task setting and yield a row count that needs more tasks than cores."""
    spark.conf.set(ROWS_PER_TASK_SETTING, ROWS_PER_TASK)
    yield ROWS_PER_TASK * (spark.sparkContext.defaultParallelism + 24)
    spark.conf.unset(ROWS_PER_TASK_SETTING)


@pytest.fixture
def data_dir(tmp_path, row_count) -> str:
    readings = [make_reading(n, n, (190, 100), f"p{n // 4}") for n in range(row_count)]
    table_data = {
        "bp_readings": (readings, schemas.READING),
        "patient_profiles": (
            [profile(f"p{n}") for n in range(row_count // 4)],
            schemas.PROFILE,
        ),
        "practitioners": ([], schemas.PRACTITIONER),
        "crisis_states": ([], schemas.STATE_ENTRY),
    }
    for name, (rows, fields) in table_data.items():
        pq.write_table(make_arrow_table(rows, fields), tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.fixture
def saved(monkeypatch) -> list[tuple[str, DataFrame]]:
    """Record the path and DataFrame of every write to a day-partitioned directory."""
    writes, original_save = [], DataFrameWriter.save

    def record_save(writer, path, *args):
        writes.append((path, writer._df))
        original_save(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "save", record_save)
    return writes


def get_sink_writes(
    sink: str, writes: list[tuple[str, DataFrame]]
) -> list[tuple[str, DataFrame]]:
    return [(path, df) for path, df in writes if sink in Path(path).parts]


def count_document_shuffles(df: DataFrame, capsys) -> int:
    df.explain("formatted")
    exchange_inputs = re.findall(r"\(\d+\) Exchange\n(.*)", capsys.readouterr().out)
    return sum(
        "msg_value" in columns or "observation_complete" in columns
        for columns in exchange_inputs
    )


def max_partition_rows(df: DataFrame) -> int:
    return max(
        num_rows for _, num_rows in df.groupBy(spark_partition_id()).count().collect()
    )


def get_compression_codecs(path: str | Path) -> set[str]:
    footers = (pq.read_metadata(file) for file in Path(path).rglob("part-*"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_publisher_limits_documents_built_per_task(
    spark, data_dir, row_count, saved, folder
):
    sinks = PublisherSinks.under(folder / "sinks")
    publisher = Publisher(
        PublisherContext.load(spark, data_dir, timestamp_at(0)),
        sinks,
        folder / "progress",
    )
    publisher.open()
    publisher.write_batch(tables.read_readings(spark, data_dir), 0)
    [(_, written_df)] = get_sink_writes("observations-raw", saved)
    assert max_partition_rows(written_df) <= 2 * ROWS_PER_TASK
    assert sinks.observations.read().count() == row_count


def test_publisher_limits_readings_labelled_per_task(
    spark, data_dir, folder, monkeypatch
):
    pinned_dfs = []
    readings_df = tables.read_readings(spark, data_dir)
    monkeypatch.setattr(following, "pin", lambda df: pinned_dfs.append(df) or pin(df))
    sinks = PublisherSinks.under(folder / "sinks")
    publisher = Publisher(
        PublisherContext.load(spark, data_dir, timestamp_at(0)),
        sinks,
        folder / "progress",
    )
    publisher.open()
    publisher.write_batch(readings_df.union(readings_df.where("reading_id = 7")), 0)
    [labelled_df] = [df for df in pinned_dfs if "event" in df.columns]
    assert max_partition_rows(labelled_df) <= 3 * ROWS_PER_TASK
    assert rows_of(sinks.held_back.read(), "reading_id", "reason") == [(7, "repeated")]


@pytest.fixture
def messages(spark) -> DataFrame:
    readings = [("a", 110), ("b", 150), ("b", 160), ("c", 170)]
    values = (
        make_observation((systolic, 70), id=doc_id) for doc_id, systolic in readings
    )
    rows = [make_message(n, value, 10 * n) for n, value in enumerate(values)]
    return make_dataframe(spark, rows, schemas.MESSAGE).coalesce(1)


def test_retried_batch_is_written_once(spark, messages, saved, folder):
    outage = {
        "sink": "validated",
        "down_from": timestamp_at(0),
        "down_until": timestamp_at(5),
    }
    drill_args = (
        make_dataframe(spark, [outage], schemas.OUTAGE),
        folder / "sinks",
        folder / "progress",
    )
    consumer = run_outage_drill(messages.where("msg_offset = 0"), *drill_args)
    assert consumer.metrics.final_statistics()["retries"] == 2
    assert len(get_sink_writes("observations-validees", saved)) == 1
    assert rows_of(recover(folder / "sinks").validated.read(), "msg_offset") == [(0,)]


def test_consumer_compresses_routed_batch_and_archive(messages, saved, folder):
    sinks = ConsumerSinks.under(folder / "sinks")
    Consumer(sinks, folder / "progress").write_batch(messages, 0)
    [(_, written_df)] = get_sink_writes("observations-validees", saved)
    assert get_compression_codecs(
        Path(written_df.inputFiles()[0].removeprefix("file://")).parent
    ) == {"ZSTD"}
    [file] = Path(sinks.archive.location.path).rglob("part-*")
    line = gzip.decompress(file.read_bytes())
    assert list(json.loads(line)) == [*schemas.LIGHT_RECORD, *schemas.ORIGIN]
    file.with_name("part-plain.json").write_bytes(line)
    assert rows_of(sinks.archive.read(), "id") == [("a",), ("a",)]


def test_replay_compresses_staged_table(messages, folder):
    replay.Replay(messages, folder)
    assert get_compression_codecs(folder.path) == {"ZSTD"}


def test_lead_time_shuffle_partitions_scale_with_row_count(
    spark, data_dir, row_count, capsys
):
    lead_times_df = PLANS["alert_lead_time"](spark, data_dir)
    lead_times_df.explain()
    shuffles = re.findall(
        r"(slice|bucket)#\d+L, (\d+)\), REPARTITION", capsys.readouterr().out
    )
    assert set(shuffles) == {
        (key, str(row_count // ROWS_PER_TASK)) for key in ("slice", "bucket")
    }
    expected = [(2, 2, 2.0)] * (row_count // 4)
    assert (
        rows_of(lead_times_df, "readings_before", "warnings", "lead_seconds")
        == expected
    )
