"""Tests for the live dashboard built from the consumer's sinks. All messages are synthetic."""

import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from cuffline import schemas
from cuffline.operators.columns import union_by_name
from cuffline.plans import consumer
from cuffline.reports import live
from cuffline.sinks.index import DailyIndex
from cuffline.storage import empty_dataframe
from tests.builders import (
    ABSENT,
    timestamp_at,
    make_dataframe,
    make_message,
    make_observation,
    rows_of,
    make_arrow_table,
)


def test_dashboard_filters_share_file_scans(spark, tmp_path, monkeypatch, capsys):
    values = [
        make_observation((110, 70), "patient-1820d501", id="a"),
        make_observation((190, 100), id="b"),
        make_observation((85, 55), "patient-1820d501", id="b"),
        make_observation((195, 100), id="c", subject=ABSENT),
        None,
    ]
    messages = make_arrow_table(
        (make_message(n, value) for n, value in enumerate(values)), schemas.MESSAGE
    )
    pq.write_table(messages, tmp_path / "observation_messages.parquet")
    monkeypatch.setattr(consumer, "write_table", lambda df, location: df)
    dashboard_df = consumer.live_dashboard_stream(spark, str(tmp_path), cuts=[])
    dashboard_df.explain()
    scans = re.findall(r"FileScan (\w+)", capsys.readouterr().out)
    assert rows_of(
        dashboard_df, "filter_name", "position", "id", "systolic", "normal", "abnormal"
    ) == [
        ("category", 1, None, 85.0, 0, 1),
        ("category", 1, "b", 85.0, None, None),
        ("level", 1, None, 195.0, 0, 1),
        ("level", 1, "c", 195.0, None, None),
        ("none", 1, None, 130.0, 1, 2),
        ("none", 1, "c", 195.0, None, None),
        ("none", 2, "b", 85.0, None, None),
        ("patient", 1, None, 97.5, 1, 1),
        ("patient", 1, "b", 85.0, None, None),
    ]
    assert sorted(scans) == ["json", "parquet", "parquet"]


def test_unfiltered_search_matches_always_true_filter(spark, folder):
    fields = {"id": "string", "day": "date", **schemas.ORIGIN}
    day = timestamp_at(0).date()
    keys = [("a", day, 0, 1), ("a", day, 0, 2), ("a", day, 0, 2), ("b", day, 0, None)]
    keys += [(None, day, 0, 3), ("c", None, 0, 4)]
    versions_df = make_dataframe(
        spark, [dict(zip(fields, key)) for key in keys], fields
    )
    index = DailyIndex(folder)
    index.write(
        union_by_name([versions_df, empty_dataframe(spark, schemas.INDEX_DOCUMENT)]), 0
    )
    for condition in (lit(True), None):
        assert rows_of(index.search(condition), "id", "msg_offset") == [("a", 2)]


def test_empty_sinks_produce_empty_panels(folder):
    panels_df = live.build_panels(folder, patient="p1")
    assert (panels_df.columns[:3], panels_df.count()) == (
        ["panel", "position", "ts"],
        0,
    )
