"""Tests for file sinks and state tables under repeated, partial and out-of-order writes."""

import datetime as dt
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from cuffline import schemas, storage
from cuffline.concurrency import run_concurrently
from cuffline.operators import routing
from cuffline.operators.sequences import last_per_key
from cuffline.sinks.changes import ChangeLog
from cuffline.sinks.daily import DailyPartitionedTable
from cuffline.sinks.index import DailyIndex
from cuffline.sinks.layout import open_archive
from tests.builders import (
    DAY_SECONDS,
    make_extension,
    make_dataframe,
    make_message,
    make_observation,
    rows_of,
)

FIRST, SECOND, THIRD = (dt.date(2026, 2, day) for day in (23, 24, 25))
NUMBER_FIELDS = {"n": "int"}


def make_numbers_df(spark, *day_value_pairs):
    return make_dataframe(
        spark,
        [{"day": day, "n": n} for day, n in day_value_pairs],
        NUMBER_FIELDS | {"day": "date"},
    )


def get_part_file_mtimes(location) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in Path(location.path).rglob("part-*")
    }


@pytest.fixture(scope="module")
def routed(spark):
    name_extensions = [make_extension("patient-nom", valueString=' Zoé\n"ゼ" ')]
    messages = [
        make_message(0, make_observation((150, 95), id="a")),
        make_message(1, make_observation((151, 95), id="A")),
        make_message(2, make_observation((152, 95), id="a")),
        make_message(3, make_observation((153, 95), id="a"), DAY_SECONDS),
        make_message(
            4,
            make_observation(
                (100, 65), status=None, issued="", extension=name_extensions
            ),
            DAY_SECONDS + 0.000001,
        ),
    ]
    return storage.pin(routing.route(make_dataframe(spark, messages, schemas.MESSAGE)))


def make_index_documents(routed, *offsets):
    return routing.index_documents(routed.where(routed.msg_offset.isin(*offsets)))


def test_rewriting_same_load_is_idempotent(spark, folder):
    sink = DailyPartitionedTable(folder / "sink", NUMBER_FIELDS)
    assert rows_of(sink.read()) == []
    for load_id, n in ((0, 1), (1, 2), (1, 2)):
        sink.write(make_numbers_df(spark, (FIRST, n)), load_id)
    assert rows_of(sink.read()) == [(1, FIRST), (2, FIRST)]


def test_replace_days_overwrites_only_specified_partitions(spark, folder):
    sink = DailyPartitionedTable(folder / "sink", NUMBER_FIELDS)
    sink.write(make_numbers_df(spark, (FIRST, 1), (SECOND, 2), (THIRD, 3)), load=0)
    mtimes_before = get_part_file_mtimes(sink.location / f"day={FIRST}")
    sink.replace_days(make_numbers_df(spark, (FIRST, 8), (SECOND, 9)), [SECOND, THIRD])
    assert rows_of(sink.read()) == [(1, FIRST), (9, SECOND)]
    assert get_part_file_mtimes(sink.location / f"day={FIRST}") == mtimes_before


def test_archive_round_trip_preserves_records(routed, folder):
    archive = open_archive(folder / "archive", with_origin=False)
    lines_df = routing.archive_lines(routed)
    archive.write(lines_df)
    archive.write(lines_df)
    [part_file] = get_part_file_mtimes(archive.location / f"day={SECOND}")
    assert list(json.loads(part_file.read_text(encoding="utf-8"))) == list(
        schemas.LIGHT_RECORD
    )
    assert rows_of(archive.read(), *schemas.LIGHT_RECORD) == rows_of(
        lines_df, *schemas.LIGHT_RECORD
    )


def test_index_returns_latest_documents_regardless_of_load_order(routed, folder):
    index = DailyIndex(folder / "index")
    index.declare()
    index.write(make_index_documents(routed, 0, 3), 0)
    mtimes_before = get_part_file_mtimes(index.location / f"day={SECOND}")
    index.write(make_index_documents(routed, 2), 1)
    index.write(make_index_documents(routed, 0, 1), 2)
    assert rows_of(index.read(), "day", "id", "msg_offset") == [
        (FIRST, "A", 1),
        (FIRST, "a", 2),
        (SECOND, "a", 3),
    ]
    assert get_part_file_mtimes(index.location / f"day={SECOND}") == mtimes_before


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_crash_during_swap_leaves_complete_partition_readable(
    spark, folder, monkeypatch, renames
):
    original_move_to = storage.Location.move_to
    completed_moves = []

    def move_or_fail(source, target):
        if len(completed_moves) == renames:
            raise OSError("crash")
        completed_moves.append(original_move_to(source, target))

    sink = DailyPartitionedTable(folder / "sink", NUMBER_FIELDS)
    sink.write(make_numbers_df(spark, (FIRST, 1), (SECOND, 2)), load=0)
    monkeypatch.setattr(storage.Location, "move_to", move_or_fail)
    with pytest.raises(OSError, match="crash"):
        sink.replace_days(make_numbers_df(spark, (FIRST, 0)), [FIRST])
    monkeypatch.undo()
    expected = [(0 if renames == 2 else 1, FIRST), (2, SECOND)]
    assert rows_of(sink.read()) == expected
    sink.write(make_numbers_df(spark, (FIRST, 3)), load=1)
    assert rows_of(sink.read()) == [*expected, (3, FIRST)]


def test_index_rejects_schema_mismatch(folder):
    (folder / "_schema.json").write_text('{"id": "int"}')
    with pytest.raises(ValueError, match="another schema"):
        DailyIndex(folder).declare()


def test_index_compaction_preserves_read_results(routed, folder):
    index = DailyIndex(folder / "index")
    for offset in range(4):
        index.write(make_index_documents(routed, offset), offset)
    rows_before = rows_of(index.read())
    index.compact([FIRST])
    assert rows_of(index.read()) == rows_of(index.versions.read()) == rows_before


def test_search_pushes_down_predicate_and_excludes_stale_versions(
    routed, folder, capsys
):
    index = DailyIndex(folder / "index")
    index.write(make_index_documents(routed, 0, 1, 2))
    result_df = index.search(col("pression_systolique") < 152)
    assert rows_of(result_df, "msg_offset") == [(1,)]
    result_df.explain("formatted")
    assert "LessThan(pression_systolique,152)" in capsys.readouterr().out


def make_daily_change_log(folder, **options) -> ChangeLog:
    fields = NUMBER_FIELDS | {"day": "date"}
    return ChangeLog(
        folder, fields, lambda df: last_per_key(df, ["day"], ["version"]), **options
    )


def test_batch_replay_is_idempotent_across_compactions(spark, folder):
    change_log = make_daily_change_log(folder, compact_every=2)
    change_log.append(make_numbers_df(spark, (FIRST, 0), (SECOND, 50)))
    for batch_id in (0, 1, 1, 1, 2, 3, 3, 4, 5):
        counter_df = change_log.read(before=batch_id).where(col("day") == FIRST)
        change_log.append(counter_df.withColumn("n", col("n") + 1), batch_id)
    change_log.append(make_numbers_df(spark, (SECOND, 60)))
    assert rows_of(change_log.read(), "n") == [(6,), (60,)]
    assert rows_of(change_log.read(before=5), "n") == [(5,), (50,)]
    assert "1" not in folder.names("version=")
    with pytest.raises(ValueError, match="ahead"):
        change_log.read(before=0)


def test_failed_write_leaves_state_unchanged(spark, folder):
    change_log = make_daily_change_log(folder)
    change_log.append(make_numbers_df(spark, (FIRST, 1)), 0)
    with pytest.raises(Exception, match="lost"):
        change_log.append(
            change_log.read().selectExpr("int(raise_error('lost')) AS n", "day"), 1
        )
    assert rows_of(change_log.read(), "n") == [(1,)]


def test_files_pinned_in_other_threads_are_deleted_on_scope_exit(spark):
    with storage.releasing_pins():
        [pinned_df] = run_concurrently(spark, [lambda: storage.pin(spark.range(3))])
        files = [Path(uri.removeprefix("file://")) for uri in pinned_df.inputFiles()]
    assert files and not any(file.exists() for file in files)


def test_spooled_files_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with storage.spooled(spark.range(3)) as spooled_df:
        files = [Path(uri.removeprefix("file://")) for uri in spooled_df.inputFiles()]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert files and not any(file.exists() for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
