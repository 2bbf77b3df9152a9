"""End-to-end tests of the CLI commands, chained as an operator would run them."""

import json
import shutil

from cuffline import cli, schemas
from cuffline.sinks import topics
from cuffline.sinks.layout import ConsumerSinks
from cuffline.streaming.monitors import PatientStatusJob
from tests.builders import make_dataframe, make_reading, rows_of


def test_train_publish_and_consume(spark, data_root, folder, tmp_path, capsys):
    data_dir = data_root / "sf0.001"
    (tmp_path / "inbox").mkdir()
    shutil.copy(data_dir / "bp_readings.parquet", tmp_path / "inbox")

    def run_cli(command: str, *args, **dirs) -> str:
        path_args = [f"--{name}={tmp_path / path}" for name, path in dirs.items()]
        cli.main([command, *args, *path_args], spark)
        return capsys.readouterr().out

    run_cli("train", "anomaly", source="inbox", model="model")
    publish_output = run_cli(
        "publish",
        f"--data={data_dir}",
        "--now=2026-02-23",
        source="inbox",
        output="topics",
        progress="p",
    )
    consume_output = run_cli(
        "consume",
        source=f"topics/{topics.RAW}",
        output="sinks",
        progress="c",
        model="model",
    )

    published_count = json.loads(publish_output)["observations_envoyees"]
    assert (
        json.loads(consume_output)["valides"]
        == json.loads(consume_output)["consommes"]
        == published_count
        > 0
    )
    validated_df = ConsumerSinks.under(folder / "sinks").validated.read_payloads(
        schemas.ANNOTATION
    )
    assert rows_of(validated_df, "count(ml_proba)") == [(published_count,)]


def test_query_writes_to_output_path(spark, data_root, tmp_path):
    output = str(tmp_path / "report")
    cli.main(
        [
            "query",
            "profile_quality",
            f"--data={data_root / 'sf0.001'}",
            "--output",
            output,
        ],
        spark,
    )
    assert spark.read.parquet(output).count() == 8


def test_backfill_respects_date_range(spark, data_root, folder):
    source = data_root / "sf0.001" / "observation_messages.parquet"
    date_args = ["--first-day=2026-03-07", "--last-day=2026-03-07"]
    cli.main(
        ["backfill", f"--source={source}", f"--output={folder}", *date_args], spark
    )
    validated_df = ConsumerSinks.under(folder).validated.read()
    assert set(rows_of(validated_df, "string(day)")) == {("2026-03-07",)}


def test_watch_streams_from_source_directory(spark, folder):
    make_dataframe(spark, [make_reading(1, 0)], schemas.READING).write.parquet(
        (folder / "source").path
    )
    path_args = [
        f"--{name}={folder / name}" for name in ("source", "output", "progress")
    ]
    cli.main(
        ["watch", "statuses", *path_args, "--source-option=maxFilesPerTrigger=10"],
        spark,
    )
    job = PatientStatusJob(folder / "output", folder / "progress")
    assert rows_of(job.statuses.read(), "id_patient", "categorie") == [
        ("p1", "NORMALE")
    ]
