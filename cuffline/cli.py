"""Run the monitoring jobs from the command line."""

import argparse
import datetime as dt
import inspect
import json
import logging
import signal
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cuffline import plans, schemas
from cuffline.backfill import backfill
from cuffline.ml import features, training
from cuffline.recovery import recover
from cuffline.reports import dashboard, live
from cuffline.session import build_session
from cuffline.sinks.bulk import Endpoint
from cuffline.sinks.elasticsearch import ElasticsearchIndex
from cuffline.sinks.layout import ConsumerSinks, TopicFactory, PublisherSinks
from cuffline.sinks.topics import KafkaTopic
from cuffline.sources import streams, tables
from cuffline.storage import Location, releasing_pins, write_table
from cuffline.streaming import monitors, windows
from cuffline.streaming.consumer import Consumer, ResumingConsumer
from cuffline.streaming.delivery import DeliveryPolicy
from cuffline.streaming.directory import DirectoryUpsertJob
from cuffline.streaming.job import StreamJob
from cuffline.streaming.metrics import DEFAULT_GROUP
from cuffline.streaming.publisher import Publisher, PublisherContext
from cuffline.streaming.scoring import load_annotator

KAFKA_SCHEME = "kafka://"

# Job class and input schema for streams that need only a source and output and progress paths.
MONITORS = {
    "critical-alerts": (monitors.CriticalAlertJob, schemas.MESSAGE),
    "resends": (monitors.DeduplicationJob, schemas.MESSAGE),
    "directory": (DirectoryUpsertJob, schemas.MESSAGE),
    "crises": (monitors.CrisisEventJob, schemas.READING),
    "statuses": (monitors.PatientStatusJob, schemas.READING),
    "windows": (windows.PressureWindowJob, schemas.READING),
    "sessions": (windows.SessionizationJob, schemas.READING),
}

FILTER_OPTIONS = ("category", "levels", "patient", "practitioner")

TRAINERS = {
    "anomaly": training.train_anomaly_model,
    "category": training.train_category_model,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cuffline").setLevel(logging.INFO)
    with releasing_pins():
        options.command(spark or build_session(options.master), options)


def consume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate, enrich and route a stream of raw observations."""
    progress = Location(spark, options.progress)
    index = options.elasticsearch and ElasticsearchIndex(
        Endpoint(options.elasticsearch)
    )
    sinks = ConsumerSinks.under(
        Location(spark, options.output), _get_topic_factory(options), index
    )
    consumer_kwargs = {
        "policy": DeliveryPolicy(keep_running=options.keep_running),
        "group": options.group,
        "annotate": options.model
        and load_annotator(Location(spark, options.model), progress),
    }
    if options.commits:
        commits_df = tables.read_parquet(spark, options.commits, schemas.COMMIT)
        consumer = ResumingConsumer(sinks, progress, commits_df, **consumer_kwargs)
    else:
        consumer = Consumer(sinks, progress, **consumer_kwargs)
    _run_stream(consumer, schemas.MESSAGE, options)
    print(json.dumps(consumer.metrics.final_statistics()))


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a stream of monitor readings as Observation messages."""
    context = PublisherContext.load(spark, options.data, options.now)
    sinks = PublisherSinks.under(
        Location(spark, options.output), _get_topic_factory(options)
    )
    state_dir = options.states and Location(spark, options.states)
    publisher = Publisher(context, sinks, Location(spark, options.progress), state_dir)
    _run_stream(publisher, schemas.READING, options)
    print(json.dumps(publisher.metrics.final_statistics()))


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the streaming monitor jobs."""
    job_class, schema = MONITORS[options.what]
    locations = Location(spark, options.output), Location(spark, options.progress)
    _run_stream(job_class(*locations), schema, options)


def reprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the sinks from a stored raw topic, overwriting entire daily partitions."""
    messages_df = tables.read_parquet(spark, options.source, schemas.MESSAGE)
    backfill(
        messages_df,
        Location(spark, options.output),
        options.first_day,
        options.last_day,
    )


def repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Index a stopped consumer's pending records and replay failed sink deliveries."""
    recover(Location(spark, options.sinks))


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact completed daily partitions of the file-based index, dropping superseded versions."""
    index = ConsumerSinks.under(Location(spark, options.sinks)).index
    index.compact(
        [d for d in index.versions.days() if options.first_day <= d <= options.last_day]
    )


def serve_panels(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the latest alerts and hourly metrics from a consumer's index and archive."""
    filters = {name: getattr(options, name) for name in FILTER_OPTIONS}
    _write_or_show(
        live.build_panels(Location(spark, options.sinks), **filters), options
    )


def search(spark: SparkSession, options: argparse.Namespace) -> None:
    """Search a consumer's index for patients whose name contains the given word."""
    index = ConsumerSinks.under(Location(spark, options.sinks)).index
    _write_or_show(dashboard.search_by_name(index.read(), options.word), options)


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a model on stored readings and save it with its features in a new directory."""
    model_dir = Location(spark, options.model)
    readings_df = tables.read_parquet(spark, options.source, schemas.READING)
    features_df = write_table(
        features.risk_features(readings_df), model_dir / "features"
    )
    TRAINERS[options.target](features_df, model_dir)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query plan against a directory of tables."""
    _write_or_show(plans.get_plans()[options.name](spark, options.data), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _get_topic_factory(options: argparse.Namespace) -> TopicFactory | None:
    return options.kafka and partial(KafkaTopic, options.kafka)


def _read_source_stream(
    spark: SparkSession, schema: schemas.Fields, options: argparse.Namespace
) -> DataFrame:
    reader_options = dict(option.split("=", 1) for option in options.source_option)
    if not options.source.startswith(KAFKA_SCHEME):
        return streams.read_folder_stream(
            spark, options.source, schema, **reader_options
        )
    if schema is not schemas.MESSAGE:
        raise SystemExit("readings are read from a folder, not from Kafka")
    servers, _, topic = options.source.removeprefix(KAFKA_SCHEME).partition("/")
    return streams.read_kafka_stream(spark, servers, topic, **reader_options)


def _run_stream(
    job: StreamJob, schema: schemas.Fields, options: argparse.Namespace
) -> None:
    """Run a streaming job, shutting down gracefully on SIGINT or SIGTERM."""
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: job.stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        job.run(_read_source_stream(job.spark, schema, options), options.every)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _parse_timestamp(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _build_stream_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--source", required=True, help="folder, or kafka://SERVERS/TOPIC"
    )
    parser.add_argument(
        "--source-option", action="append", default=[], metavar="NAME=VALUE"
    )
    parser.add_argument("--output", required=True, help="folder for the sinks")
    parser.add_argument(
        "--progress", required=True, help="folder for checkpoints and state"
    )
    parser.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running at this pace"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("cuffline", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable, **kwargs) -> argparse.ArgumentParser:
        summary = _get_doc_summary(command)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.set_defaults(command=command)
        return subparser

    stream_parser = _build_stream_parser()
    sub = add_command("consume", consume, parents=[stream_parser])
    sub.add_argument("--kafka", metavar="SERVERS", help="publish the topics to Kafka")
    sub.add_argument(
        "--elasticsearch", metavar="URL", help="keep the index in Elasticsearch"
    )
    sub.add_argument("--group", default=DEFAULT_GROUP)
    sub.add_argument("--commits", help="table of committed offsets to take over from")
    sub.add_argument(
        "--model", help="folder of a saved anomaly model to annotate records with"
    )
    sub.add_argument(
        "--keep-running", action="store_true", help="outlive a sink that stays down"
    )

    sub = add_command("publish", publish, parents=[stream_parser])
    sub.add_argument("--kafka", metavar="SERVERS", help="publish the topics to Kafka")
    sub.add_argument(
        "--data", required=True, help="folder with the register, staff and states"
    )
    sub.add_argument(
        "--states", help="folder to save crisis states in, if not with the progress"
    )
    sub.add_argument(
        "--now",
        type=_parse_timestamp,
        default=dt.datetime.now(dt.UTC),
        help="start-up time",
    )

    add_command("watch", watch, parents=[stream_parser]).add_argument(
        "what", choices=MONITORS
    )

    sub = add_command("backfill", reprocess)
    sub.add_argument("--source", required=True, help="stored raw topic")
    sub.add_argument("--output", required=True, help="folder for the sinks")
    sub.add_argument("--first-day", type=dt.date.fromisoformat, default=dt.date.min)
    sub.add_argument("--last-day", type=dt.date.fromisoformat, default=dt.date.max)

    sinks_parser = argparse.ArgumentParser(add_help=False)
    sinks_parser.add_argument(
        "--sinks", required=True, help="output folder of a consumer"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="new folder for the result; else show the first rows"
    )

    add_command("recover", repair, parents=[sinks_parser])

    sub = add_command("compact", compact, parents=[sinks_parser])
    sub.add_argument("--first-day", type=dt.date.fromisoformat, required=True)
    sub.add_argument("--last-day", type=dt.date.fromisoformat, required=True)

    sub = add_command("dashboard", serve_panels, parents=[sinks_parser, output_parser])
    for name in FILTER_OPTIONS:
        sub.add_argument(f"--{name}", nargs="+" if name == "levels" else None)

    add_command("search", search, parents=[sinks_parser, output_parser]).add_argument(
        "word"
    )

    sub = add_command("train", train)
    sub.add_argument("target", choices=TRAINERS)
    sub.add_argument("--source", required=True, help="stored readings")
    sub.add_argument("--model", required=True, help="new folder for the model")

    registry = plans.get_plans()
    plan_help = "\n".join(
        f"  {name}\n      {_get_doc_summary(plan)}" for name, plan in registry.items()
    )
    help_kwargs = {
        "epilog": f"plans:\n{plan_help}",
        "formatter_class": argparse.RawTextHelpFormatter,
    }
    sub = add_command("query", query, parents=[output_parser], **help_kwargs)
    sub.add_argument("name", choices=registry, metavar="PLAN")
    sub.add_argument("--data", required=True, help="folder with the tables")
    return parser
