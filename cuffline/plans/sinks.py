"""Write the stored raw topic to one of the consumer's sinks and read the result back."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from cuffline import schemas
from cuffline.concurrency import run_concurrently
from cuffline.operators import routing
from cuffline.operators.sequences import arrival_bucket
from cuffline.operators.trend import with_trend
from cuffline.reports import deliveries
from cuffline.schemas import ORIGIN
from cuffline.sinks.layout import ConsumerSinks, open_archive
from cuffline.sources import tables
from cuffline.sources.replay import delivery_count
from cuffline.storage import new_workspace, pin, spooled


def enrich_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid message to the validated topic as a flattened, classified record."""
    topic = _create_sinks(spark).validated
    topic.write(routing.validated_messages(_load_routed_messages(spark, data_dir)))
    published = topic.read_payloads(schemas.RECORD)
    return published.selectExpr(*ORIGIN, "msg_key AS routing_key", *schemas.RECORD)


def publish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an alert for each observation with a medium, high or critical alert level."""
    topic = _create_sinks(spark).alerts
    topic.write(
        routing.alert_messages(
            _load_routed_messages(spark, data_dir, routing.ALERT_COLUMNS)
        )
    )
    published = topic.read_payloads(schemas.ALERT)
    return published.selectExpr(*ORIGIN, "msg_key AS alert_key", *schemas.ALERT)


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages to the dead-letter topic with reason, origin and raw payload."""
    topic = _create_sinks(spark).dead_letters
    checked_messages = routing.judge(tables.observation_messages(spark, data_dir))
    topic.write(routing.dead_letter_messages(checked_messages))
    published = topic.read_payloads(schemas.DEAD_LETTER)
    return published.drop("day", "load", "msg_key", "partition", "offset")


def archive_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the normal observations as daily JSON lines, without their raw documents."""
    archive = open_archive(new_workspace(spark, "archive"), with_origin=False)
    archive.write(
        routing.archive_lines(
            _load_routed_messages(spark, data_dir, ["day", *schemas.LIGHT_RECORD])
        )
    )
    return archive.read().select("day", *schemas.LIGHT_RECORD)


def index_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast abnormal records to the index schema and write failures to the rejects sink."""
    sinks = _create_sinks(spark)
    sinks.index.declare()
    checked_messages = routing.judge(tables.observation_messages(spark, data_dir))
    rejected_payload = when(isnotnull("failed_field"), col("observation_complete"))
    records = with_trend(
        checked_messages.withColumn("observation_complete", rejected_payload)
    )
    abnormal_records = pin(records.where("reason IS NULL AND anomalie_detectee"))
    sinks.index_rejects.write(routing.index_rejects(abnormal_records))
    return abnormal_records.selectExpr(
        *ORIGIN,
        "id",
        "effective_at",
        "issued_at",
        "try_cast(age_patient AS int) AS age_patient",
        "try_cast(niveau_stress AS int) AS niveau_stress",
        "failed_field",
    )


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert abnormal records into the daily index in batches, keeping the latest version."""
    index = _create_sinks(spark).index
    index.declare()
    messages = tables.observation_messages(spark, data_dir)
    num_batches = delivery_count(messages)
    batch_col = arrival_bucket(messages, num_batches)
    with spooled(routing.route(messages).where(routing.ROUTES["index"])) as accepted:
        for batch_id in range(num_batches):
            index.write(
                routing.index_documents(accepted.where(batch_col == batch_id)), batch_id
            )
    return index.read().select(
        routing.index_name(col("day")).alias("index_name"),
        "id",
        *ORIGIN,
        "horodatageIngestion",
        "effective_at",
        "statut",
        "id_patient",
        "lecture_pa",
        "categorie_pression_arterielle",
        "niveau_alerte",
        "score_risque",
        "indicateur_tendance",
    )


def index_bulk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successes, failures and the first failed documents for each bulk index request."""
    return deliveries.bulk_report(
        routing.judge(tables.observation_messages(spark, data_dir))
    )


def reunite_archive_and_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive and index into one history, keeping each observation's latest version."""
    sinks = _create_sinks(spark)
    sinks.index.declare()
    with spooled(_load_routed_messages(spark, data_dir)) as routed:
        run_concurrently(
            spark,
            [
                lambda: sinks.archive.write(routing.archive_lines(routed)),
                lambda: sinks.index.write(routing.index_documents(routed)),
            ],
        )
    return deliveries.reunite(sinks.archive.read(), sinks.index.read())


def _create_sinks(spark: SparkSession) -> ConsumerSinks:
    return ConsumerSinks.under(new_workspace(spark, "sinks"))


def _load_routed_messages(
    spark: SparkSession, data_dir: str, keep: Iterable[str] | None = None
) -> DataFrame:
    return routing.route(tables.observation_messages(spark, data_dir), keep=keep)
