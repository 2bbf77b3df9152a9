"""Raw topic health reports: rejects, duplicates, ingestion delay, schema drift and consumer lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    sha2,
    size,
    struct,
    when,
)

from cuffline.functions import json_values
from cuffline.functions.clinical import NORMAL
from cuffline.functions.text import null_if_empty
from cuffline.functions.times import DAY, HOUR, parse_iso, seconds_between, utc_day
from cuffline.operators import offsets
from cuffline.operators.sequences import time_slice, with_next_known
from cuffline.schemas import MESSAGE_ARRIVAL_ORDER, ORIGIN, RECORD_ARRIVAL_ORDER
from cuffline.storage import pin

# Rejection reasons that leave the observation id usable, so a resent message can be matched.
RECOVERABLE_REASONS = ("type", "comp", "range", "gap", "enrich")

# Exclusive upper bound of each delay band, in seconds.
DELAY_BANDS = {
    "future": 0,
    "live": 5,
    "minutes": HOUR,
    "hours": DAY,
    "days": float("inf"),
}


def reject_rates(inspected_messages: DataFrame) -> DataFrame:
    """Count rejects by day and reason, with their share of daily messages and the top sender."""
    sender = when(isnotnull("reason"), col("msg_key")).alias("sender")
    sender_sort_key = when(isnotnull("sender"), struct(-col("count"), "sender"))
    share = col("rejected") / F.sum("rejected").over(Window.partitionBy("day"))
    return (
        inspected_messages.groupBy(
            utc_day("received_at").alias("day"), "reason", sender
        )
        .count()
        .groupBy("day", "reason")
        .agg(
            F.sum("count").alias("rejected"),
            count("sender").alias("senders"),
            min_by("sender", sender_sort_key).alias("top_sender"),
        )
        .select(
            "day", "reason", "rejected", share.alias("share"), "senders", "top_sender"
        )
        .where("reason IS NOT NULL")
    )


def dead_letter_recovery(inspected_messages: DataFrame) -> DataFrame:
    """Match each recoverable reject to the next valid message with the same id, if any."""
    is_valid = isnull("reason")
    messages = pin(
        inspected_messages.where(
            (is_valid | col("reason").isin(*RECOVERABLE_REASONS)) & (col("id") != "")
        ).select("id", "reason", *MESSAGE_ARRIVAL_ORDER)
    )
    rejected_ids = pin(messages.where(~is_valid).select("id").distinct())
    affected_messages = messages.join(rejected_ids, "id", "left_semi")
    replacement = {"next": when(is_valid, struct(*MESSAGE_ARRIVAL_ORDER))}
    return (
        with_next_known(
            affected_messages,
            ["id"],
            MESSAGE_ARRIVAL_ORDER,
            time_slice("received_at"),
            replacement,
        )
        .where(~is_valid)
        .select(
            *ORIGIN,
            "id",
            "reason",
            isnotnull("next").alias("recovered"),
            col("next.msg_partition").alias("replacement_partition"),
            col("next.msg_offset").alias("replacement_offset"),
            seconds_between("received_at", "next.received_at").alias("wait_seconds"),
        )
    )


def repeated_observations(records: DataFrame) -> DataFrame:
    """Report duplicate observation ids. Payloads are compared by SHA-256 to avoid shuffling them."""
    version = struct(
        *RECORD_ARRIVAL_ORDER, col("categorie_pression_arterielle").alias("categorie")
    )
    first_category = col("first.categorie")
    last_category = col("last.categorie")
    return (
        records.select(
            "id",
            "day",
            version.alias("version"),
            sha2("observation_complete", 256).alias("digest"),
        )
        .groupBy("id")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("digest").alias("payloads"),
            size(collect_set("day")).cast("bigint").alias("days"),
            F.min("version").alias("first"),
            F.max("version").alias("last"),
        )
        .where("deliveries > 1")
        .select(
            "id",
            "deliveries",
            "payloads",
            "days",
            col("first.horodatageIngestion").alias("first_at"),
            col("last.horodatageIngestion").alias("last_at"),
            first_category.alias("first_categorie"),
            last_category.alias("last_categorie"),
            ((first_category == NORMAL) != (last_category == NORMAL)).alias(
                "changed_store"
            ),
        )
    )


def ingestion_delay(records: DataFrame) -> DataFrame:
    """Aggregate the delay from effective time to ingestion by day and delay band."""
    delay = seconds_between(parse_iso(col("dateTimeEffective")), "horodatageIngestion")
    bands = (
        when(col("delay") < upper_bound, band)
        for band, upper_bound in DELAY_BANDS.items()
    )
    return (
        records.select("day", delay.alias("delay"))
        .groupBy("day", coalesce(*bands, lit("unknown")).alias("band"))
        .agg(
            count("*").alias("observations"),
            avg("delay").alias("mean_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )


def message_shapes(inspected_messages: DataFrame) -> DataFrame:
    """Profile top-level JSON fields by name and type, with counts and first and last seen times."""
    json_fields = json_values.unwrap_envelope(col("envelope"), "map<string,variant>")
    return (
        inspected_messages.select(
            "received_at", "reason", explode(json_fields).alias("member", "value")
        )
        .groupBy("member", json_values.json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("messages"),
            count("reason").alias("rejected"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )


def crisis_mark_audit(records: DataFrame) -> DataFrame:
    """Count the records in each category that the sender marked as a crisis."""
    marked_patient_id = when(col("crisis_marked"), null_if_empty("id_patient"))
    return (
        records.groupBy(col("categorie_pression_arterielle").alias("categorie"))
        .agg(
            count("*").alias("observations"),
            count_if("crisis_marked").alias("marked"),
            count_distinct(marked_patient_id).alias("marked_patients"),
        )
        .withColumn("marked_share", expr("marked / observations"))
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the lag of each consumer group on each partition.

    The groups' committed offsets split a partition into a few segments. Messages are counted once
    per segment, and a group's lag is the total size of the segments after its committed offset.
    """
    committed_offsets = offsets.positions(commits).selectExpr(
        "group_id", "msg_partition", "msg_offset AS committed_offset"
    )
    boundaries = committed_offsets.groupBy("msg_partition").agg(
        collect_set("committed_offset").alias("cuts")
    )
    group_ids = committed_offsets.agg(collect_set("group_id")).scalar()
    segments = (
        messages.join(pin(boundaries), "msg_partition", "left")
        .groupBy(
            "msg_partition",
            expr("array_max(filter(cuts, cut -> cut < msg_offset)) AS after"),
        )
        .agg(
            count("*").alias("size"),
            F.min("received_at").alias("oldest"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    is_pending = expr("committed_offset IS NULL OR after >= committed_offset")
    return (
        segments.withColumn("groups", group_ids)
        .withColumn("group_id", explode("groups"))
        .join(committed_offsets, ["group_id", "msg_partition"], "left")
        .groupBy("group_id", "msg_partition", "committed_offset")
        .agg(
            F.max("last_offset").alias("end_offset"),
            F.sum(when(is_pending, col("size")).otherwise(0)).alias("pending"),
            F.min(when(is_pending, col("oldest"))).alias("oldest_pending_at"),
        )
    )
