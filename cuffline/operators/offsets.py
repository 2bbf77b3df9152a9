"""Track the committed offsets of consumer groups on a topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cuffline.operators.columns import union_by_name
from cuffline.operators.sequences import last_per_key
from cuffline.schemas import COMMIT, ORIGIN


def positions(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition.

    After a rewind, the latest commit is not the one with the highest offset.
    """
    return last_per_key(
        commits, ["group_id", "msg_partition"], ["committed_at", "msg_offset"]
    )


def filter_unprocessed_messages(
    messages: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Return the messages after one consumer group's committed offsets.

    Partitions without a committed offset are returned in full.
    """
    partition_offsets = committed_offsets.selectExpr(
        "msg_partition", "msg_offset AS _position"
    )
    return (
        messages.join(partition_offsets, "msg_partition", "left")
        .where("_position IS NULL OR msg_offset > _position")
        .drop("_position")
    )


def build_offset_commits(processed_messages: DataFrame, group_id: str) -> DataFrame:
    """Build a commit for each partition's last message, timestamped with its arrival time.

    This keeps the latest commit on the latest message, even after a replay or out-of-order batch.
    """
    committed_at = col("received_at").alias("committed_at")
    return positions(
        processed_messages.select(
            lit(group_id).alias("group_id"), *ORIGIN, committed_at
        )
    )


def advance_offsets(
    committed_offsets: DataFrame, processed_messages: DataFrame, group_id: str
) -> DataFrame:
    """Advance one consumer group's offsets to include the processed messages.

    New commits are timestamped after the previous ones, even if the local clock is behind.
    """
    return (
        union_by_name([committed_offsets, processed_messages.select(*ORIGIN)])
        .groupBy("msg_partition")
        .agg(
            lit(group_id).alias("group_id"),
            F.max("msg_offset").alias("msg_offset"),
            expr(
                "greatest(now(), max(committed_at) + INTERVAL 1 MILLISECOND) AS committed_at"
            ),
        )
        .select(*COMMIT)
    )
