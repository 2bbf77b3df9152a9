"""Split candidate buckets into bounded-size tiles that cover every candidate pair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cuffline.storage import pin

TILE_KEYS = ("bucket", "low", "high")


def replicate_to_tiles(candidates: DataFrame, shard_size: int) -> DataFrame:
    """Shard each `bucket` by hash of `node` and replicate each shard to pair it with every other.

    Adds the row's `shard` and its tile, identified by the shard pair `low` and `high`. Any two rows
    in a bucket are compared in exactly one tile, provided two-shard tiles only compare across
    shards. Nearly all buckets fit within `shard_size`; these form one shard and are not replicated.
    """
    shard_counts = candidates.groupBy("bucket").agg(
        ceil(count("*") / shard_size).alias("shards")
    )
    num_shards = coalesce("shards", lit(1))
    return (
        candidates.join(pin(shard_counts.where("shards > 1")), "bucket", "left")
        .withColumn("shard", pmod(xxhash64("node"), num_shards))
        .withColumn("other", explode(sequence(lit(0), num_shards - 1)))
        .withColumns(
            {"low": least("shard", "other"), "high": greatest("shard", "other")}
        )
        .drop("shards", "other")
    )
