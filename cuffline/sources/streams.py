"""Streaming sources for Parquet folders and Kafka topics."""

from pyspark.sql import DataFrame, SparkSession

from cuffline.schemas import Fields, to_ddl


def read_folder_stream(
    spark: SparkSession, path: str, fields: Fields, **options: str
) -> DataFrame:
    """Stream Parquet files from a folder recursively, starting with the existing files."""
    reader = spark.readStream.schema(to_ddl(fields))
    return reader.options(recursiveFileLookup="true", **options).parquet(path)


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a Kafka topic with Spark's Kafka connector, from the earliest offset by default."""
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    reader = spark.readStream.format("kafka").options(**default_options | options)
    return from_kafka_records(reader.load())


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the stored topic schema.

    Values that aren't valid UTF-8 are Base64-encoded with a 'base64:' prefix, so they reach the
    dead-letter topic intact.
    """
    return kafka_df.selectExpr(
        "bigint(partition) AS msg_partition",
        "offset AS msg_offset",
        "topic",
        "timestamp AS received_at",
        "make_valid_utf8(string(key)) AS msg_key",
        "coalesce(try_validate_utf8(string(value)), 'base64:' || base64(value)) AS msg_value",
    )
