"""Readers for source tables, each stored as a `<table>.parquet` file or folder in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from cuffline import schemas


def read_parquet(spark: SparkSession, path: str, fields: schemas.Fields) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(fields)).parquet(path).select(*fields)


def observation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(
        spark, f"{data_dir}/observation_messages.parquet", schemas.MESSAGE
    )


def patient_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/patient_messages.parquet", schemas.MESSAGE)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/bp_readings.parquet", schemas.READING)


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/patient_profiles.parquet", schemas.PROFILE)


def practitioners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(
        spark, f"{data_dir}/practitioners.parquet", schemas.PRACTITIONER
    )


def crisis_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/crisis_states.parquet", schemas.STATE_ENTRY)


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/consumer_commits.parquet", schemas.COMMIT)


def read_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/sink_outages.parquet", schemas.OUTAGE)
