"""Append-only logs written with exactly-once semantics by Spark's built-in file sink."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cuffline.schemas import Fields, to_ddl
from cuffline.storage import Location, empty_dataframe


class AppendLog:
    """A Parquet directory that a single streaming query appends to."""

    def __init__(self, location: Location, fields: Fields) -> None:
        self.location = location
        self.fields = fields

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        output_df = stream_df.selectExpr(*self.fields)
        return output_df.writeStream.format("parquet").option(
            "path", self.location.path
        )

    def read(self) -> DataFrame:
        spark = self.location.spark
        if not self.location.exists():
            return empty_dataframe(spark, self.fields)
        return spark.read.schema(to_ddl(self.fields)).parquet(self.location.path)
