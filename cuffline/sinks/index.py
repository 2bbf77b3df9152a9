"""Daily index of abnormal observations, deduplicated to the latest version of each id."""

import datetime as dt
import json
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from cuffline.operators.routing import get_latest_documents
from cuffline.schemas import INDEX_DOCUMENT, ORIGIN
from cuffline.sinks.daily import FULL_DAY_LOAD, DailyPartitionedTable
from cuffline.storage import Location, spooled


class Index(Protocol):
    """Interface for the index that the consumer writes documents to."""

    def declare(self) -> None: ...

    def write(self, documents: DataFrame, load: int | str) -> DataFrame | None:
        """Upsert documents and return any rejects' source partition, offset and `failed_field`."""


class DailyIndex:
    """A Parquet index of full records, partitioned by day and keyed by day and observation id.

    Each load commits a delta to the affected days that is immediately visible to readers. Versions
    are merged on read by arrival order, so loads can be replayed or written out of order.
    """

    def __init__(self, location: Location) -> None:
        self.location = location
        self.versions = DailyPartitionedTable(location, INDEX_DOCUMENT)

    def declare(self) -> None:
        """Create the index with its schema if it is absent; refuse one with another schema."""
        schema_file = self.location / "_schema.json"
        if not schema_file.exists():
            schema_file.write_text(json.dumps(INDEX_DOCUMENT, indent=2))
        elif json.loads(schema_file.read_text()) != INDEX_DOCUMENT:
            raise ValueError(
                f"the index at {self.location} was declared with another schema"
            )

    def write(self, documents: DataFrame, load: int | str = FULL_DAY_LOAD) -> None:
        self.versions.write(documents, load)

    def read(self) -> DataFrame:
        return get_latest_documents(self.versions.read())

    def read_loads(self) -> DataFrame:
        return get_latest_documents(self.versions.read_loads())

    def search(self, condition: Column | None = None) -> DataFrame:
        """Return the current documents that match `condition`, using predicate pushdown.

        A matching version may be superseded by one that doesn't match, so matches are checked
        against a key-only scan of all versions. That check is unnecessary without a condition.
        """
        key_columns = ["id", "day", *ORIGIN]
        if condition is None:
            return self.read().dropna(subset=key_columns)
        matches = get_latest_documents(self.versions.read().where(condition))
        return matches.join(self.read(), key_columns, "left_semi")

    def replace_days(
        self, documents: DataFrame, days: Sequence[dt.date], regroup: bool = True
    ) -> None:
        """Replace the given days with the latest version of each document.

        Only repeated keys, detected by hash, go through deduplication. A hash collision causes an
        unnecessary comparison but does not affect the result.
        """
        keyed_df = documents.withColumn("_key", xxhash64("id", "day"))
        with spooled(
            keyed_df.groupBy("_key").count().where("count > 1").select("_key")
        ) as duplicate_keys:
            unique_df = keyed_df.join(duplicate_keys, "_key", "left_anti")
            deduplicated_df = get_latest_documents(
                keyed_df.join(duplicate_keys, "_key", "left_semi")
            )
            self.versions.replace_days(
                unique_df.unionByName(deduplicated_df), days, regroup
            )

    def compact(self, days: Sequence[dt.date]) -> None:
        """Rewrite completed days as one load without superseded versions. Reads are unaffected."""
        self.replace_days(self.versions.read().where(col("day").isin(days)), days)
