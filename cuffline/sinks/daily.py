"""File-based tables partitioned by day, used by most sinks."""

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cuffline.functions.json_values import JSON_OPTIONS
from cuffline.schemas import Fields, to_ddl
from cuffline.storage import PARQUET_CODEC, Location, ScratchScope, empty_dataframe

FULL_DAY_LOAD = "all"


class DailyPartitionedTable:
    """A Parquet or JSON Lines table partitioned as `day=<date>/load=<name>/`.

    Input rows must have a `day` column. A load identifies one write, such as a micro-batch.
    Rewriting a load overwrites it, so replays are idempotent. `options` go to the file writer.
    """

    def __init__(
        self,
        location: Location,
        fields: Fields,
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        self.location = location
        self.fields = fields
        self._format = file_format
        self._options = JSON_OPTIONS if file_format == "json" else {}
        self._writing = (self._options or {"compression": PARQUET_CODEC}) | options
        self._leaving = location / "_swap" / "leaving"

    def days(self) -> list[dt.date]:
        return _list_day_partitions(self.location)

    def read(self) -> DataFrame:
        return self.read_loads().drop("load")

    def read_loads(self) -> DataFrame:
        """Read all rows with their `load`, using the old data for partitions that are mid-swap."""
        df = self._scan(self.location)
        if mid_swap_days := [
            day for day in _list_day_partitions(self._leaving) if day not in self.days()
        ]:
            return df.union(
                self._scan(self._leaving).where(col("day").isin(mid_swap_days))
            )
        return df

    def read_except(self, load: int | str) -> DataFrame:
        """Read every load except `load`, so a replayed batch does not see its own output."""
        return self.read_loads().where(col("load") != str(load)).drop("load")

    def write(self, df: DataFrame, load: int | str = FULL_DAY_LOAD) -> None:
        """Overwrite one load for the days in `df`, leaving other loads and days unchanged."""
        self._settle_swaps()
        self._store(df, load, self.location, regroup=load == FULL_DAY_LOAD)

    def replace_days(
        self, df: DataFrame, days: Sequence[dt.date], regroup: bool = True
    ) -> None:
        """Replace the given day partitions, including all their loads, with the rows of `df`.

        All days are staged in one job, then swapped in by renaming. The old partitions are kept
        under `_replaced` for the table owner to restore or expire. `regroup=False` skips the
        rebalance shuffle, so each task writes a file for each day it contains.
        """
        self._settle_swaps()
        with ScratchScope() as scratch:
            staging_dir = scratch.make(self.location / "_swap" / uuid.uuid4().hex)
            self._store(
                df.where(col("day").isin(days)), FULL_DAY_LOAD, staging_dir, regroup
            )
            existing_days = set(self.days())
            staged_days = set(_list_day_partitions(staging_dir))
            for day in days:
                if day in existing_days:
                    _move_partition(day, self.location, self._leaving)
                if day in staged_days:
                    _move_partition(day, staging_dir, self.location)
                if day in existing_days:
                    self._retire(day)

    def _settle_swaps(self) -> None:
        """Recover interrupted swaps: archive each old partition if replaced, else restore it."""
        for day in _list_day_partitions(self._leaving):
            if day in self.days():
                self._retire(day)
            else:
                _move_partition(day, self._leaving, self.location)

    def _retire(self, day: dt.date) -> None:
        _move_partition(
            day, self._leaving, self.location / "_replaced" / uuid.uuid4().hex
        )

    def _scan(self, location: Location) -> DataFrame:
        fields = {**self.fields, "day": "date", "load": "string"}
        if not location.exists():
            return empty_dataframe(location.spark, fields)
        reader = location.spark.read.schema(to_ddl(fields))
        return reader.load(location.path, self._format, **self._options)

    def _store(
        self, df: DataFrame, load: int | str, location: Location, regroup: bool
    ) -> None:
        """Write one load using dynamic partition overwrite.

        `regroup` rebalances by day to even out file sizes and stop every task writing to every day.
        """
        output_df = df.selectExpr(*self.fields, "day", f"'{load}' AS load")
        if regroup:
            output_df = output_df.hint("rebalance", "day")
        writer = output_df.write.options(
            partitionOverwriteMode="dynamic", **self._writing
        )
        writer.save(location.path, self._format, "overwrite", ["day", "load"])


def _list_day_partitions(location: Location) -> list[dt.date]:
    return [dt.date.fromisoformat(name) for name in location.names("day=")]


def _move_partition(day: dt.date, source: Location, target: Location) -> None:
    if not target.exists():
        target.make_folder()
    (source / f"day={day}").move_to(target / f"day={day}")
