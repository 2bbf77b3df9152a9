"""Keyed tables that a stream maintains by appending each batch's changes to a change log."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from cuffline.schemas import Fields, to_ddl
from cuffline.storage import Location, ScratchScope, empty_dataframe

COMPACT_EVERY = 16

_COMMIT_MARKER = "_complete_"


class _LogSegment(NamedTuple):
    version: int
    batch_id: int
    is_whole: int


class ChangeLog:
    """A merge-on-read table stored as Parquet log segments, each with a commit marker.

    `merge` builds the table from change rows tagged with their `version`. It must be idempotent,
    because a replayed batch appends the same changes again. Periodic compaction writes a full
    snapshot, which lets readers skip older segments without changing their results.
    """

    def __init__(
        self,
        location: Location,
        fields: Fields,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self.location = location
        self.fields = fields
        self._merge = merge
        self._compact_every = compact_every
        self._in_use = ScratchScope()
        self._superseded = ScratchScope()

    def exists(self) -> bool:
        return bool(self._parts())

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the current table or, given a batch id, its state before that batch."""
        segments = self._parts()
        if segments and segments[-1].batch_id > before:
            raise ValueError(
                f"{self.location} is ahead of batch {before}: wrong progress folder?"
            )
        segments_to_read = _segments_since_snapshot(
            [segment for segment in segments if segment.batch_id < before]
        )
        return self._merge(self._load(segments_to_read)).select(*self.fields)

    def append(self, changes: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append changes under `batch_id`, which defaults to the id of the last batch written.

        Returns the changes read back from storage.
        """
        segments = self._parts()
        if batch_id is None:
            batch_id = segments[-1].batch_id if segments else -1
        stored_changes = self._write(changes, batch_id, is_whole=0)
        active_segments = _segments_since_snapshot(segments)
        if (
            len(active_segments) >= self._compact_every
            and active_segments[0].batch_id < batch_id
        ):
            # A replay of this batch still needs the active segments, so only release older ones.
            self._superseded.release()
            self._superseded, self._in_use = self._in_use, ScratchScope()
            self._write(self.read(), batch_id, is_whole=1)
        return stored_changes

    def _parts(self) -> list[_LogSegment]:
        markers = self.location.names(f"version=*/{_COMMIT_MARKER}")
        return sorted(_LogSegment(*map(int, marker.split("_"))) for marker in markers)

    def _write(self, df: DataFrame, batch_id: int, is_whole: int) -> DataFrame:
        version = max(map(int, self.location.names("version=")), default=0) + 1
        segment_dir = self._in_use.make(self.location / f"version={version}")
        df.selectExpr(*self.fields).write.parquet(segment_dir.path, "append")
        (segment_dir / f"{_COMMIT_MARKER}{version}_{batch_id}_{is_whole}").write_text()
        return self._load([_LogSegment(version, batch_id, is_whole)]).drop("version")

    def _load(self, segments: list[_LogSegment]) -> DataFrame:
        spark = self.location.spark
        fields = {**self.fields, "version": "bigint"}
        if not segments:
            return empty_dataframe(spark, fields)
        reader = spark.read.schema(to_ddl(fields)).option(
            "basePath", self.location.path
        )
        return reader.parquet(
            *(f"{self.location}/version={segment.version}" for segment in segments)
        )


def _segments_since_snapshot(segments: list[_LogSegment]) -> list[_LogSegment]:
    return segments[
        max((i for i, segment in enumerate(segments) if segment.is_whole), default=0) :
    ]
