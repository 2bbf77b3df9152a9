"""The sets of sinks that the consumer and the publisher write to."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from cuffline import schemas
from cuffline.operators import routing
from cuffline.sinks import topics
from cuffline.sinks.daily import DailyPartitionedTable
from cuffline.sinks.held import RecordBacklog
from cuffline.sinks.index import DailyIndex, Index
from cuffline.sinks.topics import FolderTopic, Topic
from cuffline.storage import Location

TopicFactory = Callable[[str], Topic]


def open_archive(
    location: Location, with_origin: bool = True, **options: str
) -> DailyPartitionedTable:
    """Return the JSON Lines archive table.

    `with_origin` includes the source partition and offset for reconciliation with the input.
    """
    origin_fields = schemas.ORIGIN if with_origin else {}
    return DailyPartitionedTable(
        location, schemas.LIGHT_RECORD | origin_fields, "json", **options
    )


@dataclass(frozen=True)
class ConsumerSinks:
    """One sink named after each of `routing.ROUTES`, plus the consumer's operational sinks.

    These store its `metrics`, its offset `commits`, the index backlog (`held`), and the source
    partition and offset of each dead letter resolved by a recovery run (`settled`).
    """

    validated: Topic
    alerts: Topic
    dead_letters: Topic
    metrics: Topic
    archive: DailyPartitionedTable
    index: Index
    index_rejects: DailyPartitionedTable
    held: RecordBacklog
    settled: DailyPartitionedTable
    commits: DailyPartitionedTable

    @classmethod
    def under(
        cls,
        root: Location,
        topic_factory: TopicFactory | None = None,
        index: Index | None = None,
    ) -> ConsumerSinks:
        """Create file-based sinks under `root`, using external topics or an index if provided."""
        topic_factory = topic_factory or partial(FolderTopic, root)
        return cls(
            validated=topic_factory(topics.VALIDATED),
            alerts=topic_factory(topics.ALERTS),
            dead_letters=topic_factory(topics.DEAD_LETTERS),
            metrics=topic_factory(topics.CONSUMER_METRICS),
            archive=open_archive(root / "archive", compression="gzip"),
            index=index or DailyIndex(root / "index"),
            index_rejects=DailyPartitionedTable(
                root / "index-rejects", schemas.INDEX_REJECT
            ),
            held=RecordBacklog(root / "held"),
            settled=DailyPartitionedTable(root / "settled-letters", schemas.ORIGIN),
            commits=DailyPartitionedTable(root / "commits", schemas.COMMIT),
        )

    def deliver(self, destination: str, records: DataFrame, load: int | str) -> int:
        """Write routed records to one of `routing.DESTINATIONS`.

        Returns the number of records that passed type checks but were rejected by the index and
        written to `index_rejects`.
        """
        if destination == "index":
            return self._index(records, load)
        if destination == "validated":
            annotation_columns = [
                field for field in schemas.ANNOTATION if field in records.columns
            ]
            output_df = routing.validated_messages(
                records, [*schemas.RECORD, *annotation_columns]
            )
        else:
            output_df = routing.SINK_FORMATTERS[destination](records)
        getattr(self, destination).write(output_df, load)
        return 0

    def open_letters(self, fields: schemas.Fields) -> DataFrame:
        """Return the payloads of dead letters not yet resolved by a recovery run."""
        dead_letters = self.dead_letters.read_payloads(fields)
        return dead_letters.join(self.settled.read(), list(schemas.ORIGIN), "left_anti")

    def _index(self, records: DataFrame, load: int | str) -> int:
        write_failures = self.index.write(routing.index_documents(records), load)
        rejects = routing.index_rejects(records)
        if write_failures is not None:
            failed_records = records.drop("failed_field").join(
                write_failures, list(schemas.ORIGIN)
            )
            rejects = rejects.unionByName(failed_records)
        self.index_rejects.write(rejects, load)
        return 0 if write_failures is None else write_failures.count()


@dataclass(frozen=True)
class PublisherSinks:
    """The publisher's topics and its table of quarantined readings."""

    patients: Topic
    practitioners: Topic
    observations: Topic
    metrics: Topic
    held_back: DailyPartitionedTable

    @classmethod
    def under(
        cls, root: Location, topic_factory: TopicFactory | None = None
    ) -> PublisherSinks:
        """Create file-based sinks under `root`, using external topics if provided."""
        topic_factory = topic_factory or partial(FolderTopic, root)
        return cls(
            patients=topic_factory(topics.PATIENTS),
            practitioners=topic_factory(topics.PRACTITIONERS),
            observations=topic_factory(topics.RAW),
            metrics=topic_factory(topics.PUBLISHER_METRICS),
            held_back=DailyPartitionedTable(
                root / "held-back", schemas.QUARANTINED_READING
            ),
        )
