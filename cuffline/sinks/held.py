"""Backlog that buffers abnormal records during an index outage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cuffline import schemas
from cuffline.operators.columns import union_by_name
from cuffline.operators.sequences import last_per_key
from cuffline.sinks.changes import ChangeLog
from cuffline.storage import Location, empty_dataframe

# The routed record fields needed by the index and its rejects table, in their original types.
_BACKLOG_SCHEMA = {
    **schemas.INDEX_DOCUMENT,
    **schemas.INDEX_REJECT,
    "day": "date",
    "reason": "string",
    "held_by": "bigint",
}


class RecordBacklog:
    """A durable backlog in which `held_by` is the id of the batch that buffered each record."""

    def __init__(self, location: Location) -> None:
        self._log = ChangeLog(location, _BACKLOG_SCHEMA, _get_pending_records)

    def is_empty(self) -> bool:
        return not self._log.exists() or self.read().isEmpty()

    def read(self) -> DataFrame:
        return self._log.read()

    def hold(self, records: DataFrame, batch_id: int) -> None:
        self._log.append(
            records.withColumn("held_by", lit(batch_id).cast("bigint")), batch_id
        )

    def release(self, records: DataFrame) -> None:
        self._log.append(
            union_by_name(
                [
                    records.select(*schemas.ORIGIN),
                    empty_dataframe(records.sparkSession, _BACKLOG_SCHEMA),
                ]
            )
        )


def _get_pending_records(changes: DataFrame) -> DataFrame:
    return last_per_key(changes, list(schemas.ORIGIN), ["version"]).where(
        "held_by IS NOT NULL"
    )
