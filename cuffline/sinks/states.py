"""Key-value store for the crisis states maintained by a running publisher."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cuffline.operators.columns import union_by_name
from cuffline.operators.crisis_states import expires_at
from cuffline.operators.sequences import last_per_key
from cuffline.schemas import STATE_ENTRY
from cuffline.sinks.changes import ChangeLog
from cuffline.storage import Location


class StateStore:
    """State entries upserted by key, with a 24-hour TTL from their last save.

    The writer's clock is stored as the entry with a null key, so expiry is consistent across
    readers.
    """

    def __init__(self, location: Location) -> None:
        self.changes = ChangeLog(location, STATE_ENTRY, _get_unexpired_entries)

    def put(self, entries: DataFrame, now: Column, batch_id: int | None = None) -> None:
        """Upsert only the given entries and advance the clock to `now` if that is later."""
        clock_entry = entries.sparkSession.range(1, numPartitions=1).select(
            now.alias("saved_at")
        )
        self.changes.append(union_by_name([entries, clock_entry]), batch_id)

    def read(self) -> DataFrame:
        return self.changes.read().where("state_key IS NOT NULL")

    def clock(self) -> Column:
        return _get_writer_clock(self.changes.read())


def _get_writer_clock(entries: DataFrame) -> Column:
    return entries.where("state_key IS NULL").agg(F.max("saved_at")).scalar()


def _get_unexpired_entries(changes: DataFrame) -> DataFrame:
    sequenced_changes = changes.withColumn(
        "turn", expr("nvl2(state_key, version, unix_micros(saved_at))")
    )
    return last_per_key(sequenced_changes, ["state_key"], ["turn"]).where(
        expires_at() > _get_writer_clock(changes)
    )
