"""Track each patient's crises across batches, handling out-of-order readings."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from cuffline.concurrency import run_concurrently
from cuffline.functions.times import MICROS_PER_SECOND, utc_day
from cuffline.operators import crisis_tracking
from cuffline.operators.columns import union_by_name
from cuffline.operators.crises import label_crises
from cuffline.operators.tasks import task_count
from cuffline.sinks.changes import ChangeLog
from cuffline.sinks.daily import DailyPartitionedTable
from cuffline.storage import Location, pin

log = logging.getLogger(__name__)

_SEEN_READING_FIELDS = {
    "reading_id": "bigint",
    "received_at": "timestamp",
    "is_behind": "boolean",
}
_IN_ORDER_FILTER = "reason IS NULL AND NOT is_behind"
_OUT_OF_ORDER_FILTER = "reason IS NULL AND is_behind"


class CrisisTracker:
    """Labels each reading exactly once and maintains state for the patients in each batch.

    Out-of-order readings are deduplicated by id against previously processed readings. Any that
    remain are late and do not update patient state. The crisis rule is applied separately to each
    batch's late readings, so a crisis is still detected when an entire session is delayed.
    """

    def __init__(
        self, progress: Location, forget_after_seconds: float = math.inf
    ) -> None:
        self.tracked = ChangeLog(
            progress / "tracked", crisis_tracking.TRACKED_STATE, self._current
        )
        self._seen = DailyPartitionedTable(progress / "seen", _SEEN_READING_FIELDS)
        self._forget_after = forget_after_seconds

    def states_for(
        self, batch: DataFrame, batch_id: int, *initial: DataFrame
    ) -> DataFrame:
        """Return the latest prior state of each patient in the batch, falling back to `initial`."""
        all_states = union_by_name([self.tracked.read(before=batch_id), *initial])
        patient_ids = batch.select("id_patient").distinct()
        return pin(
            crisis_tracking.get_latest_states(
                all_states.join(patient_ids, "id_patient", "left_semi")
            )
        )

    def label(
        self, readings: DataFrame, states: DataFrame, batch_id: int, tasks: int = 0
    ) -> DataFrame:
        """Return a batch's distinct readings, labelling those without a skip `reason`.

        Readings already labelled in an earlier batch get the reason 'repeated'. `tasks` is the
        batch's `task_count`.
        """
        flagged = crisis_tracking.flag_late_readings(
            readings, states, self._horizon(batch_id)
        )
        labelled = label_crises(
            flagged.where(_IN_ORDER_FILTER), states, self._forget_after, tasks
        )
        all_readings = pin(
            union_by_name([labelled, flagged.where(f"NOT ({_IN_ORDER_FILTER})")])
        )
        out_of_order = all_readings.where(_OUT_OF_ORDER_FILTER).select(*flagged.columns)
        if not (
            days := out_of_order.agg(collect_set(utc_day("received_at"))).first()[0]
        ):
            return all_readings
        seen = self._seen.read_except(batch_id).where(col("day").isin(days))
        duplicates = out_of_order.join(seen, "reading_id", "left_semi").fillna(
            {"reason": "repeated"}
        )
        unseen = out_of_order.join(seen, "reading_id", "left_anti")
        labelled_late = label_crises(
            unseen, None, self._forget_after, task_count(out_of_order)
        )
        resolved = pin(union_by_name([labelled_late, duplicates]))
        log.info(
            "batch %d: %d late readings",
            batch_id,
            resolved.where(_OUT_OF_ORDER_FILTER).count(),
        )
        return union_by_name(
            [all_readings.where(f"NOT ({_OUT_OF_ORDER_FILTER})"), resolved]
        )

    def remember(
        self, readings: DataFrame, states: DataFrame, batch_id: int
    ) -> DataFrame:
        """Write the state updates and seen readings from `label`'s output; return the new states."""
        processed = readings.where("reason IS NULL").withColumn(
            "day", utc_day("received_at")
        )
        updated_states = crisis_tracking.advance(
            states, readings.where(_IN_ORDER_FILTER)
        )
        writes = [
            lambda: self.tracked.append(updated_states, batch_id),
            lambda: self._seen.write(processed, batch_id),
        ]
        return run_concurrently(readings.sparkSession, writes)[0]

    def late_readings(self) -> DataFrame:
        """Return the processed readings that arrived too late to update patient state."""
        return self._seen.read().where("is_behind").select("reading_id", "received_at")

    def _current(self, changes: DataFrame) -> DataFrame:
        states = crisis_tracking.get_latest_states(changes)
        if self._forget_after == math.inf:
            return states
        idle_micros = changes.agg(F.max("last_at")).scalar() - col("last_at")
        return states.where(idle_micros < self._forget_after * MICROS_PER_SECOND)

    def _horizon(self, batch_id: int) -> int | None:
        """Return the watermark up to which readings may belong to patients with expired state."""
        if self._forget_after == math.inf:
            return None
        max_event_time = (
            self.tracked.read(before=batch_id).agg(F.max("last_at")).first()[0]
        )
        return (
            None
            if max_event_time is None
            else max_event_time - int(self._forget_after * MICROS_PER_SECOND)
        )
