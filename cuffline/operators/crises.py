"""Label readings with the exact sustained-crisis rule, parallelizing within each patient's history.

Each patient's readings are partitioned into time slices and processed in three passes:

1. each slice independently computes its exit state for every possible entry state;
2. these few outcomes are chained per patient to resolve the actual entry state of each slice;
3. each slice uses its entry state to find the readings that start a crisis.

Only the second pass covers a patient's full history, and it processes outcomes rather than
readings. The other two process only the readings that can affect the state. Once the crisis starts
are known, all labels are derived with window functions in the JVM.
"""

import math
from functools import cache, partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, rint, unix_micros, when
from pyspark.sql.pandas.types import from_arrow_schema

from cuffline.functions.clinical import clamp, is_crisis_level
from cuffline.functions.numbers import is_missing
from cuffline.functions.times import MICROS_PER_SECOND
from cuffline.operators import crisis_rule
from cuffline.operators.columns import (
    Stages,
    with_staged_columns,
    repartition_for_reuse,
    union_by_name,
)
from cuffline.operators.readings import get_usable_readings
from cuffline.operators.sequences import slice_micros
from cuffline.operators.tasks import task_count

DEFAULT_CRISIS_SECONDS = 45.0

# Columns the rule requires in addition to the reading id and pressures.
RULE_COLUMNS = ("id_patient", "received_at", "duree_crise_secondes")

# Schema of the per-patient state carried between batches. Timestamps are in epoch microseconds.
CARRIED_STATE_FIELDS = {
    "id_patient": "string",
    "last_at": "bigint",
    **dict.fromkeys(crisis_rule.CrisisState._fields, "bigint"),
}

_SLICE_KEYS = ["id_patient", "slice"]
_ARRIVAL_ORDER = ["at", "reading_id"]
_CRISIS_FIELDS = list(enumerate(("start_id", "started", "deadline")))

# Effectively unlimited, but small enough to fit in 64 bits when converted to microseconds.
_MAX_DURATION_SECONDS = 1e12

# Pickle the rule module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(crisis_rule)


def crisis_duration_seconds(reported_seconds: Column) -> Column:
    """Return the duration reported by a crisis's first reading, or the default if it is missing."""
    return when(is_missing(reported_seconds), DEFAULT_CRISIS_SECONDS).otherwise(
        reported_seconds
    )


def ceil_to_micros(seconds: Column) -> Column:
    """Convert seconds to whole microseconds, rounding up."""
    clamped = clamp(seconds, -_MAX_DURATION_SECONDS, _MAX_DURATION_SECONDS)
    rounded_micros = rint(clamped * MICROS_PER_SECOND)
    return rounded_micros.cast("bigint") + (
        rounded_micros / MICROS_PER_SECOND < clamped
    ).cast("bigint")


def crisis_events(readings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per usable reading, with `columns` and the columns added by `label_crises`."""
    usable_df = get_usable_readings(readings, *RULE_COLUMNS, *columns)
    return label_crises(usable_df, tasks=task_count(readings))


def label_crises(
    usable_df: DataFrame,
    state_df: DataFrame | None = None,
    forget_after_seconds: float = math.inf,
    tasks: int = 0,
) -> DataFrame:
    """Add each reading's `event` (NORMAL, COUNT, START, IN or END) and `flagged`.

    `counter_before` and `counter` are the counter values before and after the reading. `start_id`,
    `started` and `deadline` describe the crisis that it starts, belongs to or ends. `may_be_last`
    flags a small set of readings that includes each patient's last.

    Patients resume from their row in `state_df` (see `CARRIED_STATE_FIELDS`). State expires after
    `forget_after_seconds` of inactivity. No slice is longer than this timeout, so state can only
    expire between slices. `tasks`, from `task_count`, is the partition count for the readings shuffle.
    """
    slice_width = int(min(slice_micros(), forget_after_seconds * MICROS_PER_SECOND))
    timeline_df = _build_timeline(usable_df, state_df, slice_width, tasks)
    state_affecting_df = _filter_state_affecting_readings(timeline_df)
    outcomes_df = (
        _with_irregular_counters(state_affecting_df, timeline_df, state_df)
        .sortWithinPartitions(*_SLICE_KEYS, *_ARRIVAL_ORDER)
        .mapInArrow(
            crisis_rule.tabulate_outcomes, from_arrow_schema(crisis_rule.OUTCOME_SCHEMA)
        )
    )
    if state_df is not None:
        outcomes_df = union_by_name(
            [outcomes_df, state_df.select(*CARRIED_STATE_FIELDS)]
        )

    chain_fn = partial(
        crisis_rule.chain_slices, forget_after=forget_after_seconds * MICROS_PER_SECOND
    )
    entry_states_df = (
        outcomes_df.repartition("id_patient")
        .sortWithinPartitions(*_SLICE_KEYS, "if_ends_by")
        .mapInArrow(chain_fn, from_arrow_schema(crisis_rule.ENTRY_STATE_SCHEMA))
    )

    # The join keys match the timeline's partitioning, so its slices are not split or reshuffled.
    crisis_starts_df = (
        state_affecting_df.join(entry_states_df, _SLICE_KEYS, "left")
        .sortWithinPartitions(*_SLICE_KEYS, *_ARRIVAL_ORDER)
        .mapInArrow(
            crisis_rule.find_starts, from_arrow_schema(crisis_rule.CRISIS_STARTS_SCHEMA)
        )
    )
    readings = timeline_df.where("reading_id IS NOT NULL").join(
        crisis_starts_df, _SLICE_KEYS, "left"
    )
    return with_staged_columns(readings, _labelling_stages()).selectExpr(
        *usable_df.columns,
        "event",
        "counter_before",
        "counter",
        *(
            f"IF(is_start OR was_in_crisis, crisis[{index}], NULL) AS {name}"
            for index, name in _CRISIS_FIELDS
        ),
        "may_be_last",
        "event IN ('START', 'IN') AS flagged",
    )


def _build_timeline(
    usable_df: DataFrame, state_df: DataFrame | None, slice_width: int, tasks: int
) -> DataFrame:
    """Combine readings with deadline markers and partition by slice. All passes reuse this shuffle.

    A marker is a row with a null `reading_id`, inserted at each crisis deadline that may carry over
    from an earlier slice.
    """
    deadline_slice = _slice_start_sql("deadline", slice_width)
    sliced_df = usable_df.withColumns(_rule_input_columns()).selectExpr(
        "*", f"{_slice_start_sql('at', slice_width)} AS slice"
    )
    marker_flags = (
        f"IF(high AND {deadline_slice} > slice, array(false, true), array(false))"
    )
    dfs = [
        sliced_df.selectExpr("*", f"explode({marker_flags}) AS marker").selectExpr(
            "* EXCEPT (marker, slice, at, reading_id)",
            f"IF(marker, {deadline_slice}, slice) AS slice",
            "IF(marker, deadline, at) AS at",
            "IF(marker, NULL, reading_id) AS reading_id",
        )
    ]
    if state_df is not None:
        marker_exprs = (f"{deadline_slice} AS slice", "deadline AS at", "true AS high")
        dfs.append(
            state_df.where("deadline IS NOT NULL").selectExpr(
                "id_patient", *marker_exprs
            )
        )
    return repartition_for_reuse(union_by_name(dfs), *_SLICE_KEYS, tasks=tasks)


def _filter_state_affecting_readings(timeline_df: DataFrame) -> DataFrame:
    """Keep only the readings that can affect a slice's outcome, and add the `may_end` flag.

    A crisis carried into a slice can only end at the slice's first reading or at one that follows a
    marker. A run of readings below crisis level has the same effect as its last reading alone.
    """
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy(*_ARRIVAL_ORDER)
    boundary_flags = {
        "may_end": lag("reading_id").over(slice_window).isNull(),
        "ends_run": lead("high", 1, True).over(slice_window),
    }
    return (
        timeline_df.withColumns(boundary_flags)
        .where("reading_id IS NOT NULL AND (high OR may_end OR ends_run)")
        .select(*_SLICE_KEYS, "may_end", *crisis_rule.STEP_COLUMNS)
    )


def _with_irregular_counters(
    state_affecting_df: DataFrame, timeline_df: DataFrame, state_df: DataFrame | None
) -> DataFrame:
    """Add `odd_counter`, an extra entry state for patients restored with an out-of-range counter.

    A negative counter can persist past a slice, but only if every reading in the slice increments it.
    """
    if state_df is None:
        return state_affecting_df.selectExpr("*", "bigint(NULL) AS odd_counter")
    is_regular = f"deadline IS NOT NULL OR counter BETWEEN 0 AND {crisis_rule.READINGS_TO_START - 1}"
    prior_high_count = (
        "sum(count) OVER (PARTITION BY id_patient ORDER BY slice) - count"
    )
    irregular_df = (
        timeline_df.where("high AND reading_id IS NOT NULL")
        .groupBy(*_SLICE_KEYS)
        .count()
        .join(
            state_df.where(f"NOT ({is_regular})").select("id_patient", "counter"),
            "id_patient",
        )
        .selectExpr(
            *_SLICE_KEYS,
            f"counter + IF(counter < 0, {prior_high_count}, 0) AS odd_counter",
        )
    )
    return state_affecting_df.join(irregular_df, _SLICE_KEYS, "left")


@cache
def _labelling_stages() -> Stages:
    """Build the stages that derive each reading's event and counters from its slice's `entry` and `starts`.

    This relies on the readings included in a counter always being consecutive.
    """
    slice_window = "PARTITION BY id_patient, slice ORDER BY at, reading_id"
    cumulative_frame = f"OVER ({slice_window} ROWS UNBOUNDED PRECEDING)"
    preceding_frame = (
        f"OVER ({slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    stages = (
        {"is_start": "(high AND array_contains(starts, reading_id)) IS TRUE"},
        {
            "place": f"row_number() OVER ({slice_window})",
            "previous_at": f"lag(IF(is_start, NULL, at)) OVER ({slice_window})",
            "may_be_last": f"lead(false, 1, true) OVER ({slice_window})",
            "crisis": f"""coalesce(
                last(IF(is_start, array(reading_id, at, deadline), NULL), true) {cumulative_frame},
                slice(entry, 2, 3))""",
        },
        {
            "was_in_crisis": "crisis[2] IS NOT NULL AND (previous_at >= crisis[2]) IS NOT TRUE"
        },
        {"event": """CASE WHEN is_start THEN 'START'
                WHEN was_in_crisis THEN IF(at < crisis[2], 'IN', 'END')
                ELSE IF(high, 'COUNT', 'NORMAL') END"""},
        {
            "reset": f"max(IF(event IN ('END', 'NORMAL'), place, NULL)) {preceding_frame}",
            "counted": f"coalesce(max(IF(event IN ('COUNT', 'START'), place, 0)) {preceding_frame}, 0)",
        },
        {
            "counter_before": "nvl2(reset, greatest(counted - reset, 0), nvl(entry[0], 0) + counted)"
        },
        {"counter": """CASE WHEN event IN ('COUNT', 'START') THEN counter_before + 1
                ELSE IF(event = 'IN', counter_before, 0) END"""},
    )
    return [{name: expr(sql) for name, sql in stage.items()} for stage in stages]


@cache
def _rule_input_columns() -> dict[str, Column]:
    received_micros = unix_micros("received_at")
    return {
        "at": received_micros,
        "high": is_crisis_level(col("systolique"), col("diastolique")),
        "deadline": received_micros
        + ceil_to_micros(crisis_duration_seconds(col("duree_crise_secondes"))),
    }


def _slice_start_sql(timestamp_col: str, slice_width: int) -> str:
    return f"{timestamp_col} - pmod({timestamp_col}, {slice_width}L)"
