"""The sustained-crisis rule, and the three sorted scans by which tasks apply it.

Three crisis-level readings in a row start a crisis, which holds until the first reading at or after
its deadline. Whether a reading starts a crisis thus depends on when the one before started, which
no window frame can express. The scans consume Arrow batches one at a time and never hold a
patient's readings. Times are microseconds since the epoch.
"""

import heapq
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby, starmap
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa

READINGS_TO_START = 3
ROWS_PER_BATCH = 10_000


class CrisisState(NamedTuple):
    """The crisis-level readings counted, and the running crisis if there is one."""

    counter: int = 0
    start_id: int | None = None
    started: int | None = None
    deadline: int | None = None


INITIAL_STATE = CrisisState()


class SliceOutcome(NamedTuple):
    """The state that a slice leaves if it is entered in a certain way.

    That is either outside a crisis with the counter `if_counter`, or in a crisis whose deadline is
    at most `if_ends_by`, where the least such bound is the one that holds.
    """

    id_patient: str
    slice: int | None
    first_at: int | None
    last_at: int | None
    if_counter: int | None
    if_ends_by: int | None
    counter: int
    start_id: int | None
    started: int | None
    deadline: int | None

    @property
    def state(self) -> CrisisState:
        return CrisisState(self.counter, self.start_id, self.started, self.deadline)

    def applies_to(self, entry: CrisisState) -> bool:
        if entry.deadline is None:
            return self.if_counter == entry.counter
        return self.if_ends_by is not None and entry.deadline <= self.if_ends_by


def _int64_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.int64())


OUTCOME_SCHEMA = pa.schema(
    _int64_fields(*SliceOutcome._fields) | {"id_patient": pa.string()}
)
ENTRY_STATE_SCHEMA = pa.schema(
    {"id_patient": pa.string(), "slice": pa.int64(), "entry": pa.list_(pa.int64())}
)
CRISIS_STARTS_SCHEMA = ENTRY_STATE_SCHEMA.append(
    pa.field("starts", pa.list_(pa.int64()))
)

# What the scans see of a reading, after its patient and slice.
STEP_COLUMNS = ("reading_id", "at", "high", "deadline")


def step(
    state: CrisisState, reading_id: int, at: int, high: bool, deadline: int
) -> tuple[str, CrisisState]:
    """The event that one reading causes, and the state that it leaves."""
    if state.deadline is not None:
        return ("END", INITIAL_STATE) if at >= state.deadline else ("IN", state)
    if not high:
        return "NORMAL", INITIAL_STATE
    if state.counter + 1 < READINGS_TO_START:
        return "COUNT", CrisisState(state.counter + 1)
    return "START", CrisisState(state.counter + 1, reading_id, at, deadline)


class _MultiStateSimulator:
    """Runs the rule from many entries at once, each an `(if_counter, if_ends_by)` pair.

    Entries that reach the same state go on as one group, and a group in crisis sleeps until its
    deadline, so a reading costs a few steps however many entries there are.
    """

    def __init__(self, odd_counter: int | None) -> None:
        counters = {*range(READINGS_TO_START), odd_counter or 0}
        self._awake = {CrisisState(counter): [(counter, None)] for counter in counters}
        self._asleep: list[tuple[int, CrisisState, list]] = []

    def advance(
        self, may_end: bool, reading_id: int, at: int, high: bool, deadline: int
    ) -> None:
        """Take one reading. If an entering crisis `may_end` there, follow that entry from now."""
        groups = list(self._awake.items())
        while self._asleep and self._asleep[0][0] <= at:
            groups.append(heapq.heappop(self._asleep)[1:])
        self._awake = {INITIAL_STATE: [(None, at)]} if may_end else {}
        for before, entries in groups:
            _, state = step(before, reading_id, at, high, deadline)
            if state.deadline is not None:
                heapq.heappush(self._asleep, (state.deadline, state, entries))
            else:
                fewer, more = sorted((self._awake.get(state, []), entries), key=len)
                more.extend(fewer)
                self._awake[state] = more

    def results(self) -> Iterator[tuple[int | None, int | None, CrisisState]]:
        """Each entry's state. Counters that end calm go unsaid, and equal neighbours merge."""
        by_end = {}
        for state, entries in (
            *self._awake.items(),
            *(group[1:] for group in self._asleep),
        ):
            for counter, ends_by in entries:
                if counter is None:
                    by_end[ends_by] = state
                elif state != INITIAL_STATE:
                    yield counter, None, state
        for state, ends in groupby(sorted(by_end), by_end.get):
            yield None, max(ends), state


def tabulate_outcomes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each sorted slice, its outcome for every state in which it might be entered."""

    def outcomes() -> Iterator[tuple]:
        columns = ("id_patient", "slice", "odd_counter", "may_end", *STEP_COLUMNS)
        for (*key, odd_counter), readings in groupby(
            _iter_rows(batches, columns), itemgetter(0, 1, 2)
        ):
            possibilities = _MultiStateSimulator(odd_counter)
            first_at = None
            for _, _, _, may_end, reading_id, at, high, deadline in readings:
                possibilities.advance(may_end, reading_id, at, high, deadline)
                first_at = at if first_at is None else first_at
            for if_counter, if_ends_by, state in possibilities.results():
                yield *key, first_at, at, if_counter, if_ends_by, *state

    return _to_record_batches(outcomes(), OUTCOME_SCHEMA)


def chain_slices(
    batches: Iterable[pa.RecordBatch], forget_after: float
) -> Iterator[pa.RecordBatch]:
    """Walk each patient's sorted outcomes, and name the slices that aren't entered calmly.

    A state carried over from earlier readings comes first, as an outcome without a slice.
    """

    def entries(patient: str, outcomes: Iterable[SliceOutcome]) -> Iterator[tuple]:
        state, seen_at = INITIAL_STATE, None
        for number, options in groupby(outcomes, attrgetter("slice")):
            first = next(options)
            if number is None:
                state = first.state
            else:
                if seen_at is not None and first.first_at - seen_at >= forget_after:
                    state = INITIAL_STATE
                if state != INITIAL_STATE:
                    yield patient, number, state
                state = _resolve_exit_state(state, chain([first], options))
            seen_at = first.last_at

    patients = groupby(
        map(SliceOutcome._make, _iter_rows(batches, OUTCOME_SCHEMA.names)),
        attrgetter("id_patient"),
    )
    return _to_record_batches(
        chain.from_iterable(starmap(entries, patients)), ENTRY_STATE_SCHEMA
    )


def _resolve_exit_state(
    entry: CrisisState, outcomes: Iterable[SliceOutcome]
) -> CrisisState:
    """If no outcome applies, a counter has come to rest, or a crisis outlasts the slice."""
    otherwise = INITIAL_STATE if entry.deadline is None else entry
    return next(
        (outcome.state for outcome in outcomes if outcome.applies_to(entry)), otherwise
    )


def find_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk each sorted slice from its `entry` state, and name the readings that start a crisis.

    A slice that is entered calmly and starts none is left out.
    """

    def courses() -> Iterator[tuple]:
        columns = ("id_patient", "slice", "entry", *STEP_COLUMNS)
        for (*key, entry), readings in groupby(
            _iter_rows(batches, columns), itemgetter(0, 1, 2)
        ):
            state, starts = CrisisState(*entry or ()), []
            for reading in readings:
                event, state = step(state, *reading[3:])
                if event == "START":
                    starts.append(state.start_id)
            if entry or starts:
                yield *key, entry, starts

    return _to_record_batches(courses(), CRISIS_STARTS_SCHEMA)


def _values(column: pa.Array) -> list:
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _iter_rows(
    batches: Iterable[pa.RecordBatch], names: Iterable[str]
) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(_values(batch[name]) for name in names))


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=schema)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (_to_record_batch(chunk, schema) for chunk in batched(rows, ROWS_PER_BATCH))
