"""Compare the time-sliced sequence operators with plain Python loops over all rows of each key."""

import random

import pytest
from pyspark.sql.functions import col, floor, isnotnull, struct, when

from cuffline.operators import sequences
from tests.builders import make_dataframe, rows_of

FIELDS = {"key": "string", "time": "bigint", "id": "bigint", "value": "bigint"}


@pytest.fixture(scope="module")
def rows():
    """Generate rows with a hot key, sparse keys, a null key, tied times and null values."""
    rng = random.Random(1)
    random_rows = [
        (
            rng.choice(["hot"] * 12 + ["a", "b", None]),
            rng.randint(-60, 60),
            n,
            rng.choice((n, n, None)),
        )
        for n in range(400)
    ]
    return sorted(random_rows, key=lambda row: row[1:3])


@pytest.fixture(scope="module")
def source(spark, rows):
    return make_dataframe(spark, [dict(zip(FIELDS, row)) for row in rows], FIELDS)


def time_bucket(width: int):
    return floor(col("time") / width)


@pytest.mark.parametrize(
    ("width", "depth"), [(1, 3), (3, 3), (10, 1), (10, 3), (1000, 2)]
)
def test_previous_values(source, rows, width, depth):
    previous_by_key, expected = {}, []
    for key, _, row_id, value in rows:
        previous = previous_by_key.get(key, [None] * depth)
        expected.append((row_id, previous))
        previous_by_key[key] = [value, *previous[:-1]]
    result_df = sequences.with_previous(
        source, "key", ["time", "id"], time_bucket(width), col("value"), depth
    )
    assert rows_of(result_df, "id", "previous") == sorted(expected)


def test_history_rows_sort_first_regardless_of_time(spark, source, rows):
    history_rows = [
        ("hot", 900, 1, -1),
        ("hot", 901, 2, -2),
        (None, 0, 3, -3),
        ("absent", 0, 4, -4),
    ]
    previous_by_key, expected = {}, []
    for key, _, row_id, value in history_rows + rows:
        previous = previous_by_key.get(key, [None] * 3)
        expected.append((row_id, previous))
        previous_by_key[key] = [value, *previous[:-1]]
    history_df = make_dataframe(
        spark, [dict(zip(FIELDS, row)) for row in history_rows], FIELDS
    )
    result_df = sequences.with_previous(
        source, "key", ["time", "id"], time_bucket(1), col("value"), 3, history_df
    )
    assert rows_of(result_df, "id", "previous") == sorted(expected[len(history_rows) :])


@pytest.mark.parametrize("width", [1, 10])
def test_running_sums_include_ties(source, rows, width):
    expected = [
        (row_id, sum(v or 0 for k, t, _, v in rows if k == key and t <= time))
        for key, time, row_id, _ in rows
    ]
    result_df = sequences.with_running_sums(
        source, ["key"], ["time"], time_bucket(width), {"sum": col("value")}
    )
    assert rows_of(result_df, "id", "sum") == sorted(expected)


def test_last_and_next_known_values(source, rows):
    def find_first_non_null(key, candidates):
        return next(
            (value for k, _, _, value in candidates if k == key and value is not None),
            None,
        )

    fill_columns = {"found": when(isnotnull("value"), struct("time", "id", "value"))}
    args = (source, ["key"], ["time", "id"], time_bucket(4), fill_columns)
    assert rows_of(sequences.with_last_known(*args), "id", "found.value") == sorted(
        (row[2], find_first_non_null(row[0], rows[index::-1]))
        for index, row in enumerate(rows)
    )
    assert rows_of(sequences.with_next_known(*args), "id", "found.value") == sorted(
        (row[2], find_first_non_null(row[0], rows[index:]))
        for index, row in enumerate(rows)
    )


def test_last_per_key_applies_partial_limit_before_shuffle(source, rows, capsys):
    result_df = sequences.last_per_key(source, ["key"], ["time", "id"])
    assert rows_of(result_df, "id") == sorted(
        {row[0]: (row[2],) for row in rows}.values()
    )
    result_df.explain()
    assert "Partial" in capsys.readouterr().out.rpartition("Exchange")[2]
