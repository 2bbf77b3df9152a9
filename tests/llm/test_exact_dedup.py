"""Test fingerprint-based exact deduplication against a simple group-by on text."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuffline.llm import exact_dedup, golomb
from cuffline.storage import pin
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

RNG = random.Random(1)
ROWS = [
    *((n, generate_text(RNG, 2, vocabulary=40)) for n in range(600)),
    *((n, "the one hot text") for n in range(600, 900)),
    *((900, "Case"), (901, "case"), (902, "case "), (903, "é"), (904, "e\u0301")),
    *make_edge_case_rows(),
]


def groups(rows: list[tuple]) -> dict[str, tuple]:
    """Map each text to the document ID to keep and its row count."""
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in ids_by_text.items()
    }


def expected_dedup_results(rows: list[tuple]) -> Counter:
    by_text = groups(rows)
    return Counter(
        (doc_id, text or "", *by_text[text or ""], doc_id == by_text[text or ""][0])
        for doc_id, text in rows
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 2**62) | st.integers(0, 20)))
def test_golomb_codes_round_trip(values):
    sorted_values = np.array(sorted(values), np.int64)
    assert golomb.decode(golomb.encode(sorted_values)).tolist() == sorted(values)


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 1024, 10_000))
    assert len(golomb.encode(values)) * 8 / len(values) < 11.7


@pytest.mark.parametrize("exchange", [{}, {"sparsity": 1, "per_owner": 50}])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(spark, exchange):
    assert collect_row_counts(
        exact_dedup.mark_exact_duplicates(make_documents_df(spark, ROWS), **exchange)
    ) == expected_dedup_results(ROWS)


@pytest.mark.parametrize("is_stored", [True, False])
def test_screen_flags_all_duplicates_with_few_false_positives(spark, is_stored):
    by_text = groups(ROWS)
    docs_df = make_documents_df(spark, ROWS, partitions=20)
    screened_df = exact_dedup.screen(
        pin(docs_df) if is_stored else docs_df, per_owner=200
    )
    actual = collect_row_counts(screened_df, "coalesce(row.text, '')", "suspect")
    assert all(is_candidate for text, is_candidate in actual if by_text[text][1] > 1)
    assert (
        sum(is_candidate for text, is_candidate in actual if by_text[text][1] == 1) <= 4
    )


def test_result_is_stable_when_input_is_reread_with_different_partitioning(
    spark, folder
):
    make_documents_df(spark, ROWS, partitions=12).write.parquet((folder / "docs").path)
    marked_df = exact_dedup.mark_exact_duplicates(
        spark.read.parquet((folder / "docs").path)
    )
    spark.conf.set("spark.sql.files.minPartitionNum", 2)
    try:
        assert collect_row_counts(marked_df) == expected_dedup_results(ROWS)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_drop_exact_duplicates_keeps_one_original_row_per_text(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    rows = collect_row_counts(deduped_df)
    assert rows <= collect_row_counts(docs_df)
    expected = Counter((keep_id, text) for text, (keep_id, _) in groups(ROWS).items())
    assert (
        Counter((doc_id, text or "") for doc_id, text, *_ in rows.elements())
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.mark_exact_duplicates(make_documents_df(spark, [])).isEmpty()
