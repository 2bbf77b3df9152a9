"""Test word- and byte-level substring deduplication against a brute-force window search."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuffline.llm import arrays
from cuffline.llm.substring_dedup import ReferenceBlock, remove_repeated_words
from cuffline.llm.suffix_dedup import sort_by_suffix, remove_seen_bytes
from cuffline.llm.suffixes import suffix_ranks
from cuffline.llm.units import Words
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_overlapping_documents,
    generate_text,
)

ROWS = generate_overlapping_documents(random.Random(2), 150) + make_edge_case_rows()

# Force many small chunks, multi-hop routing, and salting of nearly every repeated anchor.
SMALL_LIMIT_OPTIONS = {"crowd": 3, "chunk_bytes": 40_000, "fan_out": 3}
SPANS_EXPR = "string(transform(spans, span -> array(span.start, span.stop)))"

BYTE_CHUNKS_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abracadabra"]), min_size=1
)
no_deadline = settings(database=None, deadline=None)


def cut(units, starts: list[int], window: int) -> tuple:
    """Remove windows and return (total count, removed count, removed spans, remaining units)."""
    removal_mask = np.zeros(len(units), bool)
    for start in starts:
        removal_mask[start : start + window] = True
    runs = (
        list(run)
        for is_removed, run in groupby(range(len(units)), removal_mask.item)
        if is_removed
    )
    spans = str([[run[0], run[-1] + 1] for run in runs])
    return (
        len(units),
        int(removal_mask.sum()),
        spans,
        [unit for unit, is_removed in zip(units, removal_mask) if not is_removed],
    )


def sliding_windows(units, window: int) -> list:
    return [units[start : start + window] for start in range(len(units) - window + 1)]


def expected_word_dedup(rows: list[tuple], window: int) -> Counter:
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    ngram_counts = Counter(
        ngram for _, words in tokenized_docs for ngram in sliding_windows(words, window)
    )
    results = Counter()
    for doc_id, words in tokenized_docs:
        starts = [
            n
            for n, ngram in enumerate(sliding_windows(words, window))
            if ngram_counts[ngram] > 1
        ]
        *stats, remaining_words = cut(words, starts, window)
        results[doc_id, *stats, b" ".join(remaining_words).decode()] += 1
    return results


def expected_byte_dedup(rows: list[tuple], window: int) -> Counter:
    first_id_by_ngram, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        first_ids = (
            first_id_by_ngram.setdefault(ngram, doc_id)
            for ngram in sliding_windows(data, window)
        )
        *stats, remaining_bytes = cut(
            data,
            [n for n, first_id in enumerate(first_ids) if first_id != doc_id],
            window,
        )
        results[doc_id, *stats, bytes(remaining_bytes)] += 1
    return results


def collect_word_results(result_df) -> Counter:
    return collect_row_counts(
        result_df, "doc_id", "n_words", "n_removed", SPANS_EXPR, "text"
    )


def collect_byte_results(result_df) -> Counter:
    return collect_row_counts(
        result_df, "doc_id", "n_bytes", "n_removed", SPANS_EXPR, "kept"
    )


@no_deadline
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=5))
def test_suffix_rank_equals_number_of_smaller_suffixes(strings):
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    symbols = np.array(sum(strings, []), np.int64)
    offsets = arrays.lengths_to_offsets(list(map(len, strings)))
    expected = [sum(other < suffix for other in suffixes) for suffix in suffixes]
    assert suffix_ranks(symbols, offsets).tolist() == expected


@no_deadline
@given(BYTE_CHUNKS_STRATEGY.map(b"".join), st.integers(1, 5), st.integers(1, 8))
def test_prefix_free_parsing_produces_suffix_array(
    text, trigger_length, trigger_modulus
):
    suffix_array = sort_by_suffix(
        np.frombuffer(text, np.uint8),
        np.arange(len(text)),
        trigger_length,
        trigger_modulus,
    )
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@no_deadline
@given(
    st.lists(
        st.binary(max_size=60) | st.sampled_from([b"a b", b" a\0", b"x" * 17]),
        min_size=1,
    )
)
def test_words_split_on_ascii_whitespace_and_hash_by_content(texts):
    words = Words(pa.array(texts))
    expected = [word for text in texts for word in text.split()]
    assert words.items().to_pylist() == expected
    assert np.diff(words.bounds).tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_factorization_is_greedy_and_excludes_self_references():
    passages = [[1, 2, 3, 4, 5, 6], [1, 2, 3, 4], [3, 4, 5, 6], [7, 8, 9]]
    block = ReferenceBlock(
        np.concatenate(passages), arrays.lengths_to_offsets([6, 4, 4, 3])
    )
    assert sorted(zip(*block.long_factors(2))) == [(0, 4), (4, 2), (6, 4), (10, 4)]


def test_detects_repeat_across_factor_boundary(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d"), (3, "c d e f"), (4, "d e f g")]
    deduped_df = remove_repeated_words(make_documents_df(spark, rows), window=4)
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        [(1, ""), (2, ""), (3, ""), (4, "d e f g")]
    )


@pytest.mark.parametrize("shape", [{}, SMALL_LIMIT_OPTIONS])
def test_word_dedup_matches_brute_force(spark, shape):
    result_df = remove_repeated_words(make_documents_df(spark, ROWS), **shape)
    assert collect_word_results(result_df) == expected_word_dedup(ROWS, 35)


@pytest.mark.parametrize("shape", [{}, SMALL_LIMIT_OPTIONS])
def test_byte_dedup_matches_brute_force(spark, shape):
    rows = [*ROWS, (9100, "x" * 20_000), (9101, "é" * 40), (9102, "ĩ" + "é" * 30 + "è")]
    result_df = remove_seen_bytes(make_documents_df(spark, rows), **shape)
    assert collect_byte_results(result_df) == expected_byte_dedup(rows, 50)


@pytest.mark.parametrize("window", [1, 9])
def test_dedup_with_short_windows_and_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(n, generate_text(rng, rng.randrange(30), vocabulary=2)) for n in range(40)]
    docs_df = make_documents_df(spark, rows)
    options = {"crowd": 5, "chunk_bytes": 500}
    word_dedup_df = remove_repeated_words(docs_df, window, **options)
    byte_dedup_df = remove_seen_bytes(docs_df, window, **options)
    assert collect_word_results(word_dedup_df) == expected_word_dedup(rows, window)
    assert collect_byte_results(byte_dedup_df) == expected_byte_dedup(rows, window)


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_seen_bytes])
def test_handles_empty_input_and_null_text(spark, operator):
    assert operator(make_documents_df(spark, [])).isEmpty()
    assert collect_row_counts(
        operator(make_documents_df(spark, [(1, None)])), "doc_id", "n_removed"
    ) == {(1, 0): 1}


def test_texts_are_shuffled_once(spark, data_root, capsys):
    result_df = remove_seen_bytes(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    )
    result_df.toArrow()
    result_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)
