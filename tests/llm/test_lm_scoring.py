"""Test distributed language model scoring against an in-memory n-gram implementation."""

import math
import random
from collections import Counter

import pytest

from cuffline.llm.lm_scoring import SmoothingConfig, cross_entropy_difference
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

START, END, UNKNOWN = "start", "end", "unknown"


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id long")


def extract_ngrams(tokens: list, order: int) -> list[tuple]:
    """Return the (context, token) pairs for each token, ordered by increasing context length."""
    padded = [START] * order + tokens
    ends = range(order, len(padded))
    return [
        [(tuple(padded[end - k : end]), padded[end]) for k in range(order)]
        for end in ends
    ]


def count_ngrams(ngrams: list[list]) -> Counter:
    return Counter(
        key for pairs in ngrams for pair in pairs for key in (pair, pair[:1])
    )


def expected_losses(
    rows: list[tuple], target_ids: set, smoothing: SmoothingConfig
) -> list[tuple]:
    texts = [(text or "").encode().lower().split() for _, text in rows]
    target_mask = [doc_id in target_ids for doc_id, _ in rows]
    word_counts = Counter(
        word
        for words, is_target in zip(texts, target_mask)
        if is_target
        for word in words
    )
    vocabulary = {
        word for word, count in word_counts.items() if count >= smoothing.min_count
    }
    tokens = [
        [word if word in vocabulary else UNKNOWN for word in words] + [END]
        for words in texts
    ]
    ngrams = [extract_ngrams(doc_tokens, smoothing.order) for doc_tokens in tokens]
    results = [
        [doc_id, len(doc_tokens)] for (doc_id, _), doc_tokens in zip(rows, tokens)
    ]
    for train_mask in (target_mask, [True] * len(rows)):
        counts_by_doc = [
            count_ngrams(doc_ngrams) if is_train else Counter()
            for doc_ngrams, is_train in zip(ngrams, train_mask)
        ]
        counts = Counter()
        for doc_counts in counts_by_doc:
            counts.update(doc_counts)
        prior = smoothing.prior * max(counts[((),)], 1) / sum(map(len, tokens))
        for result, doc_ngrams, held_out_counts in zip(results, ngrams, counts_by_doc):
            loss = 0
            for pairs in doc_ngrams:
                probability = 1 / (len(vocabulary) + 2)
                for pair in pairs:
                    joint_count, context_count = (
                        counts[key] - held_out_counts[key] for key in (pair, pair[:1])
                    )
                    probability = (joint_count + prior * probability) / (
                        context_count + prior
                    )
                loss -= math.log2(probability)
            result.append(loss / len(doc_ngrams))
    return results


def sort_and_flatten(results) -> list:
    sorted_rows = sorted(results, key=lambda row: (str(row[0]), *row[1:]))
    return [value for row in sorted_rows for value in row]


@pytest.mark.parametrize(
    ("smoothing", "sizing"),
    [
        (SmoothingConfig(), {}),
        (SmoothingConfig(order=3, prior=10), {"chunk_bytes": 20_000, "fan_out": 4}),
        (SmoothingConfig(order=1, min_count=1), {"chunk_bytes": 100_000}),
    ],
)
def test_losses_match_reference_implementation(spark, smoothing, sizing):
    rng = random.Random(8)
    rows = [
        (n, generate_text(rng, rng.randrange(60), 30 + 10 * n).title())
        for n in range(80)
    ]
    rows += make_edge_case_rows()
    target_ids = {*range(0, 80, 3), 9001, 9005, -1}
    scores_df = cross_entropy_difference(
        make_documents_df(spark, rows),
        ids(spark, [*target_ids, 3, None]),
        smoothing,
        **sizing,
    )
    actual = collect_row_counts(
        scores_df, "doc_id", "n_tokens", "target_loss", "background_loss"
    ).elements()
    assert sort_and_flatten(actual) == pytest.approx(
        sort_and_flatten(expected_losses(rows, target_ids, smoothing))
    )


def test_unlabelled_in_domain_texts_score_lowest(spark):
    rng = random.Random(9)
    in_domain_texts = (
        " ".join(f"w{(n + k) % 40:x}" for k in range(50)) for n in range(100)
    )
    rows = list(
        enumerate(
            [
                *in_domain_texts,
                *(generate_text(rng, 50, vocabulary=40) for _ in range(300)),
            ]
        )
    )
    scores_df = cross_entropy_difference(
        make_documents_df(spark, rows), ids(spark, range(50))
    )
    assert {row.doc_id for row in scores_df.orderBy("score").take(100)} == set(
        range(100)
    )


def test_handles_empty_documents_or_targets(spark):
    assert cross_entropy_difference(
        make_documents_df(spark, []), ids(spark, [1])
    ).isEmpty()
    rows = [(1, "a b"), (2, None)]
    actual = collect_row_counts(
        cross_entropy_difference(make_documents_df(spark, rows), ids(spark, [])).drop(
            "score"
        )
    )
    assert sort_and_flatten(actual) == pytest.approx(
        sort_and_flatten(expected_losses(rows, set(), SmoothingConfig()))
    )
