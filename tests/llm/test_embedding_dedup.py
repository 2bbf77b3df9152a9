"""Test the quantized similarity search against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from cuffline.llm.embedding_dedup import find_similar_embeddings
from cuffline.llm.rotation_codes import Quantizer
from tests.llm.corpora import collect_row_counts, add_conflicting_columns
from tests.llm.graphs import find_connected_components


def make_embeddings_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector, sample a random unit vector with exactly this cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("dimension", [10, 64, 200])
def test_estimates_are_unbiased_with_expected_standard_deviation(dimension):
    base_vector = np.eye(dimension)[:1]
    query = sample_vectors_at_cosine(np.random.default_rng(0), base_vector, 0.9)
    errors = []
    for seed in range(150):
        quantizer = Quantizer(dimension, seed)
        (codes, factors), (levels, steps) = quantizer.encode(
            base_vector
        ), quantizer.round(query)
        estimate = (
            quantizer.queries(levels, steps) @ quantizer.estimators(codes, factors).T
        )
        errors.append(
            ((estimate - 0.9) / quantizer.spread(factors, 0.9, steps[0])).item()
        )
    assert abs(np.mean(errors)) < 0.25
    assert 0.8 < np.std(errors) < 1.2


def test_high_recall_at_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((2000, 64)))
    neighbors = [
        sample_vectors_at_cosine(rng, base_vectors[:1500], 0.9 + 1e-9),
        sample_vectors_at_cosine(rng, base_vectors[1500:], 0.9 - 1e-9),
    ]
    rows = list(enumerate(np.concatenate([base_vectors, *neighbors]).tolist()))
    actual = collect_row_counts(
        find_similar_embeddings(make_embeddings_df(spark, rows), cell_size=300)
    )
    matched = {
        (vec_id, degree, component_id)
        for vec_id, degree, component_id, _ in actual
        if degree
    }
    assert matched <= {(n + offset, 1, n) for n in range(1500) for offset in (0, 2000)}
    assert len(matched) / 3000 >= 0.99


def test_dense_cluster_spanning_many_tiles_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((200, 32)))
    cluster = sample_vectors_at_cosine(
        rng, np.repeat(base_vectors[:1], 150, axis=0), 0.95
    )
    chain = [base_vectors[1]]
    for _ in range(12):
        chain.append(sample_vectors_at_cosine(rng, chain[-1], 0.93))
    vectors = rng.permutation(
        np.concatenate([base_vectors, cluster, cluster[:20], 3 * cluster[:5], chain])
    )
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    assert collect_row_counts(
        find_similar_embeddings(embeddings, miss=1e-7, cell_size=50)
    ) == Counter(
        (n, int(adjacency[n].sum()), min(components[n]), n == min(components[n]))
        for n in range(len(vectors))
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *((20, [1e300, 1e299]), (21, [1e-300, 0.0]), (22, [1.0, 0.0, 0.0])),
        *((23, [0.0, 1.0]), (23, [0.0, 1.0]), (None, [0.0, 2.0]), (None, [-1.0, 0.0])),
    ]
    assert collect_row_counts(
        find_similar_embeddings(make_embeddings_df(spark, rows))
    ) == Counter(
        [
            *((n, 0, n, True) for n in range(len(invalid_vectors))),
            *((20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)),
            *(
                (23, 2, 23, True),
                (23, 2, 23, True),
                (None, 2, 23, False),
                (None, 0, None, True),
            ),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_embeddings(make_embeddings_df(spark, [])).isEmpty()
