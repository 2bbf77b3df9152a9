"""Test SimHash, BK-tree search and connected components against reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from cuffline.llm import components, simhash, tiles
from cuffline.llm.bk_trees import BKForest
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.graphs import find_connected_components, min_member_id


def expected_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_pairs(values: list[int], radius: int = 4) -> list[tuple[int, int]]:
    pairs = combinations(range(len(values)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((values[a] ^ values[b]) % 2**64).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def corpus() -> tuple[list, list, dict]:
    """Return rows built by successive one-word edits, with their fingerprints and components."""
    rng, texts = random.Random(3), []
    for num_variants in (120, 30, 5, 2, 1, 1, 1):
        words = generate_text(rng, 400).split()
        for _ in range(num_variants):
            words[rng.randrange(len(words))] = generate_text(rng, 1).upper()
            texts.append(" ".join(words))
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    fingerprints = [expected_fingerprint(text) for _, text in rows]
    return (
        rows,
        fingerprints,
        find_connected_components(range(len(rows)), find_near_pairs(fingerprints)),
    )


@settings(database=None, deadline=None)
@given(st.text("aB É\t\n\x1c\u00a0", max_size=40))
def test_fingerprints_match_reference_implementation(text):
    assert simhash.compute_simhash(text.encode()) % 2**64 == expected_fingerprint(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash.compute_simhash(b"a " * 140_000) == simhash.compute_simhash(
        b"a a a a"
    )


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    values, queries = rng.integers(0, 2**14, (2, 400), np.uint64) << 50
    tree_ids = np.sort(rng.integers(0, 3, 400))
    query_tree_ids = rng.integers(0, 4, 400)
    levels = BKForest(values, tree_ids).search(queries, query_tree_ids, radius)
    match_mask = (np.bitwise_count(queries[:, None] ^ values) <= radius) & (
        query_tree_ids[:, None] == tree_ids
    )
    assert sorted(pair for level in levels for pair in zip(*level)) == list(
        zip(*np.nonzero(match_mask))
    )


@pytest.mark.parametrize(("total", "masks"), [(10**3, 5), (10**8, 15), (10**10, 35)])
def test_any_four_bit_flips_leave_at_least_one_bucket_key_unchanged(total, masks):
    rng = random.Random(total)
    bucket_masks = simhash.bucket_masks(total, 4)
    assert len(bucket_masks) == masks
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped_bits == 0 for mask in bucket_masks)


def test_skewed_bucket_is_split_into_small_tiles(spark):
    tiled_df = tiles.replicate_to_tiles(
        spark.range(2000).selectExpr("0 AS bucket", "id AS node"), shard_size=100
    )
    tile_sizes = collect_row_counts(tiled_df, *tiles.TILE_KEYS)
    assert len(tile_sizes) == 20 * 21 // 2
    assert max(tile_sizes.values()) < 280


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(-5000, 5000), 900)
    edges = [
        *pairwise(nodes[:60]),
        *pairwise(sorted(nodes[60:120])),
        (nodes[0], nodes[0]),
    ]
    edges += [(max(nodes[120:600]), node) for node in nodes[120:600]]
    edges += [tuple(rng.sample(nodes[600:], 2)) for _ in range(200)]
    roots_df = components.roots(
        spark.createDataFrame(edges, components.EDGE_SCHEMA), links_per_task=250
    )
    component_by_node = find_connected_components(nodes, edges)
    assert collect_row_counts(roots_df) == Counter(
        (n, min(component_by_node[n])) for n in nodes if n != min(component_by_node[n])
    )


@pytest.mark.parametrize("tree_size", [simhash.TREE_SIZE, 3])
def test_components_match_all_pairs_search(spark, corpus, tree_size):
    rows, fingerprints, component_by_node = corpus
    actual = collect_row_counts(
        simhash.find_near_duplicates(
            make_documents_df(spark, rows), tree_size=tree_size
        )
    )
    assert max(map(len, component_by_node.values())) > 5
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual.elements()
    ) == Counter(
        (row[0], fingerprints[n], min_member_id(rows, component_by_node[n]))
        for n, row in enumerate(rows)
    )


def test_drop_near_duplicates_keeps_one_original_row_per_component(spark, corpus):
    rows, _, component_by_node = corpus
    docs_df = make_documents_df(spark, rows)
    actual = collect_row_counts(simhash.drop_near_duplicates(docs_df))
    assert actual <= collect_row_counts(docs_df)
    assert Counter(row[0] for row in actual.elements()) == Counter(
        min_member_id(rows, members)
        for n, members in component_by_node.items()
        if n == members[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).isEmpty()
