"""Near-duplicate detection using SimHash fingerprints and BK-trees.

Fingerprints within Hamming distance `radius` match in at least `m` of any `radius + m` bit blocks.
Distinct fingerprints are bucketed by each combination of `m` blocks, so every matching pair shares
at least one bucket. Each bucket is split into shards of bounded size, each shard is indexed by a
BK-tree, and each tree is replicated to the shards of its bucket, whose fingerprints query it. The
total size of the trees grows with the corpus, so they are distributed through the shuffle. Only the
fingerprints are shuffled; the receiving task builds the tree.

The search is exact. Tasks return spanning edges rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from cuffline.llm import arrays, columns, components
from cuffline.llm.bk_trees import BKForest
from cuffline.llm.tiles import TILE_KEYS, replicate_to_tiles
from cuffline.llm.union_find import UnionFind
from cuffline.storage import pin

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42
TREE_SIZE = 2048

_TARGET_BUCKET_SIZE = 128
_ROWS_PER_FOREST = 20_000
_QUERY_BATCH_SIZE = 512
_SHINGLE_BATCH_SIZE = 2**16 - 1


def find_near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's minimum id).

    Fingerprints are connected if they differ in at most `radius` bits. Text is never truncated. Null
    text or text with no words has fingerprint zero and is matched normally. Duplicate rows each get
    a result. `component_id` is null only if all ids in the component are null. Other columns are
    ignored, and empty input returns no rows. `tree_size` affects task sizing but not the result.
    """
    components_df = _assign_components(docs, shingle, radius, tree_size)
    return components_df.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each `find_near_duplicates` component.

    Ties on id are broken deterministically, so exactly one row per component is retained.
    """
    representatives_df = pin(
        _assign_components(docs, shingle, radius, tree_size)
        .where("doc_id <=> component_id")
        .groupBy("root", struct("key", "doc_id").alias("name"))
        .count()
        .groupBy("root")
        .agg(F.min(struct("name", "count")).alias("keeper"))
        .select("keeper.*")
    )
    join_key = struct(columns.row_hash(), columns.doc_id()).alias("name")
    keyed_df = docs.select(join_key, columns.row_struct())
    deduplicated_df = (
        keyed_df.join(pin(representatives_df.where("count > 1")), "name", "left_semi")
        .groupBy("name")
        .agg(min_by("row", columns.tie_breaker()).alias("row"))
    )
    unique_df = keyed_df.join(
        representatives_df.where("count = 1"), "name", "left_semi"
    )
    return unique_df.union(deduplicated_df).select("row.*")


def compute_simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    A shingle is `shingle` consecutive words (all words if fewer), ASCII-lowercased and space-joined.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_hamming_edges(
    nodes: DataFrame, radius: int = MAX_HAMMING_DISTANCE, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return edges between distinct `node`s with the same connectivity as all pairs within `radius`."""
    num_nodes = nodes.count()
    masks = bucket_masks(num_nodes, radius)
    buckets = (xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks)
    bucketed_df = nodes.select("node", explode(array(*buckets)).alias("bucket"))
    bucketed_df = pin(replicate_to_tiles(bucketed_df, tree_size))
    num_forests = bucketed_df.count() // _ROWS_PER_FOREST + 1
    return (
        bucketed_df.withColumn("forest", pmod(xxhash64(*TILE_KEYS), lit(num_forests)))
        .groupBy("forest")
        .applyInArrow(
            lambda group: _search_tiles(group, radius), components.EDGE_SCHEMA
        )
    )


def bucket_masks(num_values: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two values within `radius` match under at least one.

    Uses the fewest masks that meet the target bucket size for `num_values` random values.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    num_matching = next(
        m
        for m in count(1)
        if num_values <= _TARGET_BUCKET_SIZE * 2 ** (64 * m / (radius + m))
    )
    num_blocks = radius + num_matching
    blocks = [
        sum(1 << bit for bit in range(block_idx, 64, num_blocks))
        for block_idx in range(num_blocks)
    ]
    return [
        (sum(selected) + 2**63) % 2**64 - 2**63
        for selected in combinations(blocks, num_matching)
    ]


def _assign_components(
    docs: DataFrame, shingle: int, radius: int, tree_size: int
) -> DataFrame:
    texts_df = docs.select(columns.doc_id(), columns.row_hash(), columns.text_bytes())
    schema = "doc_id long, key long, node long"
    fingerprints_df = pin(
        texts_df.mapInArrow(partial(_fingerprint_batches, shingle), schema)
    )
    nodes_df = pin(fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("id")))
    return fingerprints_df.join(
        components.label(nodes_df, find_hamming_edges(nodes_df, radius, tree_size)),
        "node",
    )


def _fingerprint_batches(
    shingle: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            compute_simhash(text.as_py(), shingle) for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "node", pa.array(fingerprints, pa.int64())
        )


def _search_tiles(rows: pa.Table, radius: int) -> pa.Table:
    """For each tile, build a BK-tree from the `low` shard and query it with the `high` shard."""
    rows = rows.sort_by([(name, "ascending") for name in (*TILE_KEYS, "node")])
    bucket, low, high, shard, nodes = (
        rows[c].to_numpy() for c in (*TILE_KEYS, "shard", "node")
    )
    tile = np.repeat(*arrays.find_runs(bucket, low, high))
    fingerprints = nodes.view(np.uint64)
    tree_rows = np.flatnonzero(shard == low)
    query_rows = np.flatnonzero(shard == high)
    forest = BKForest(fingerprints[tree_rows], tile[tree_rows])
    union_find = UnionFind(len(rows))
    for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
        batch = query_rows[start : start + _QUERY_BATCH_SIZE]
        for query_idx, match_idx in forest.search(
            fingerprints[batch], tile[batch], radius
        ):
            union_find.link(batch[query_idx], tree_rows[match_idx])
    return union_find.stars(nodes)
