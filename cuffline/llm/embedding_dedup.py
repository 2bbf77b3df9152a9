"""Near-duplicate detection for embeddings, prefiltered by binary codes of a random rotation.

Each vector is quantized to a binary code and a correction factor (see `rotation_codes`). Candidate
generation shuffles only the codes and quantized queries. When the confidence bound of a similarity
estimate reaches the threshold, the two full vectors are joined in and their cosine similarity is
recomputed in double precision. Only this exact value creates an edge.

Codes are compared with queries in the same cell, a bucket of random-hyperplane locality-sensitive
hashing (LSH). The number of hyperplanes grows with the row count. Enough independent layers (hash
tables) are used that a pair exactly at the threshold is missed with probability at most `miss`,
regardless of the data. More similar pairs have a far lower false negative rate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id, posexplode

from cuffline.llm import arrays, components, tiles
from cuffline.llm.rotation_codes import Quantizer
from cuffline.llm.union_find import UnionFind
from cuffline.storage import pin

SIMILARITY_THRESHOLD = 0.9
MISS_PROBABILITY = 0.001
CELL_SIZE = 1500

_QUANTIZED_SCHEMA = (
    "node long, dimension int, code binary, factor float, levels binary, step float, "
    "cells array<int>"
)
_QUERY_BATCH_SIZE = 256


def find_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    miss: float = MISS_PROBABILITY,
    cell_size: int = CELL_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if the cosine similarity of their `embedding` values is at least
    `threshold`. `n_links` counts directly linked rows. `component_id` is the minimum id in the
    connected component, and the row with that id is kept. Vectors that are null, empty or zero, or
    contain a null or non-finite element, are never linked, nor are vectors of different dimensions.
    Identical vectors, including those of duplicate rows, are always linked and are deduplicated
    before the search. `component_id` is null only if every id in the component is null. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    vectors_df = embeddings.selectExpr(
        "bigint(vec_id)", "CAST(embedding AS array<double>) AS vector"
    )
    is_valid = expr(
        "(exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))) IS TRUE"
    )
    distinct_df = pin(
        vectors_df.where(is_valid)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    index = _Index.sized_for(distinct_df.count(), threshold, miss, cell_size, seed)
    edges_df = pin(_find_similarity_edges(distinct_df, index, 2 * cell_size))
    degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    singletons_df = distinct_df.where("copies = 1").selectExpr(
        "node", "copies", "id AS vec_id"
    )
    duplicates_df = vectors_df.join(
        pin(distinct_df.where("copies > 1")), "vector"
    ).select(*singletons_df.columns)
    labeled_df = (
        singletons_df.union(duplicates_df)
        .join(components.label(distinct_df.select("node", "id"), edges_df), "node")
        .join(pin(degrees_df), "node", "left")
        .selectExpr(
            "vec_id", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
        )
    )
    invalid_df = vectors_df.where(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return labeled_df.union(invalid_df).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _find_similarity_edges(
    distinct_df: DataFrame, index: "_Index", shard_size: int
) -> DataFrame:
    """Return each tile's linked nodes with their tile-local `links` count and root (`parent`)."""
    encoded_df = pin(
        distinct_df.select("node", "vector").mapInArrow(
            lambda batches: index.encode(batches), _QUANTIZED_SCHEMA
        )
    )
    bucketed_df = encoded_df.select(
        "*", posexplode("cells").alias("layer", "cell")
    ).selectExpr(
        "* EXCEPT (dimension, cells, layer, cell)",
        "struct(dimension, layer, cell) AS bucket",
        "slice(cells, 1, layer) AS earlier_cells",
    )
    tiled_df = tiles.replicate_to_tiles(bucketed_df, shard_size)
    return (
        tiled_df.groupBy(*tiles.TILE_KEYS)
        .applyInArrow(lambda tile: index.screen(tile), tiled_df.schema)
        .join(distinct_df.drop("id"), "node")
        .groupBy(*tiles.TILE_KEYS)
        .applyInArrow(
            lambda tile: index.recompute(tile), f"{components.EDGE_SCHEMA}, links long"
        )
    )


@dataclass
class _Index:
    threshold: float
    deviations: float
    planes: int
    layers: int
    seed: int

    def __post_init__(self) -> None:
        self._quantizers: dict[int, Quantizer] = {}

    @classmethod
    def sized_for(
        cls, total: int, threshold: float, miss: float, cell_size: int, seed: int
    ) -> Self:
        """Size the index, allocating 99.9% of `miss` to LSH and 0.1% to the confidence bound."""
        num_planes = math.ceil(math.log2(max(total / cell_size, 2)))
        collision_prob = (1 - math.acos(threshold) / math.pi) ** num_planes
        num_layers = math.ceil(math.log(0.999 * miss) / math.log1p(-collision_prob))
        return cls(
            threshold, -NormalDist().inv_cdf(0.001 * miss), num_planes, num_layers, seed
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = pc.list_value_length(batch["vector"]).to_numpy()
            for dimension in np.unique(dimensions).tolist():
                rows = batch.filter(dimensions == dimension)
                vectors, norms = _scale_vectors(rows["vector"])
                unit_vectors = vectors / norms[:, None]
                quantizer = self._quantizer(dimension)
                (codes, factors), (levels, steps) = quantizer.encode(
                    unit_vectors
                ), quantizer.round(unit_vectors)
                offsets = np.arange(len(rows) + 1)
                yield pa.record_batch(
                    {
                        "node": rows["node"],
                        "dimension": np.full(len(rows), dimension, np.int32),
                        "code": arrays.to_binary(
                            codes.ravel(), offsets * codes.shape[1]
                        ),
                        "factor": factors.astype(np.float32),
                        "levels": arrays.to_binary(
                            levels.ravel(), offsets * levels.shape[1]
                        ),
                        "step": steps.astype(np.float32),
                        "cells": pa.ListArray.from_arrays(
                            offsets * self.layers, self._cells(unit_vectors)
                        ),
                    }
                )

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that appear in at least one candidate pair."""
        is_candidate = np.zeros(len(tile), bool)
        for left, right, pair_mask in self._candidates(tile):
            is_candidate[left[pair_mask.any(axis=1)]] = is_candidate[
                right[pair_mask.any(axis=0)]
            ] = True
        return tile.filter(is_candidate)

    def recompute(self, tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        vectors, norms = _scale_vectors(tile["vector"])
        union_find = UnionFind(len(tile))
        degrees = np.zeros(len(tile), np.int64)
        for left, right, pair_mask in self._candidates(tile):
            similarities = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            rows, cols = np.nonzero(pair_mask & (similarities >= self.threshold))
            left, right = left[rows], right[cols]
            union_find.link(left, right)
            np.add.at(degrees, left, copy_counts[right])
            np.add.at(degrees, right, copy_counts[left])
        edges = pa.table(
            {"node": nodes, "parent": nodes[union_find.roots], "links": degrees}
        )
        return edges.filter(degrees > 0)

    def _candidates(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query row indices, code row indices, and a mask of candidate pairs.

        To avoid double counting, a pair is only included in the first layer where it shares a cell.
        """
        bucket, low, high = (
            tile[name][0].as_py() for name in ("bucket", "low", "high")
        )
        order = np.argsort(tile["node"].to_numpy())
        code_indices, query_indices = (
            order[tile["shard"].to_numpy()[order] == shard] for shard in (low, high)
        )
        quantizer = self._quantizer(bucket["dimension"])
        earlier_cells = _lists_to_matrix(tile["earlier_cells"])
        factors = tile["factor"].to_numpy()[code_indices]
        steps = tile["step"].to_numpy()
        estimators = quantizer.estimators(
            _binary_to_matrix(tile["code"])[code_indices], factors
        )
        queries = quantizer.queries(_binary_to_matrix(tile["levels"]), steps)
        margins = self.deviations * quantizer.spread(
            factors, self.threshold, steps.max()
        )

        for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
            batch_indices = query_indices[start : start + _QUERY_BATCH_SIZE]
            num_codes = start + len(batch_indices) if low == high else len(code_indices)
            pair_mask = (
                queries[batch_indices] @ estimators[:num_codes].T
                >= self.threshold - margins[:num_codes]
            )
            if low == high:
                pair_mask[:, start:] &= np.tri(len(batch_indices), k=-1, dtype=bool)
            rows = pair_mask.any(axis=1)
            cols = pair_mask.any(axis=0)
            left = batch_indices[rows]
            right = code_indices[:num_codes][cols]
            pair_mask = pair_mask[rows][:, cols]
            for cells in earlier_cells.T:
                pair_mask &= cells[left, None] != cells[right]
            yield left, right, pair_mask

    def _cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's LSH cell id per layer, using one sign bit per hyperplane."""
        rng = np.random.default_rng([self.seed, 1])
        sign_bits = (
            unit_vectors
            @ rng.standard_normal((unit_vectors.shape[1], self.layers * self.planes))
            > 0
        )
        return sign_bits.reshape(-1, self.planes) @ (
            1 << np.arange(self.planes, dtype=np.int32)
        )

    def _quantizer(self, dimension: int) -> Quantizer:
        if dimension not in self._quantizers:
            self._quantizers[dimension] = Quantizer(dimension, self.seed)
        return self._quantizers[dimension]


def _binary_to_matrix(items: pa.ChunkedArray) -> np.ndarray:
    return arrays.from_binary(items)[0].reshape(len(items), -1)


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _scale_vectors(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms, scaled exactly by powers of two so squares can't overflow."""
    vectors = _lists_to_matrix(lists)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)
