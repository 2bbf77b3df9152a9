"""Cost-balanced packing of documents into training sequences.

With attention confined to each piece, a piece of `n` tokens costs `n + n**2 / attention_parity`.
Pieces in a pool are processed longest first, and each is assigned to the lowest-cost sequence with
enough remaining capacity, so that the sequences of a training step have similar compute times.

A pool is a few million consecutive tokens from one partition. Packing therefore needs no shuffle,
holds one pool in memory at a time, and preserves input order across pools.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    spark_partition_id,
    struct,
    when,
)

from cuffline.llm import arrays, columns
from cuffline.llm.tokens import Encoder

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, shard long, sequence_id long, "
    "offset long, cost double, ids binary"
)


class Placement(NamedTuple):
    sequence: int
    offset: int
    document: int
    start: int
    length: int


@dataclass(frozen=True)
class Packer:
    """Greedy, cost-balanced sequence packer.

    `attention_parity` is the length at which attention costs as much as the linear layers, about
    six times the model's hidden size. A piece that fits in no sequence is split to fill the largest
    gap. If that gap is smaller than `smallest_gap`, the piece starts a new sequence instead.
    """

    capacity: int = 1024
    end_id: int = 0
    attention_parity: float = 6 * 768
    smallest_gap: int = 8
    pool_tokens: int = 2_000_000

    def cost(self, length):
        return length + length**2 / self.attention_parity

    def place(self, lengths: Sequence[int]) -> list[Placement]:
        """Return piece placements for the given document lengths, sorted by sequence and offset."""
        pieces = [
            (-min(self.capacity, length - start), doc_idx, start)
            for doc_idx, length in enumerate(lengths)
            for start in range(0, length, self.capacity)
        ]
        heapq.heapify(pieces)
        num_sequences = math.ceil(sum(lengths) / self.capacity)
        # Piece lengths never increase, so a sequence stays a candidate until a piece is added to it.
        candidates = [
            (0.0, sequence, self.capacity) for sequence in range(num_sequences)
        ]
        too_full, placements = [], []
        while pieces:
            neg_length, doc_idx, start = heapq.heappop(pieces)
            length = -neg_length
            while too_full and -too_full[0][0] >= length:
                heapq.heappush(candidates, heapq.heappop(too_full)[1])
            if candidates:
                cost, sequence, remaining = heapq.heappop(candidates)
            elif -too_full[0][0] >= max(self.smallest_gap, 1):
                cost, sequence, remaining = heapq.heappop(too_full)[1]
                heapq.heappush(pieces, (remaining - length, doc_idx, start + remaining))
                length = remaining
            else:
                cost, sequence, remaining = 0.0, num_sequences, self.capacity
                num_sequences += 1
            placements.append(
                Placement(sequence, self.capacity - remaining, doc_idx, start, length)
            )
            remaining -= length
            heapq.heappush(
                too_full, (-remaining, (cost + self.cost(length), sequence, remaining))
            )
        return sorted(placements)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    packer: Packer = Packer(),
    shard: Column | None = None,
) -> DataFrame:
    """Tokenize each document, append the packer's `end_id`, and return one row per packed piece.

    Each row has `doc_id`, the piece's `start` and `length` within the document's `doc_tokens`, its
    `sequence_id` and `offset` in that sequence, its `cost`, and its `ids` as little-endian 32-bit
    integers. Sequence ids are unique and increasing within a partition, but not consecutive. Rows
    with different values of the optional numeric `shard` column never share a sequence.

    Null or empty text yields only `end_id`, and long text is split into as many pieces as needed.
    Rows are not deduplicated. Pieces of equal length are placed in input order. Other columns are
    ignored, and empty input returns no rows.
    """
    input_df = docs.select(
        spark_partition_id().alias("partition"),
        (lit(0) if shard is None else shard).cast("long").alias("shard"),
        columns.doc_id(),
        columns.text_bytes(),
    )
    return input_df.mapInArrow(
        lambda batches: _pack_partition(batches, encoder, packer), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = Packer.capacity, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `shard`, `sequence_id`, piece `lengths`, `cost` and `ids`.

    The ids are padded to `capacity` unless the token count is already a power of two.
    """
    sequences_df = pieces.groupBy("shard", "sequence_id").agg(
        array_sort(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
        F.sum("length").alias("tokens"),
        F.sum("cost").alias("cost"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(capacity).cast("int")
    )
    padded_ids = rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias(
        "ids"
    )
    lengths = col("pieces.length").alias("lengths")
    return sequences_df.select("shard", "sequence_id", lengths, "cost", padded_ids)


class _Document(NamedTuple):
    partition: int
    shard: int | None
    doc_id: int | None
    ids: np.ndarray


def _pack_partition(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, packer: Packer
) -> Iterator[pa.RecordBatch]:
    end_token = np.array([packer.end_id], np.uint32)
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    documents = (
        _Document(*metadata, np.append(encoder.encode(text), end_token))
        for *metadata, text in rows
    )
    num_sequences = 0
    for pool in _iter_document_pools(documents, packer.pool_tokens):
        doc_lengths = [len(document.ids) for document in pool]
        placements = packer.place(doc_lengths)
        ids = np.concatenate(
            [pool[p.document].ids[p.start : p.start + p.length] for p in placements]
        )
        sequence, offset, doc_idx, start, length = np.array(placements).T
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    [document.doc_id for document in pool], pa.int64()
                ).take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": np.array(doc_lengths)[doc_idx],
                "shard": pa.repeat(
                    pa.scalar(pool[0].shard, pa.int64()), len(placements)
                ),
                "sequence_id": (pool[0].partition << 32) + num_sequences + sequence,
                "offset": offset,
                "cost": packer.cost(length),
                "ids": arrays.to_binary(
                    ids.astype("<u4", copy=False), arrays.lengths_to_offsets(length)
                ),
            }
        )
        num_sequences += placements[-1].sequence + 1


def _iter_document_pools(
    documents: Iterable[_Document], pool_tokens: int
) -> Iterator[list[_Document]]:
    for _, shard_documents in groupby(documents, lambda document: document.shard):
        pool, token_count = [], 0
        for document in shard_documents:
            pool.append(document)
            token_count += len(document.ids)
            if token_count >= pool_tokens:
                yield pool
                pool, token_count = [], 0
        if pool:
            yield pool
