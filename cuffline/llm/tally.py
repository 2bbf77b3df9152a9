"""Corpus-wide aggregation for keys too numerous to shuffle as rows, such as one key per word.

The corpus is hash-partitioned into chunks of a few megabytes, one per *node*. Each node
pre-aggregates its keys, sends each key to the node that owns its hash range, and receives the
global totals. A key therefore costs one record per chunk regardless of its frequency. Records are
batched into compressed columnar messages, one per Spark row. With more than `fan_out` nodes, direct
messages would be nearly empty, so they are routed over several hops, one address digit per shuffle.

Chunk assignment depends only on the documents, not on input partitioning, so a recomputed task
sends the same records. All steps of an operator form a single plan, in which Spark shuffles the
texts once and reuses that shuffle as needed.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from cuffline.llm import arrays, columns

CHUNK_BYTES = 4 << 20
FAN_OUT = 2048
MESSAGE_SCHEMA = "node long, records long, parcel binary"

Records = dict[str, np.ndarray]
RecordLayout = Mapping[str, str]

_ADDRESS_LAYOUT = {"to": "u4", "slot": "u4"}
_REQUEST_LAYOUT = _ADDRESS_LAYOUT | {"sender": "u4", "key": "u8"}


@dataclass(frozen=True)
class ShuffleNetwork:
    """Routes messages between nodes whose ids have `hops` digits in base `radix`."""

    radix: int
    hops: int

    @classmethod
    def sized_for(
        cls, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, fan_out: int = FAN_OUT
    ) -> Self:
        """Create a network with about `chunk_bytes` of documents per node."""
        row_bytes = octet_length(columns.text()).cast("long") + 32
        num_nodes = math.ceil(
            (docs.agg(F.sum(row_bytes)).first()[0] or 1) / chunk_bytes
        )
        hops = max(math.ceil(math.log(num_nodes, fan_out)), 1)
        return cls(math.ceil(num_nodes ** (1 / hops)), hops)

    @property
    def size(self) -> int:
        return self.radix**self.hops

    def home(self) -> Column:
        """Return the id of the node that each document hashes to."""
        return pmod(columns.row_hash(), lit(self.size)).alias("node")

    def post(
        self, node_id: int, records: Records, layout: RecordLayout, hop: int = 0
    ) -> pa.Table:
        """Encode records as messages for the next hop, routing on one digit of the `to` address."""
        place_value = self.radix**hop
        digits = (records["to"] // place_value % self.radix).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        starts, counts = arrays.find_runs(digits[order])
        planes = np.concatenate(
            [
                _byte_planes(records[name][order].astype(dtype))
                for name, dtype in layout.items()
            ]
        )
        codec = pa.Codec("zstd", 1)
        payloads = [
            codec.compress(planes[:, start : start + count].tobytes(), asbytes=True)
            for start, count in zip(starts, counts)
        ]
        digit_deltas = (
            digits[order[starts]].astype(np.int64) - node_id // place_value % self.radix
        )
        payload_array = pa.array(payloads, pa.binary())
        return pa.table(
            {
                "node": node_id + digit_deltas * place_value,
                "records": counts,
                "parcel": payload_array,
            }
        )

    def deliver(self, messages: DataFrame, layout: RecordLayout) -> DataFrame:
        """Route messages from `post` through the remaining hops to their destination `node`."""
        for hop in range(1, self.hops):
            messages = messages.groupBy("node").applyInArrow(
                self._relay(layout, hop), MESSAGE_SCHEMA
            )
        return messages

    def _relay(self, layout: RecordLayout, hop: int) -> Callable[[pa.Table], pa.Table]:
        return lambda messages: self.post(
            get_node_id(messages), _decode_messages(messages, layout), layout, hop
        )


@dataclass(frozen=True)
class AggregationRound:
    """One request/response round of aggregation by key.

    `measures` maps each value to its NumPy dtype and aggregate function. Totals for keys that fail
    the `matters` predicate are returned as zeros, which compress to almost nothing.
    """

    network: ShuffleNetwork
    measures: Mapping[str, tuple[str, np.ufunc]]
    matters: Callable[[Records], np.ndarray] | None = None

    def ask(self, node_id: int, keys: np.ndarray, values: Records) -> pa.Table:
        """Build requests from a node's distinct keys (64-bit hashes) and their local values."""
        owners = (keys >> 32) * np.uint64(self.network.size) >> 32
        header = {
            "to": owners,
            "slot": np.arange(len(keys)),
            "sender": np.full(len(keys), node_id),
        }
        return self.network.post(
            node_id, header | {"key": keys} | values, self._layout(_REQUEST_LAYOUT)
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Aggregate the requests from `ask` into responses for `read`, keyed by `node`."""
        routed_requests = self.network.deliver(requests, self._layout(_REQUEST_LAYOUT))
        responses = routed_requests.groupBy("node").applyInArrow(
            lambda messages: self._total(messages), MESSAGE_SCHEMA
        )
        return self.network.deliver(responses, self._layout(_ADDRESS_LAYOUT))

    def read(self, messages: pa.Table) -> Records:
        """Decode the totals for a node's keys, in request order."""
        records = _decode_messages(messages, self._layout(_ADDRESS_LAYOUT))
        order = np.empty(len(records["slot"]), np.int64)
        order[records["slot"]] = np.arange(len(order))
        return {name: records[name][order] for name in self.measures}

    def _total(self, messages: pa.Table) -> pa.Table:
        records = _decode_messages(messages, self._layout(_REQUEST_LAYOUT))
        order = np.argsort(records["key"])
        starts, counts = arrays.find_runs(records.pop("key")[order])
        totals = {
            name: agg_func.reduceat(records.pop(name)[order], starts)
            for name, (_, agg_func) in self.measures.items()
        }
        keep_mask = self.matters(totals) if self.matters else True
        group_indices = np.empty(len(order), np.int64)
        group_indices[order] = np.repeat(np.arange(len(starts)), counts)
        responses = {
            name: (total * keep_mask)[group_indices] for name, total in totals.items()
        }
        address = {"to": records["sender"], "slot": records["slot"]}
        return self.network.post(
            get_node_id(messages), address | responses, self._layout(_ADDRESS_LAYOUT)
        )

    def _layout(self, header: RecordLayout) -> RecordLayout:
        return {**header, **{name: dtype for name, (dtype, _) in self.measures.items()}}


def get_node_id(group: pa.Table) -> int:
    return group["node"][0].as_py()


def _byte_planes(values: np.ndarray) -> np.ndarray:
    """Transpose values into one row per byte, so that sorted or small numbers compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)


def _decode_messages(messages: pa.Table, layout: RecordLayout) -> Records:
    offsets = arrays.lengths_to_offsets(
        [np.dtype(dtype).itemsize for dtype in layout.values()]
    )
    codec = pa.Codec("zstd")
    record_bytes = int(offsets[-1])
    blocks = [
        np.frombuffer(
            codec.decompress(payload.as_buffer(), record_bytes * count), "u1"
        ).reshape(record_bytes, -1)
        for count, payload in zip(messages["records"].to_pylist(), messages["parcel"])
    ] or [np.empty((record_bytes, 0), np.uint8)]
    records = {}
    for (name, dtype), start, stop in zip(layout.items(), offsets, offsets[1:]):
        planes = np.concatenate([block[start:stop] for block in blocks], axis=1)
        records[name] = np.stack(planes, axis=1).ravel().view(dtype)
    return records
