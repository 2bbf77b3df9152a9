"""Group candidate duplicate passages into small blocks and remove the duplicate spans.

Both substring operators search for identical windows of words or bytes using an index that must fit
in one task. This module keeps that search exact for a corpus of any size:

1. A window's *anchor* is its minimizer, the n-gram with the smallest hash, so identical windows
   have identical anchors. Anchors are counted across the corpus. Windows with a unique anchor, the
   bulk of most corpora, are pruned from the search.
2. Each remaining anchor has a leader, one document region that contains it, which determines its
   block. This co-locates identical windows and shuffles a long duplicate as a few passages rather
   than window by window.
3. An anchor with more than `crowd` occurrences is a hot key and is salted across several blocks.
   Windows left unresolved in those blocks are repartitioned by full content for a second pass.

Hashes are used only to assign blocks. Within a block, windows are compared by content.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cuffline.llm import arrays, columns, tally
from cuffline.llm.units import Bytes

HOT_KEY_THRESHOLD = 1024

# Windows are hashed in slices that fit in a core's cache.
_SLICE_SIZE = 1 << 15
_NO_ANCHOR = np.uint64(2**64 - 1)
_MAX_DOC_ID = 2**63 - 1

# A row represents `windows` consecutive windows from each offset in `starts` in one document.
# `text` holds their content while they are unresolved, and is null for confirmed duplicates.
_DOCUMENT_KEY_COLUMNS = ["node", "key", "doc_id"]
_PASSAGE_SCHEMA = (
    "node long, key long, doc_id long, block long, starts array<long>, windows long, "
    "salted boolean, text binary"
)
_RESULT_SCHEMA_PREFIX = "doc_id long, units long, removed long, spans array<struct<start: long, stop: long>>, "
_RESULT_SCHEMA_PREFIX += "kept binary"


class WindowFlags(NamedTuple):
    """Masks over a block's window start positions. `repeated` marks windows to remove, and
    `unsettled` marks those that still need comparing with any other blocks sharing their anchor.
    """

    repeated: np.ndarray
    unsettled: np.ndarray


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a duplicate span search. Lengths are measured in `units`.

    `judge` is called with a block's passages, their document ids and the window length.
    """

    units: type[Bytes]
    judge: Callable[[Bytes, np.ndarray, int], WindowFlags]
    window: int
    anchor: int
    stretch: int
    within_document: bool
    blocks_per_chunk: int
    crowd: int = HOT_KEY_THRESHOLD


def remove_duplicate_spans(
    docs: DataFrame, config: SearchConfig, **sizing: int
) -> DataFrame:
    """Return each row's `doc_id`, total (`units`) and `removed` unit counts, maximal removed
    `spans`, and `kept` text. `sizing` is passed to `tally.ShuffleNetwork.sized_for`."""
    if not 1 <= config.anchor <= config.window:
        raise ValueError("a window must have at least one unit, and hold its anchor")
    network = tally.ShuffleNetwork.sized_for(docs, **sizing)
    tasks = _DedupTasks(config, network)

    def group_by_node():
        fields = (
            network.home(),
            columns.row_hash(),
            columns.doc_id(),
            columns.text_bytes(),
        )
        return docs.select(*fields).groupBy("node")

    requests_df = group_by_node().applyInArrow(
        lambda chunk: tasks.announce(chunk), tally.MESSAGE_SCHEMA
    )
    passages_df = (
        group_by_node()
        .cogroup(tasks.anchors.answer(requests_df).groupBy("node"))
        .applyInArrow(
            lambda chunk, responses: tasks.dispatch(chunk, responses), _PASSAGE_SCHEMA
        )
    )
    for _ in ("by anchor", "by window"):
        passages_df = passages_df.groupBy("block").applyInArrow(
            lambda rows: tasks.compare(rows), _PASSAGE_SCHEMA
        )
    return (
        group_by_node()
        .cogroup(
            passages_df.select(*_DOCUMENT_KEY_COLUMNS, "starts", "windows").groupBy(
                "node"
            )
        )
        .applyInArrow(
            lambda chunk, duplicates: tasks.cut(chunk, duplicates),
            _RESULT_SCHEMA_PREFIX,
        )
    )


class _Segments(NamedTuple):
    """Runs of windows sharing one anchor occurrence. `label` identifies its document region."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    label: np.ndarray


class _DedupTasks:
    """Executor-side deduplication steps, defined in execution order."""

    def __init__(self, config: SearchConfig, network: tally.ShuffleNetwork) -> None:
        self.search = config
        self.blocks = np.uint64(network.size * config.blocks_per_chunk)
        aggregations = {
            "leader": ("u4", np.minimum),
            "count": ("u8", np.add),
            "rivals": ("u4", np.add),
        }
        self.anchors = tally.AggregationRound(
            network, aggregations, lambda totals: totals["rivals"] > 1
        )
        # Colliding anchors only share a block, so 30 hash bits per owner node are enough.
        self._spare_bits = max(34 - network.size.bit_length(), 0)

    def announce(self, chunk: pa.Table) -> pa.Table:
        segments = self._segments(chunk, self.search.units(chunk["text"]))
        order = np.argsort(segments.anchor)
        starts, counts = arrays.find_runs(segments.anchor[order])
        if self.search.within_document:
            is_repeated = counts > 1
        else:
            rows = segments.row[order]
            is_repeated = np.minimum.reduceat(rows, starts) < np.maximum.reduceat(
                rows, starts
            )
        leaders = np.minimum.reduceat(segments.label[order], starts)
        values = {"leader": leaders, "count": counts, "rivals": 1 + is_repeated}
        return self.anchors.ask(
            tally.get_node_id(chunk), segments.anchor[order[starts]], values
        )

    def dispatch(self, chunk: pa.Table, responses: pa.Table) -> pa.Table:
        units = self.search.units(chunk["text"])
        segments = self._segments(chunk, units)
        totals = self.anchors.read(responses)
        anchor_idx = np.unique(segments.anchor, return_inverse=True)[1]
        is_candidate = totals["rivals"][anchor_idx] > 1
        anchor_idx = anchor_idx[is_candidate]
        row, start, windows, _, label = (column[is_candidate] for column in segments)

        # Round up to a power of two so that adjacent anchors with similar counts share a salt count.
        skew_factors = np.maximum(totals["count"][anchor_idx] / self.search.crowd, 1)
        num_salts = np.exp2(np.ceil(np.log2(skew_factors))).astype(np.uint64)
        salt = arrays.mix64(label.astype(np.uint64)) % num_salts
        block = arrays.mix64(salt << 32 | totals["leader"][anchor_idx]) % self.blocks

        skipped = start - arrays.lengths_to_offsets(windows)[:-1]
        run_starts, _ = arrays.find_runs(row, label, block, num_salts > 1, skipped)
        row = row[run_starts]
        start = start[run_starts]
        windows = np.add.reduceat(windows, run_starts)
        return _build_passage_table(
            _get_document_keys(chunk).take(row),
            block[run_starts],
            _to_singleton_lists(start - units.bounds[row]),
            windows,
            units.excerpts(start, start + windows + self.search.window - 1),
            num_salts[run_starts] > 1,
        )

    def compare(self, rows: pa.Table) -> pa.Table:
        is_resolved = rows["text"].is_null()
        block = rows.filter(pc.invert(is_resolved))
        if not len(block):
            return rows
        first_start = pc.list_element(block["starts"], 0).to_numpy()
        order = np.lexsort((first_start, block["key"].to_numpy()))
        block = block.take(order)
        first_start = first_start[order]
        units = self.search.units(block["text"])
        flags = self.search.judge(units, block["doc_id"].to_numpy(), self.search.window)
        is_salted = np.repeat(block["salted"].to_numpy(), np.diff(units.bounds))
        unresolved = np.flatnonzero(flags.unsettled & is_salted)
        results = (
            rows.filter(is_resolved),
            self._report(block, units, np.flatnonzero(flags.repeated)),
            self._forward(block, units, first_start, unresolved),
        )
        return pa.concat_tables(table.cast(rows.schema) for table in results)

    def cut(self, chunk: pa.Table, duplicates: pa.Table) -> pa.Table:
        units = self.search.units(chunk["text"])
        source = duplicates.drop_columns("starts").take(
            pc.list_parent_indices(duplicates["starts"])
        )
        matches = source.append_column("start", pc.list_flatten(duplicates["starts"]))
        row_lookup = _get_document_keys(chunk).append_column(
            "row", [np.arange(len(chunk))]
        )
        matches = matches.group_by(matches.column_names, use_threads=False).aggregate(
            []
        )
        matches = matches.join(
            row_lookup, _DOCUMENT_KEY_COLUMNS, join_type="inner", use_threads=False
        )

        # Leave a gap between documents so that their spans do not merge.
        padded_bounds = units.bounds + np.arange(len(units.bounds))
        starts = padded_bounds[matches["row"].to_numpy()] + matches["start"].to_numpy()
        stops = starts + matches["windows"].to_numpy() + self.search.window - 1
        starts, stops = arrays.merge_ranges(starts, stops)
        row = arrays.find_parent_indices(padded_bounds, starts)
        span_bounds = np.searchsorted(starts, padded_bounds)
        removed_offsets = arrays.lengths_to_offsets(stops - starts)[span_bounds]
        keep_mask = ~arrays.ranges_to_mask(len(units), starts - row, stops - row)
        endpoints = [starts - padded_bounds[row], stops - padded_bounds[row]]
        spans = pa.StructArray.from_arrays(endpoints, ["start", "stop"])
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "units": np.diff(units.bounds),
                "removed": np.diff(removed_offsets),
                "spans": pa.ListArray.from_arrays(span_bounds, spans),
                "kept": units.rebuild(keep_mask, units.bounds - removed_offsets),
            }
        )

    def _segments(self, chunk: pa.Table, units: Bytes) -> _Segments:
        window = self.search.window
        anchor = self.search.anchor
        unit_hashes = units.hashes()
        is_window_start = units.begins_window(window)
        slice_results = [(*np.empty((3, 0), np.int64), np.empty(0, np.uint64))]
        for offset in range(0, len(units) - window + 1, _SLICE_SIZE):
            hashes = arrays.rolling_hashes(
                unit_hashes[offset : offset + _SLICE_SIZE + window - 1], anchor
            )
            sort_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
            minimizers = arrays.sliding_min(sort_keys, window - anchor + 1)
            minimizers[~is_window_start[offset : offset + len(minimizers)]] = _NO_ANCHOR
            starts, counts = arrays.find_runs(minimizers)
            has_anchor = minimizers[starts] != _NO_ANCHOR
            positions = (
                minimizers[starts[has_anchor]].astype(np.uint32).astype(np.int64)
            )
            slice_results.append(
                (
                    starts[has_anchor] + offset,
                    counts[has_anchor],
                    positions + offset,
                    hashes[positions],
                )
            )
        starts, counts, positions, hashes = map(np.concatenate, zip(*slice_results))
        run_starts, _ = arrays.find_runs(positions)
        positions = positions[run_starts]
        row = np.repeat(
            np.arange(len(chunk)), np.diff(np.searchsorted(positions, units.bounds))
        )
        region_idx = (positions - units.bounds[row]) // self.search.stretch
        labels = ((chunk["key"].to_numpy() >> 32)[row] + region_idx).astype(np.uint32)
        anchors = (
            arrays.mix64(hashes[run_starts]) >> self._spare_bits << self._spare_bits
        )
        return _Segments(
            row,
            starts[run_starts],
            np.add.reduceat(counts, run_starts),
            anchors,
            labels,
        )

    def _report(self, block: pa.Table, units: Bytes, repeated: np.ndarray) -> pa.Table:
        """Return one row per run of consecutive duplicate windows."""
        row = arrays.find_parent_indices(units.bounds, repeated)
        run_starts, windows = arrays.find_runs(row, repeated - np.arange(len(repeated)))
        sources = block.drop_columns("text").take(row[run_starts])
        occurrence_counts = pc.list_value_length(sources["starts"]).to_numpy()
        shifts = np.repeat(
            repeated[run_starts] - units.bounds[row[run_starts]], occurrence_counts
        )
        starts = pc.list_flatten(sources["starts"]).to_numpy() + shifts
        starts = pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(occurrence_counts), starts
        )
        null_texts = pa.nulls(len(sources), pa.binary())
        return _build_passage_table(
            sources, sources["block"].to_numpy(), starts, windows, null_texts
        )

    def _forward(
        self,
        block: pa.Table,
        units: Bytes,
        first_start: np.ndarray,
        unresolved: np.ndarray,
    ) -> pa.Table:
        """Route unresolved windows by content hash, with one row per distinct window per document."""
        if not len(unresolved):
            return block.slice(0, 0)
        window = self.search.window
        row = arrays.find_parent_indices(units.bounds, unresolved)
        target_blocks = (
            arrays.rolling_hashes(units.hashes(), window)[unresolved] % self.blocks
        )
        distinct = (
            block.select(_DOCUMENT_KEY_COLUMNS)
            .take(row)
            .append_column("block", [target_blocks])
            .append_column("text", units.excerpts(unresolved, unresolved + window))
            .append_column("start", [first_start[row] + unresolved - units.bounds[row]])
            .group_by([*_DOCUMENT_KEY_COLUMNS, "block", "text"], use_threads=False)
            .aggregate([("start", "list")])
        )
        target_blocks = distinct["block"].to_numpy()
        window_counts = np.ones(len(distinct), np.int64)
        return _build_passage_table(
            distinct,
            target_blocks,
            distinct["start_list"],
            window_counts,
            distinct["text"],
        )


def _get_document_keys(chunk: pa.Table) -> pa.Table:
    """Return the key columns that identify each document, replacing null ids with `_MAX_DOC_ID`."""
    return pa.table(
        [chunk["node"], chunk["key"], chunk["doc_id"].fill_null(_MAX_DOC_ID)],
        _DOCUMENT_KEY_COLUMNS,
    )


def _to_singleton_lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1), values)


def _build_passage_table(
    documents, blocks, starts, windows, texts, salted=False
) -> pa.Table:
    return pa.table(
        {
            **{name: documents[name] for name in _DOCUMENT_KEY_COLUMNS},
            "block": blocks.astype(np.int64),
            "starts": starts,
            "windows": windows,
            "salted": np.full(len(documents), salted),
            "text": texts,
        }
    )
