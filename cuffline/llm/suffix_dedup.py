"""Byte-level substring deduplication, using a suffix order built by prefix-free parsing.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A rolling hash selects
trigger strings, which split the text into phrases that overlap by one trigger. No phrase suffix
longer than a trigger is a proper prefix of another, so two text suffixes can be compared by their
phrase suffixes, with ties broken by the sequences of phrases that follow. Only the distinct
phrases and the short parse need suffix arrays, which is efficient for the blocks of candidate
duplicates that `passages` collects.
"""

import numpy as np
from pyspark.sql import DataFrame

from cuffline.llm import arrays, passages
from cuffline.llm.suffixes import suffix_ranks
from cuffline.llm.units import Bytes

WINDOW_BYTES = 50
TRIGGER_BYTES = 4
TRIGGER_RARITY = 16


def remove_seen_bytes(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    crowd: int = passages.HOT_KEY_THRESHOLD,
    **sizing: int
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans`
    as half-open ranges, and the `kept` bytes, which may start or end mid-character. Null text is
    treated as empty, and texts are never truncated. Null ids sort last. Rows that share an id, such
    as duplicate rows, are not deduplicated against each other. Other columns are ignored, and empty
    input returns no rows. `crowd` (the hot key threshold) and `sizing` only affect task sizing, not
    the result.
    """
    config = passages.SearchConfig(
        units=Bytes,
        judge=_flag_duplicate_windows,
        window=window,
        anchor=max(window // 2 - 1, 1),
        stretch=1024,
        within_document=False,
        blocks_per_chunk=4,
        crowd=crowd,
    )
    return passages.remove_duplicate_spans(docs, config, **sizing).selectExpr(
        "doc_id", "units AS n_bytes", "removed AS n_removed", "spans", "kept"
    )


def sort_by_suffix(
    data: np.ndarray,
    positions: np.ndarray,
    trigger_bytes: int = TRIGGER_BYTES,
    trigger_rarity: int = TRIGGER_RARITY,
) -> np.ndarray:
    """Sort `positions` by the suffix of the byte array `data` that starts at each one."""
    # Terminate the text with a sentinel trigger whose symbols sort before all bytes.
    text = np.pad(data.astype(np.uint16) + 1, (0, trigger_bytes))
    is_boundary = np.zeros(len(data) + 1, bool)
    hashes = arrays.rolling_hashes(data, trigger_bytes)
    is_boundary[: len(hashes)] = hashes <= np.uint64((2**64 - 1) // trigger_rarity)
    is_boundary[[0, -1]] = True
    boundaries = np.flatnonzero(is_boundary)

    lengths = np.diff(boundaries) + trigger_bytes
    phrases = arrays.to_binary(
        text[arrays.concat_ranges(boundaries[:-1], lengths)],
        arrays.lengths_to_offsets(lengths),
    )
    parse = phrases.dictionary_encode()
    dictionary, dictionary_offsets = arrays.from_binary(parse.dictionary, np.uint16)
    phrase_offsets = dictionary_offsets[parse.indices.to_numpy()]
    dictionary_ranks = suffix_ranks(dictionary, dictionary_offsets)
    parse_ranks = np.append(suffix_ranks(dictionary_ranks[phrase_offsets]), 0)

    phrase_indices = np.cumsum(is_boundary)[positions] - 1
    phrase_suffix_ranks = dictionary_ranks[
        (phrase_offsets - boundaries[:-1])[phrase_indices] + positions
    ]
    return positions[
        np.argsort(phrase_suffix_ranks << 32 | parse_ranks[phrase_indices + 1])
    ]


def _flag_duplicate_windows(
    block: Bytes, doc_ids: np.ndarray, window: int
) -> passages.WindowFlags:
    """Group equal windows by suffix order and flag all except those with the smallest doc id."""
    is_window_start = block.begins_window(window)
    sorted_positions = sort_by_suffix(block.data, np.flatnonzero(is_window_start))
    starts, lengths = arrays.find_runs(
        arrays.sliding_windows(block.data, window)[sorted_positions]
    )
    window_doc_ids = np.repeat(doc_ids, np.diff(block.bounds))[sorted_positions]
    is_duplicate = np.zeros(len(block), bool)
    is_duplicate[sorted_positions] = window_doc_ids > np.repeat(
        np.minimum.reduceat(window_doc_ids, starts), lengths
    )
    return passages.WindowFlags(is_duplicate, is_window_start & ~is_duplicate)
