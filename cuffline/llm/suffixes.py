"""Suffix sorting by prefix doubling, for one block of text inside a task."""

import numpy as np

from cuffline.llm import arrays


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """Return the rank of the suffix at each position: the number of suffixes that sort before it.

    `offsets` splits the non-negative symbols into strings. Suffixes stop at the end of their
    string, and equal suffixes share a rank. For a single string, this is the inverse suffix array.
    """
    size = len(symbols)
    ends = size if offsets is None else np.repeat(offsets[1:], np.diff(offsets))
    suffix_lengths = ends - np.arange(size)
    sort_keys, prefix_length = _pack_prefix_keys(symbols, suffix_lengths)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        order = np.argsort(sort_keys)
        tied = tied[order]
        prev_ranks = ranks[tied]
        starts, lengths = arrays.find_runs(sort_keys[order])
        ranks[tied] = (
            prev_ranks
            + np.repeat(starts, lengths)
            - np.repeat(*arrays.find_runs(prev_ranks))
        )
        tied = tied[np.repeat(lengths > 1, lengths)]
        tied = tied[suffix_lengths[tied] >= prefix_length]
        next_ranks = (ranks.take(tied + prefix_length, mode="clip") + 1) * (
            suffix_lengths[tied] > prefix_length
        )
        sort_keys = ranks[tied] << 32 | next_ranks
        prefix_length *= 2
    return ranks


def _pack_prefix_keys(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into a sort key. Return the keys and the prefix length."""
    bits_per_symbol = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_length = min(63 // bits_per_symbol, 8)
    padded = np.concatenate(
        [symbols.astype(np.int32) + 1, np.zeros(prefix_length, np.int32)]
    )
    sort_keys = np.zeros(len(symbols), np.int64)
    for offset in range(prefix_length):
        sort_keys <<= bits_per_symbol
        sort_keys |= padded[offset : offset + len(symbols)] * (suffix_lengths > offset)
    return sort_keys, prefix_length
