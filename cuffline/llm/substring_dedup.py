"""Word-level substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference, split into blocks that are each indexed by a suffix array.
A passage is greedily factorized against its block: each factor is the longest word sequence at the
current position that also occurs elsewhere. Factors at least one window long are duplicate spans.
A greedy parse can split a duplicate, so windows that cross a factor boundary are also checked.

Blocks where a passage provably has no long factor are skipped; see `passages`.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from cuffline.llm import arrays, passages
from cuffline.llm.suffixes import suffix_ranks
from cuffline.llm.units import Words

WINDOW_WORDS = 35

# Number of words compared per step when extending a match.
_STRIDE = 32


def remove_repeated_words(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    crowd: int = passages.HOT_KEY_THRESHOLD,
    **sizing: int,
) -> DataFrame:
    """Remove every span of `window` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, both within and across documents. Each row yields `doc_id`,
    `n_words`, `n_removed`, the removed `spans` as half-open word ranges, and `text`, the remaining
    words joined by single spaces. Null text has no words, and text is never truncated. Every row is
    a separate document regardless of id, so duplicate rows match each other. Other columns are
    ignored, and empty input returns no rows. `crowd` (the hot key threshold) and `sizing` affect
    task sizing but not the result.
    """
    config = passages.SearchConfig(
        units=Words,
        judge=_flag_duplicate_windows,
        window=window,
        anchor=(window + 2) // 3,
        stretch=512,
        within_document=True,
        blocks_per_chunk=1,
        crowd=crowd,
    )
    return passages.remove_duplicate_spans(docs, config, **sizing).selectExpr(
        "doc_id",
        "units AS n_words",
        "removed AS n_removed",
        "spans",
        "string(kept) AS text",
    )


class ReferenceBlock:
    """Suffix array index for longest-match queries over passages delimited by `bounds`."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        self.bounds = bounds
        self._remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
            len(symbols)
        )
        self._strides = sliding_window_view(np.pad(symbols, (0, _STRIDE)), _STRIDE)
        order = np.argsort(
            suffix_ranks(symbols, bounds) << 32 | np.arange(len(symbols))
        )
        self.before, self.after = np.full((2, len(symbols)), -1)
        self.before[order[1:]], self.after[order[:-1]] = order[:-1], order[1:]

    def shared(
        self, left: np.ndarray, right: np.ndarray, max_length: int | None = None
    ) -> np.ndarray:
        """Return each position pair's common prefix length, up to `max_length`, or 0 if `right` is -1."""
        limit = np.minimum(self._remaining[left], self._remaining[right]).clip(
            max=max_length
        )
        limit[right < 0] = 0
        length = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limit)
        while len(active):
            offsets = length[active]
            mismatches = (
                self._strides[left[active] + offsets]
                != self._strides[right[active] + offsets]
            )
            step = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), _STRIDE)
            length[active] += step
            active = active[(step == _STRIDE) & (length[active] < limit[active])]
        return np.minimum(length, limit)

    def longest_match(
        self, positions: np.ndarray, max_length: int | None = None
    ) -> np.ndarray:
        """Return each position's longest match length by checking its suffix array neighbours."""
        return np.maximum(
            self.shared(positions, self.before[positions], max_length),
            self.shared(positions, self.after[positions], max_length),
        )

    def long_factors(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Parse all passages in lockstep; return starts and lengths of factors of at least `min_length`."""
        cursor, end = self.bounds[:-1], self.bounds[1:]
        factors = [np.empty((2, 0), np.int64)]
        while (active := end - cursor >= min_length).any():
            cursor, end = cursor[active], end[active]
            length = self.longest_match(cursor)
            factors.append(np.stack([cursor, length])[:, length >= min_length])
            cursor = cursor + np.maximum(length, 1)
        return tuple(np.concatenate(factors, axis=1))


def _flag_duplicate_windows(
    words: Words, _doc_ids: np.ndarray, window: int
) -> passages.WindowFlags:
    """Flag the duplicate windows in a block.

    Only the first occurrence of each distinct window, in suffix order, needs comparing across blocks.
    """
    reference = ReferenceBlock(words.symbols(), words.bounds)
    starts, lengths = reference.long_factors(window)
    is_duplicate = arrays.ranges_to_mask(
        len(words), starts, starts + lengths - window + 1
    )
    is_window_start = words.begins_window(window)
    boundary_windows = np.flatnonzero(is_window_start & ~is_duplicate)
    is_duplicate[boundary_windows] = (
        reference.longest_match(boundary_windows, window) == window
    )
    is_first = is_window_start
    duplicates = np.flatnonzero(is_duplicate)
    is_first[duplicates] = (
        reference.shared(duplicates, reference.before[duplicates], window) < window
    )
    return passages.WindowFlags(is_duplicate, is_first)
