"""A batch of texts as one flat sequence of units: bytes, or words split on ASCII whitespace."""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cuffline.llm import arrays

# Mask `n` keeps the first `n` bytes of a little-endian integer, for `n` from 0 to 8.
_BYTE_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)


class Bytes:
    """The concatenated bytes of a batch of texts. Text `i` spans `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, self.bounds = arrays.from_binary(texts)

    def __len__(self) -> int:
        return int(self.bounds[-1])

    def hashes(self) -> np.ndarray:
        """Return a hash for each unit that is stable across batches."""
        return self.data

    def begins_window(self, length: int) -> np.ndarray:
        """Return a mask of the positions that start a window of `length` units within one text."""
        starts = self.bounds[:-1]
        stops = self.bounds[1:] - length + 1
        return arrays.ranges_to_mask(len(self), starts, np.maximum(starts, stops))

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the original text of each non-empty range of units."""
        raw = self.data.tobytes()
        return pa.array(
            [raw[a:b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()
        )

    def rebuild(self, keep_mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Rebuild texts from the units selected by `keep_mask`, split at `offsets`."""
        return arrays.to_binary(self.data[keep_mask], offsets)


class Words(Bytes):
    """The words of a batch of texts. Word `i` is `data[starts[i]:stops[i]]`."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.data, byte_offsets = arrays.from_binary(texts)
        self._padded = self.data.tobytes() + bytes(8)
        self._solid = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._solid[:-1] & self._solid[1:]
        continues_word[byte_offsets] = False
        self.starts = np.flatnonzero(self._solid & ~continues_word[:-1])
        self.stops = np.flatnonzero(self._solid & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, byte_offsets)

    @functools.cached_property
    def heads(self) -> np.ndarray:
        """Each word's prefix of up to eight bytes, as a little-endian integer."""
        return (
            self._octets(self.starts)
            & _BYTE_MASKS[np.minimum(self.stops - self.starts, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. The common case of up to 16 bytes is vectorized."""
        raw = self._padded
        lengths = self.stops - self.starts
        hashes = arrays.mix64(self.heads) + lengths.view(np.uint64)
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = arrays.mix64(hashes[over_8_bytes]) ^ self._octets(
            self.stops[over_8_bytes] - 8
        )
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.stops[over_16_bytes].tolist()
        )
        hashes[over_16_bytes] = np.fromiter(
            (xxhash.xxh64_intdigest(raw[a:b]) for a, b in spans), "u8"
        )
        return arrays.mix64(hashes)

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words. Ids are collision-free but only valid within this batch."""
        return self.items().dictionary_encode().indices.to_numpy()

    def items(self) -> pa.Array:
        return arrays.to_binary(
            self.data[self._solid], arrays.lengths_to_offsets(self.stops - self.starts)
        )

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        return Bytes.excerpts(self, self.starts[starts], self.stops[stops - 1])

    def rebuild(self, keep_mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Rebuild each text by joining the words selected by `keep_mask` with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(
            offsets, self.items().filter(keep_mask)
        )
        return pc.binary_join(word_lists, b" ")

    def _octets(self, positions: np.ndarray) -> np.ndarray:
        return np.ndarray(len(self.data) + 1, "<u8", self._padded, strides=1)[positions]


def iter_slices(texts: pa.Array, target_bytes: int = 1 << 20) -> Iterator[slice]:
    """Return consecutive slices of about `target_bytes`, or more to avoid splitting a text."""
    offsets = arrays.lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (
        slice(start, start + count)
        for start, count in zip(*arrays.find_runs(offsets // target_bytes))
    )
