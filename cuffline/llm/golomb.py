"""Golomb coding of sorted integers with a power-of-two divisor (Golomb-Rice coding).

Each delta is split into a unary-coded quotient and a fixed-width remainder. All remainders are
stored before all quotients so that both encoding and decoding can be vectorized.
"""

import math
import struct

import numpy as np

# Header fields: value count and remainder width in bits.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode ascending non-negative integers using about log2(mean delta) + 1.5 bits each."""
    if not len(values):
        return struct.pack(_HEADER_FORMAT, 0, 0)
    deltas = np.diff(values, prepend=0)
    width = round(math.log2(max(deltas.mean() * math.log(2), 1)))
    delta_bytes = deltas.astype("<i8").view(np.uint8).reshape(-1, 8)
    remainders = np.unpackbits(delta_bytes, axis=1, bitorder="little")[:, :width]
    stop_bits = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_bits[-1] + 1, np.uint8)
    quotients[stop_bits] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER_FORMAT, len(values), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainder_bits = np.zeros((count, 64), np.uint8)
    remainder_bits[:, :width] = bits[: count * width].reshape(count, width)
    remainders = np.packbits(remainder_bits, bitorder="little").view("<i8")
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
