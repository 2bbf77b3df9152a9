"""Binary quantization of randomly rotated vectors, based on Gao and Long, "RaBitQ" (2024).

A unit vector is encoded as the signs of its rotated coordinates. Each code is stored with a
correction factor: its inner product with the encoded vector. The inner product of a code with a
query vector, divided by that factor, is an unbiased estimate of the two vectors' cosine similarity
with known variance. The query can also be quantized to four bits per coordinate; random dithering
keeps that quantization unbiased too.
"""

import math

import numpy as np

# Zero point of the query quantization levels, which range from 0 to 15.
_MIDDLE_LEVEL = 7.5


class Quantizer:
    """Quantizes fixed-dimension vectors with one random rotation, padding to a multiple of 64."""

    def __init__(self, dimension: int, seed: int) -> None:
        self.bits = -(-dimension // 64) * 64
        rng = np.random.default_rng([seed, 0])
        q, r = np.linalg.qr(rng.standard_normal((self.bits, dimension)))
        self._rotation = (q * np.sign(np.diag(r))).T
        self._shifts = _MIDDLE_LEVEL + rng.random(self.bits)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit-packed codes and correction factors for unit vectors."""
        rotated = unit_vectors @ self._rotation
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.bits)

    def round(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quantize query vectors, returning 4-bit levels packed two per byte and the step sizes."""
        rotated = unit_vectors @ self._rotation
        steps = np.abs(rotated).max(axis=1) / _MIDDLE_LEVEL
        levels = (rotated / steps[:, None] + self._shifts).astype(np.uint8)
        return levels[:, ::2] << 4 | levels[:, 1::2], steps

    def estimators(self, codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Decode codes into vectors whose dot product with a `queries` row estimates cosine similarity."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return signs / (factors * math.sqrt(self.bits)).astype(np.float32)[:, None]

    def queries(self, levels: np.ndarray, steps: np.ndarray) -> np.ndarray:
        unpacked = np.stack([levels >> 4, levels & 15], axis=2).reshape(-1, self.bits)
        return ((unpacked + 0.5 - self._shifts) * steps[:, None]).astype(np.float32)

    def spread(self, factors: np.ndarray, cosine: float, step: float) -> np.ndarray:
        """Return the standard deviation of each code's estimate for a query's cosine and step size."""
        code_variance = (
            np.maximum(1 - factors**2, 0) * (1 - cosine**2) / (self.bits - 1)
        )
        return np.sqrt(code_variance + step**2 / 12) / factors
