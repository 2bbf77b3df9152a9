"""Missing-value checks and deterministic random sampling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    isnan,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

_UNIFORM_BITS = 52


def is_missing(value: Column) -> Column:
    return value.isNull() | isnan(value)


def is_finite(value: Column) -> Column:
    return F.abs(value) < math.inf


def standard_normal(row_key: Column, seed: int, rng_stream: str) -> Column:
    """Return a deterministic standard normal sample for each row key.

    Unlike `randn`, the result does not depend on partitioning. Samples from different RNG streams
    are independent. Applies the Box-Muller transform to two hashes.
    """

    def sample_uniform(salt: str) -> Column:
        hashed = xxhash64(row_key, lit(f"{seed}/{rng_stream}/{salt}"))
        return (
            shiftrightunsigned(hashed, 64 - _UNIFORM_BITS) + 0.5
        ) / 2.0**_UNIFORM_BITS

    return sqrt(log(sample_uniform("radius")) * -2) * cos(
        sample_uniform("angle") * math.tau
    )
