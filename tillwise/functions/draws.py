"""Random sampling that is deterministic across runs, partitionings and task retries."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    least,
    lit,
    log1p,
    shiftrightunsigned,
    xxhash64,
)

_DOUBLE_BITS = 53


class DeterministicSampler:
    """Generate per-row random values that depend only on a seed, integer row keys and a salt.

    Hashes the keys because ``rand(seed)`` depends on partitioning and row order. Samples with
    different salts are independent.
    """

    def __init__(self, seed: int, *keys: str):
        self._seed = seed
        self._keys = [col(key).cast("bigint") for key in keys]

    def unit(self, salt: str) -> Column:
        """Sample uniformly from [0, 1)."""
        hashed = xxhash64(lit(f"{self._seed}:{salt}"), *self._keys)
        return shiftrightunsigned(hashed, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)

    def between(self, salt: str, low: Column | float, high: Column | float) -> Column:
        """Sample uniformly between ``low`` and ``high``."""
        return self.unit(salt) * (high - low) + low

    def index(self, salt: str, size: Column | int) -> Column:
        """Sample an integer uniformly from 0 to ``size - 1``, inclusive."""
        return floor(self.unit(salt) * size)

    def choice(self, salt: str, values: Sequence) -> Column:
        """Sample uniformly from ``values``."""
        return lit(list(values))[self.index(salt, len(values)).cast("int")]

    def weighted_choice(self, salt: str, weights: Mapping[object, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        sample = self.unit(salt) * sum(weights.values())
        key_index = sum(
            (sample >= bound).cast("int") for bound in accumulate(weights.values())
        )
        return lit(list(weights))[least(key_index, lit(len(weights) - 1))]

    def day(self, salt: str, start: date, end: date) -> Column:
        """Sample a date uniformly from ``start`` to ``end``, inclusive."""
        return date_add(
            lit(start), self.index(salt, (end - start).days + 1).cast("int")
        )

    def exponential(self, salt: str) -> Column:
        """Sample from an exponential distribution with mean 1."""
        return -log1p(-self.unit(salt))

    def pareto(self, salt: str, alpha: float) -> Column:
        """Sample a finite Pareto weight of at least 1, with P(weight > x) = x ** -alpha."""
        return F.pow(1 - self.unit(salt), -1 / alpha)
