"""Deterministic random draws computed by hashing a row's keys.

`rand()` depends on partitioning, so a task retry or rerun can produce different values. Hashing the seed,
a per-draw salt and the keys always produces the same value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


class KeyedRandom:
    """Deterministic random generator for a set of key columns. Draws with different salts are independent."""

    def __init__(self, *keys: Column | str, seed: int = DEFAULT_SEED):
        self._keys = keys
        self._seed = seed

    def fork(self, *keys: Column | str) -> KeyedRandom:
        """Return a generator with the same seed and additional key columns."""
        return KeyedRandom(*self._keys, *keys, seed=self._seed)

    def bits(self, salt: str) -> Column:
        """Draw a uniform BIGINT, suitable as a sort key."""
        return F.xxhash64(F.lit(f"{self._seed}/{salt}"), *self._keys)

    def unit(self, salt: str) -> Column:
        """Draw a uniform value in [0, 1)."""
        return F.shiftrightunsigned(self.bits(salt), 11) / 2.0**53

    def uniform(self, salt: str, low: float, high: float) -> Column:
        return self.unit(salt) * (high - low) + low

    def chance(self, salt: str, probability: float) -> Column:
        return self.unit(salt) < probability

    def below(self, salt: str, bound: Column | int) -> Column:
        """Draw a uniform integer in [0, `bound`)."""
        return F.pmod(self.bits(salt), F.lit(bound))

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        return F.get(F.lit(list(options)), self.below(salt, len(options)).cast("int"))

    def larger_beta_share(self, salt: str, alpha: float) -> Column:
        """Draw max(b, 1 - b) for b ~ Beta(alpha, alpha), using the rejection-free polar method (Devroye 1996)."""
        radius = F.pow(1.0 - self.unit(f"{salt} radius"), -1.0 / alpha) - 1.0
        spread = radius * F.pow(
            F.cos(self.uniform(f"{salt} angle", 0.0, math.tau)), 2.0
        )
        return 0.5 + 0.5 * F.sqrt(1.0 - 1.0 / (1.0 + spread))
