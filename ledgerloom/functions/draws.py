"""Deterministic, hash-based random values.

`rand(seed)` depends on partitioning, and a retried task may produce different values. Each value here is a hash of
the seed, the row key and a salt, so it is reproducible on any cluster and in any row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.columns import typed_literal
from ledgerloom.schemas import STRING_ARRAY_TYPE


class SeededRandom:
    """Generate random values for the row identified by `keys`. Each salt gives an independent value."""

    def __init__(self, seed: int, *keys: Column | str) -> None:
        self._state = F.xxhash64(F.lit(str(seed)), *keys)

    def bits(self, salt: str) -> Column:
        """Return 64 random bits."""
        return F.xxhash64(self._state, F.lit(salt))

    def below(self, salt: str, bound: Column | int) -> Column:
        """Return a random integer in the range [0, `bound`)."""
        return F.pmod(self.bits(salt), bound).cast("int")

    def integer(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Return a random integer from `low` to `high`, inclusive."""
        return self.below(salt, high - low + 1) + low

    def uniform(
        self, salt: str, low: Column | float = 0.0, high: Column | float = 1.0
    ) -> Column:
        return (
            F.shiftrightunsigned(self.bits(salt), 11) * ((high - low) / 2.0**53) + low
        )

    def skewed(self, salt: str, low: Column | float, high: Column | float) -> Column:
        """Return a log-uniform value, as is typical of prices. Both bounds must have the same sign."""
        return F.pow(F.lit(high / low), self.uniform(salt)) * low

    def chance(self, salt: str, probability: Column | float) -> Column:
        return self.uniform(salt) < probability

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        return F.get(
            typed_literal(options, STRING_ARRAY_TYPE), self.below(salt, len(options))
        )

    def sample(
        self, salt: str, options: Sequence[str] | Column, count: Column | int
    ) -> Column:
        """Sample up to `count` options without replacement, as a circular slice starting at a random offset."""
        candidates = (
            options
            if isinstance(options, Column)
            else typed_literal(options, STRING_ARRAY_TYPE)
        )
        start = self.below(salt, F.greatest(F.size(candidates), F.lit(1))) + 1
        return F.slice(
            F.concat(candidates, candidates),
            start,
            F.least(F.lit(count).cast("int"), F.size(candidates)),
        )
