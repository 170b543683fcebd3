"""Deterministic pseudorandom values.

Each value is a hash of the seed, the row key and a salt naming its purpose. Unlike ``rand``, it does not
depend on partitioning or row order, so a retried task produces the same values.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.calendar import Period, seconds_between, timestamp_ntz_literal

FRACTION_BITS = 52


@dataclass(frozen=True)
class KeyedRandom:
    """Random value generator for rows identified by the ``key`` columns. Different salts give independent values."""

    seed: int
    key: tuple[str, ...]

    def _bits(self, salt: str) -> Column:
        return F.xxhash64(F.lit(f"{self.seed}:{salt}"), *self.key)

    def below(self, salt: str, upper_bound: Column | int) -> Column:
        """Return a uniform random integer in ``[0, upper_bound)``, or null if the bound is not positive."""
        return F.when(
            F.lit(upper_bound) > 0, F.pmod(self._bits(salt), F.lit(upper_bound))
        )

    def fraction(self, salt: str) -> Column:
        """Return a uniform random double strictly between 0 and 1."""
        return (
            F.shiftrightunsigned(self._bits(salt), 64 - FRACTION_BITS) + 0.5
        ) / float(2**FRACTION_BITS)

    def one_of(self, salt: str, values: tuple) -> Column:
        """Sample one element uniformly from a small tuple of values."""
        return F.get(F.lit(list(values)), self.below(salt, len(values)).cast("int"))

    def day(self, salt: str, start: Column, end: Column) -> Column:
        """Return a uniform random date from ``start`` to ``end`` inclusive, or null if the range is empty."""
        return F.date_add(
            start, self.below(salt, F.datediff(end, start) + 1).cast("int")
        )

    def second(self, salt: str, period: Period) -> Column:
        """Return a uniform random ``timestamp_ntz`` within a period, offset from its start by whole seconds."""
        start = timestamp_ntz_literal(period.start)
        offset = self.below(
            salt, seconds_between(start, timestamp_ntz_literal(period.end))
        )
        return start + offset.cast("interval second")
