"""Skew-tolerant joins between facts and lookup tables of any size."""

import re
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from salesmart.operators.rows import in_integer_list
from salesmart.session import get_shuffle_partitions

# Keys that account for at least this fraction of the fact rows are salted across multiple tasks.
HOT_KEY_SHARE = 0.005

_SALT = "_salt"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure ``rows`` against the broadcast threshold. Spark's estimates are unreliable after a join or aggregation."""
    threshold = get_broadcast_threshold(rows.sparkSession)
    if threshold < 0:
        return False
    row_bytes = F.lit(8 * (len(rows.columns) + 1))
    for field in rows.schema:
        if isinstance(
            field.dataType, StringType | BinaryType | StructType | ArrayType | MapType
        ):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the threshold, to avoid shuffling the other side of a join."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate that checks whether the ``xxhash64`` of the key columns is in ``hashes``."""
    return in_integer_list(f"xxhash64({', '.join(f'`{key}`' for key in keys)})", hashes)


def hot_key_condition(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching every hot key in ``facts``, and at most a few hundred keys in total."""
    hashes = (
        facts.select(F.xxhash64(*keys).alias("key"))
        .freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )
    return key_hash_in(keys, hashes)


def salted_join(
    facts: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    is_hot_key: Column,
    how: str,
) -> DataFrame:
    """Perform a shuffle join that salts hot keys and replicates their lookup rows to every salt bucket.

    The salt is derived from the input partition id, so even identical fact rows are spread across tasks.
    """
    num_buckets = get_shuffle_partitions(facts.sparkSession)
    fact_salt = F.when(
        is_hot_key, F.pmod(F.spark_partition_id(), F.lit(num_buckets))
    ).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, num_buckets - 1).otherwise(0))
    )
    return (
        facts.withColumn(_SALT, fact_salt)
        .join(lookup_table.withColumn(_SALT, lookup_salt), [*keys, _SALT], how)
        .drop(_SALT)
    )


class Lookup:
    """A lookup table with few rows per key. Uses a broadcast join if small enough, otherwise a salted join.

    The table is scanned once to measure its size and again for each join, so materialize expensive inputs.
    Null join keys never match.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self.rows = rows
        self.keys = list(keys)
        self._hot_keys: dict[DataFrame, Column] = {}

    @cached_property
    def is_small(self) -> bool:
        return fits_broadcast(self.rows)

    def with_rows(self, rows: DataFrame) -> "Lookup":
        """Return a lookup with new values for the same keys, reusing the size check and hot keys across iterations."""
        updated = Lookup(rows, *self.keys)
        updated.is_small, updated._hot_keys = self.is_small, self._hot_keys
        return updated

    def attach(self, facts: DataFrame) -> DataFrame:
        """Left join ``facts`` to the lookup table. Lookup columns are null for unmatched rows."""
        return self._join(facts, "left")

    def attach_matching(self, facts: DataFrame) -> DataFrame:
        """Inner join ``facts`` to the lookup table."""
        return self._join(facts, "inner")

    def unmatched(self, facts: DataFrame) -> DataFrame:
        """Return the fact rows with no match in the lookup table, unchanged (left anti join)."""
        return self._join(facts, "left_anti").select(*facts.columns)

    def _join(self, facts: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        if facts not in self._hot_keys:
            self._hot_keys[facts] = hot_key_condition(facts, self.keys)
        return salted_join(facts, self.rows, self.keys, self._hot_keys[facts], how)
