"""General-purpose DataFrame filters, unions and key constraint checks."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import get_shuffle_partitions

WRITE_SALT_BUCKETS = 8


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that checks that all columns are non-null and can be pushed down to scans."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def in_integer_list(expression: str, values: Iterable[int]) -> Column:
    """Return an ``IN`` predicate for a SQL expression. Much faster to build than ``isin`` for long integer lists."""
    literals = ", ".join(f"{value:d}L" for value in sorted(set(values)))
    return F.expr(f"{expression} IN ({literals})") if literals else F.lit(False)


def drop_incomplete(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Checks all columns if none are given."""
    return df.filter(all_not_null(columns or df.columns))


def filter_values(
    df: DataFrame, column: str, keep: Sequence | None = None, drop: Sequence = ()
) -> DataFrame:
    """Return rows where ``column`` is in ``keep`` (if given) and not in ``drop``. Nulls match neither list."""
    value = F.col(column)
    if keep is not None:
        df = df.filter(value.isin(*keep))
    return df.filter(value.isNull() | ~value.isin(*drop)) if drop else df


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_for_explode(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition before an explode. Sizing partitions by input bytes alone would give too little parallelism."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)


def repartition_for_write(
    df: DataFrame, *partition_by: str, salted: bool = False
) -> DataFrame:
    """Rebalance rows by output partition to limit the file count without creating oversized files.

    Adaptive query execution splits partitions by compressed size, which underestimates large numbers of
    identical rows. Fact tables should therefore also be ``salted``.
    """
    if not salted:
        return df.hint("rebalance", *partition_by)
    salt = F.pmod(F.spark_partition_id(), F.lit(WRITE_SALT_BUCKETS))
    return (
        df.withColumn("_salt", salt)
        .hint("rebalance", *partition_by, "_salt")
        .drop("_salt")
    )


def value_counts(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each distinct combination of the columns with its ``row_count``."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def deduplicate(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Deduplicate rows that differ only by id, keeping the lowest id and adding a ``copies`` count.

    Duplicates are partially aggregated before the shuffle, so each task shuffles one row per duplicate group.
    """
    dedup_columns = [column for column in df.columns if column != id_column]
    deduplicated = df.groupBy(*dedup_columns).agg(
        F.min(id_column).alias(id_column), F.count("*").alias("copies")
    )
    return deduplicated.select(*df.columns, "copies")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values that violate a unique constraint on ``key``, each with its ``row_count``."""
    return value_counts(drop_incomplete(df, key), key).filter(F.col("row_count") > 1)


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null foreign keys in ``child_df`` missing from ``parent_df``, each with its ``row_count``."""
    known_keys = parent_df.select(
        F.col(parent_key).alias(foreign_key), F.lit(True).alias("is_known")
    ).distinct()
    # An anti join would be pushed below the aggregation and shuffle every row of a hot key to one task.
    counts = value_counts(drop_incomplete(child_df, foreign_key), foreign_key).join(
        known_keys, foreign_key, "left"
    )
    return counts.filter(F.col("is_known").isNull()).drop("is_known")


def get_max_id(df: DataFrame, id_column: str = "id") -> int:
    """Return the maximum id to continue a sequence from, or 0 if the table is empty."""
    return df.agg(F.coalesce(F.max(id_column), F.lit(0))).first()[0]
