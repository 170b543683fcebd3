"""Masking of personal data that preserves each column's value distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.draws import KeyedRandom
from salesmart.operators.ordering import with_row_number


def shuffle_columns(
    df: DataFrame, key: str, columns: Sequence[str], seed: int
) -> DataFrame:
    """Return each row's unique ``key`` with the non-null values of each column randomly permuted across rows.

    Columns must share a type and are permuted independently; nulls stay in place. Each value gets two random row
    numbers, one as a source and one as a target, and moves to the row whose target number matches its source number.
    Ordering by hashes of the key avoids skew from common names and makes the result independent of partitioning.
    """
    values = df.unpivot(key, list(columns), "_column", "_value").filter(
        F.col("_value").isNotNull()
    )
    exploded = values.withColumn("_takes", F.explode(F.lit([False, True])))
    randomized = exploded.withColumn(
        "_draw", KeyedRandom(seed, (key, "_column", "_takes")).fraction("shuffle")
    )
    numbered = with_row_number(
        randomized, "_place", ["_draw", key], ["_column", "_takes"]
    )
    permuted = numbered.groupBy("_column", "_place").agg(
        F.max_by(key, "_takes").alias(key), F.min_by("_value", "_takes").alias("_value")
    )
    with_all_keys = permuted.unionByName(df.select(key), allowMissingColumns=True)
    return with_all_keys.groupBy(key).agg(
        *(
            F.max(F.when(F.col("_column") == column, F.col("_value"))).alias(column)
            for column in columns
        )
    )
