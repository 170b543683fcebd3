"""Feature vector assembly and training set preparation for Spark ML estimators."""

import math
from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import get_shuffle_partitions

MIN_ROWS_PER_TASK = 2_000


def with_features(
    df: DataFrame, features: Mapping[str, Column], missing: float = 0.0
) -> DataFrame:
    """Add a ``features`` vector column, filling nulls with ``missing``."""
    input_columns = {
        f"_{name}": F.coalesce(expr.cast("double"), F.lit(missing))
        for name, expr in features.items()
    }
    assembler = VectorAssembler(inputCols=list(input_columns), outputCol="features")
    return assembler.transform(df.withColumns(input_columns)).drop(*input_columns)


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort by ``key`` so that a seeded estimator fits the same model regardless of input layout."""
    num_partitions = min(
        math.ceil(row_count / MIN_ROWS_PER_TASK),
        get_shuffle_partitions(df.sparkSession),
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
