"""Single-pass frequent key (heavy hitter) estimation using bounded-size sketches.

Each task builds a Misra-Gries summary. These can be merged while preserving their error
bound (Agarwal et al., "Mergeable Summaries", 2012), so only the summaries are shuffled, not the input rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimate_frequent_keys(df: DataFrame, key_column: str, error: float) -> DataFrame:
    """Return a row count ``estimate`` for each frequent value of a non-null ``bigint`` key column.

    Estimates never overcount, and undercount by at most ``error`` times the total row count.
    Keys missing from the result have an implicit estimate of 0.
    """
    max_counters = math.ceil(1 / error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            keys, inverse_indices = np.unique(
                np.concatenate([keys, batch.column(0).to_numpy()]), return_inverse=True
            )
            counts = np.bincount(
                inverse_indices, np.concatenate([counts, np.ones(batch.num_rows)])
            ).astype(np.int64)
            if len(keys) > max_counters:
                counts -= np.partition(counts, -max_counters - 1)[-max_counters - 1]
                keys = keys[counts > 0]
                counts = counts[counts > 0]
        yield pa.record_batch({key_column: keys, "estimate": counts})

    summaries = df.select(key_column).mapInArrow(
        summarize_partition, f"{key_column} bigint, estimate bigint"
    )
    return summaries.groupBy(key_column).agg(F.sum("estimate").alias("estimate"))
