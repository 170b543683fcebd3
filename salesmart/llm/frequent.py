"""Count thresholds for separating the frequent items, which fit in a broadcast, from the long tail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS_PER_DOUBLING = 8


def find_count_threshold(item_counts: DataFrame, max_rows: int) -> int:
    """Return approximately the lowest ``count`` threshold that at most ``max_rows`` rows meet, or 0 if all rows fit.

    The threshold is computed from a log-scale histogram, which has at most a few hundred rows.
    """
    histogram = item_counts.groupBy(F.floor(F.log2("count") * BINS_PER_DOUBLING)).agg(
        F.max("count"), F.count("*")
    )
    for _, max_count, num_rows in sorted(histogram.collect(), reverse=True):
        max_rows -= num_rows
        if max_rows < 0:
            return max_count + 1
    return 0
