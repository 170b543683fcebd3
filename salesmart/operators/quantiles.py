"""Exact quantile scores computed without sorting the input table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import integer_divide
from salesmart.operators.ordering import RunningTotal, with_running_totals
from salesmart.operators.rows import value_counts
from salesmart.scratch import materialize


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score column per metric: ``levels * k // n``, where ``k`` of the ``n`` rows have a lower value.

    Metrics must be non-null, and ties get the same score. Only distinct values are ranked; each level's
    minimum is then used as a threshold to score rows without a join. The input is scanned three times.
    """
    row_count = max(df.count(), 1)
    unpivoted = df.select(
        *(value.alias(name) for name, value in metrics.items())
    ).unpivot([], None, "name", "value")
    counts = materialize(value_counts(unpivoted, "name", "value"))
    ranked = with_running_totals(
        counts, [RunningTotal("up_to", F.col("row_count"))], ["value"], ["name"]
    )
    level = integer_divide(
        (F.col("up_to") - F.col("row_count")) * levels, F.lit(row_count)
    ).cast("int")
    thresholds = sorted(
        ranked.groupBy("name", level.alias("level"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    thresholds_by_metric = {
        name: [(row.lowest, row.level) for row in thresholds if row.name == name]
        for name in metrics
    }
    return df.withColumns(
        {
            name: _lookup_quantile_level(value, thresholds_by_metric[name])
            for name, value in metrics.items()
        }
    )


def _lookup_quantile_level(value: Column, thresholds: list[tuple]) -> Column:
    """Find the level of ``value`` by binary search over ascending ``(inclusive lower bound, level)`` pairs."""
    if len(thresholds) <= 1:
        return F.lit(thresholds[0][1] if thresholds else 0)
    lower = thresholds[: len(thresholds) // 2]
    upper = thresholds[len(thresholds) // 2 :]
    return F.when(value < upper[0][0], _lookup_quantile_level(value, lower)).otherwise(
        _lookup_quantile_level(value, upper)
    )
