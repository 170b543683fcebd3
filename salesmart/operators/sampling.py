"""Seeded sampling: weighted sampling within groups and quota-constrained sampling."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from salesmart.functions.draws import KeyedRandom
from salesmart.functions.measures import count_or_zero, integer_divide
from salesmart.operators.lookup import Lookup
from salesmart.operators.ordering import (
    SortColumns,
    RunningTotal,
    get_first_n_rows,
    with_running_totals,
)
from salesmart.operators.rows import repartition_for_explode
from salesmart.scratch import materialize, materialize_to_parquet

# Maximum number of rows that a task generates from a single row in one explode.
REPEATS_PER_CHUNK = 100_000

# Fixed-point scale for inter-arrival times. Integer ticks make sums independent of summation order.
TICKS_PER_UNIT = 2**28


def with_weight_ranges(
    rows: DataFrame,
    weight: Column,
    order_by: SortColumns,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive cumulative weight ranges, ``range_start`` to ``range_end``, starting at 1 in each partition.

    Uses a standard window and is intended for lookup tables. Use ``with_running_totals`` for fact tables.
    """
    cumulative_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranges = rows.withColumn("range_end", F.sum(weight).over(cumulative_window))
    return ranges.select(
        *rows.columns,
        (F.col("range_end") - weight + 1).alias("range_start"),
        "range_end",
    )


class WeightedSampler:
    """Samples candidates with replacement, in proportion to a positive integer ``weight``.

    Each draw picks a random integer between 1 and the group's total weight and selects the candidate whose
    weight range contains it. To allow an equi-join, the integers are split into about one bucket per
    candidate, so a draw joins to two candidates on average, regardless of group size.
    """

    def __init__(
        self,
        candidates: DataFrame,
        order_by: SortColumns,
        group_by: Sequence[str] = (),
        weight: Column | None = None,
    ):
        weight = F.lit(1) if weight is None else weight
        grouped = candidates.withColumn(
            "_urn", _group([F.col(column) for column in group_by])
        )
        self._with_totals = _build_weight_totals_transform(
            grouped, weight, is_one_group=not group_by
        )
        ranges = self._with_totals(
            with_weight_ranges(grouped, weight, order_by, group_by)
        )
        buckets = ranges.select(
            "_urn",
            F.explode(F.sequence(_cell("range_start"), _cell("range_end"))).alias(
                "_cell"
            ),
            F.struct(*candidates.columns, "range_start", "range_end").alias("_drawn"),
        )
        self._cells = Lookup(materialize(buckets), "_urn", "_cell")

    def fill(
        self,
        rows: DataFrame,
        column_mapping: Mapping[str, str],
        rng: KeyedRandom,
        group_values: Sequence[Column] = (),
    ) -> DataFrame:
        """Fill nulls in the mapped columns from one sampled candidate per row, preserving non-null values.

        ``column_mapping`` maps each target column, added if missing, to its source column in the candidates.
        ``group_values`` supplies the row's values for ``group_by``. Nulls remain if the group has no candidates.
        """
        rows = rows.withColumns(
            {
                target: F.lit(None)
                for target in column_mapping
                if target not in rows.columns
            }
        )
        has_null = F.lit(False)
        for target in column_mapping:
            has_null |= F.col(target).isNull()
        with_draws = (
            self._with_totals(
                rows.withColumn("_urn", F.when(has_null, _group(group_values)))
            )
            .withColumn(
                "_ticket", rng.below(",".join(column_mapping), F.col("_total")) + 1
            )
            .withColumn("_cell", _cell("_ticket"))
        )
        in_weight_range = F.col("_ticket").between(
            F.col("_drawn.range_start"), F.col("_drawn.range_end")
        )
        return (
            self._cells.attach(with_draws)
            .filter(F.col("_drawn").isNull() | in_weight_range)
            .withColumns(
                {
                    target: F.coalesce(target, f"_drawn.{source}")
                    for target, source in column_mapping.items()
                }
            )
            .select(*rows.columns)
        )


def _build_weight_totals_transform(
    candidates: DataFrame, weight: Column, is_one_group: bool
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds each group's total weight and bucket width, by join or, for one group, as literals."""
    aggregations = [
        F.sum(weight).alias("_total"),
        integer_divide(F.sum(weight), F.count("*")).alias("_width"),
    ]
    totals = candidates.groupBy("_urn").agg(*aggregations)
    if not is_one_group:
        return Lookup(materialize(totals), "_urn").attach
    _, total_weight, bucket_width = totals.first() or (None, 0, 1)
    return lambda rows: rows.withColumns(
        {"_total": F.lit(total_weight), "_width": F.lit(bucket_width)}
    )


def _group(values: Sequence[Column]) -> Column:
    return F.struct(
        *(
            value.alias(f"part_{index}")
            for index, value in enumerate(values or [F.lit(0)])
        )
    )


def _cell(column: str) -> Column:
    return integer_divide(F.col(column) - 1, F.col("_width"))


def repeat_rows(rows: DataFrame, num_repeats: Column, name: str) -> DataFrame:
    """Repeat each row ``num_repeats`` times, numbered from 1 in column ``name``. Large counts are split across tasks."""
    chunk_starts = F.sequence(
        F.lit(1).cast("bigint"), num_repeats, F.lit(REPEATS_PER_CHUNK)
    )
    chunks = rows.filter(num_repeats > 0).withColumn("_first", F.explode(chunk_starts))
    repeat_indices = F.sequence(
        "_first", F.least(num_repeats, F.col("_first") + (REPEATS_PER_CHUNK - 1))
    )
    return repartition_for_explode(chunks, *chunks.columns).select(
        *rows.columns, F.explode(repeat_indices).alias(name)
    )


def total_quota(rows: DataFrame, quota_column: str) -> int:
    """Return the maximum number of draws the quotas allow. Null and negative quotas count as 0."""
    return rows.agg(count_or_zero(F.sum(F.greatest(quota_column, F.lit(0))))).first()[0]


def quota_sample(
    rows: DataFrame, key: str, quota_column: str, num_draws: int, seed: int
) -> DataFrame:
    """Sample ``num_draws`` times, uniformly over rows with remaining quota, and add each row's count as ``draws``.

    Sequential draws cannot be parallelized. Instead, each row gets one exponential inter-arrival time per
    unit of quota, and the earliest arrivals across all rows form the sample. The exponential distribution
    is memoryless, so each successive arrival is uniform over the rows with remaining quota.
    """
    by_quota_bucket = rows.filter(F.col(quota_column) > 0).groupBy(
        F.floor(4 * F.log2(quota_column))
    )
    classes = (
        by_quota_bucket.agg(F.min(quota_column), F.sum(quota_column), F.count("*"))
        .toDF("size", "least", "total", "rows")
        .collect()
    )
    capacity = sum(quota_class.total for quota_class in classes)
    if not 0 <= num_draws <= capacity:
        raise ValueError(
            f"cannot make {num_draws} draws: the quotas allow from 0 to {capacity}"
        )
    arrivals = _generate_arrival_times(
        rows.select(
            key, F.least(count_or_zero(quota_column), F.lit(num_draws)).alias("turns")
        ),
        key,
        seed,
    )
    early_arrivals = materialize_to_parquet(
        arrivals.filter(
            F.col("arrival")
            <= _estimate_arrival_cutoff(classes, num_draws) * TICKS_PER_UNIT
        )
    )
    candidates = (
        early_arrivals
        if early_arrivals.count() >= num_draws
        else materialize_to_parquet(arrivals)
    )
    sampled = get_first_n_rows(
        candidates,
        num_draws,
        ["arrival", KeyedRandom(seed, (key,)).fraction("tie"), key],
    )
    draw_counts = sampled.groupBy(key).agg(F.count("*").alias("draws"))
    return rows.join(draw_counts, key, "left").select(
        *rows.columns, count_or_zero("draws").alias("draws")
    )


def _estimate_arrival_cutoff(classes: Sequence[Row], num_draws: int) -> float:
    """Estimate a time that covers ``num_draws`` arrivals with high probability, to avoid materializing later ones.

    By time t, a row with quota q has an expected arrival count of at least q * (1 - exp(-t / q)).
    """
    target_arrivals = num_draws + 6 * math.sqrt(num_draws) + 6
    candidate_cutoffs = (1.05**exponent for exponent in range(-600, 600))
    valid_cutoffs = (
        t
        for t in candidate_cutoffs
        if sum(-c.rows * c.least * math.expm1(-t / c.least) for c in classes)
        >= target_arrivals
    )
    return next(valid_cutoffs, math.inf)


def _generate_arrival_times(rows: DataFrame, key: str, seed: int) -> DataFrame:
    """Generate ``turns`` arrival times for each row. Only series longer than one chunk need a sliced window."""
    interarrival_ticks = F.ceil(
        -F.log(KeyedRandom(seed, (key, "turn")).fraction("wait")) * TICKS_PER_UNIT
    )
    num_arrivals = F.col("turns").cast("bigint")
    short_series = (
        repartition_for_explode(
            rows.filter(num_arrivals.between(1, REPEATS_PER_CHUNK)), key
        )
        .select(key, F.explode(F.sequence(F.lit(1), num_arrivals)).alias("turn"))
        .select(
            key,
            F.sum(interarrival_ticks)
            .over(Window.partitionBy(key).orderBy("turn"))
            .alias("arrival"),
        )
    )
    long_series = rows.filter(num_arrivals > REPEATS_PER_CHUNK)
    if long_series.isEmpty():
        return short_series
    long_series = with_running_totals(
        repeat_rows(long_series, num_arrivals, "turn"),
        [RunningTotal("arrival", interarrival_ticks)],
        ["turn"],
        [key],
    )
    return short_series.unionByName(long_series.select(*short_series.columns))
