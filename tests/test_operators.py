"""Tests that the skew-safe operators match their built-in Spark equivalents and distribute work across tasks."""

import random
from bisect import bisect_left
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesmart.operators.ids import run_scoped_id, with_serial_ids
from salesmart.operators.lookup import Lookup, fits_broadcast
from salesmart.operators.ordering import (
    RunningTotal,
    get_first_n_rows,
    nulls_last,
    with_lag,
    with_running_totals,
)
from salesmart.operators.quantiles import with_quantile_scores
from salesmart.operators.rows import filter_values, find_orphan_keys
from salesmart.operators.sketches import estimate_frequent_keys
from salesmart.scratch import create_inline_table
from salesmart.session import setting
from tests.helpers import rows_of, collect_column

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame with about 50% of rows on one hot key, 10% null keys, and tied or null times."""
    rng = random.Random(1)
    keys = ["hot"] * 50 + [None] * 10 + [f"k{index}" for index in range(40)]
    rows = [
        (
            id,
            rng.choice(keys),
            rng.choice([None, 1, 1, 1, 2, rng.randrange(99)]),
            rng.choice([None, -2, 3, 5]),
        )
        for id in range(NUM_ROWS)
    ]
    return (
        create_inline_table(spark, rows, "id bigint, key string, time int, value int")
        .repartition(8)
        .checkpoint()
    )


def get_max_task_share(spark, df):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partition_sizes = Counter(
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
        )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    ("partition_by", "within"), [((), ()), (("key",), ()), ((), ("key",))]
)
def test_running_totals_match_window_functions(skewed, partition_by, within):
    totals = [
        RunningTotal("number", F.lit(1)),
        RunningTotal("total", F.col("value"), within),
    ]
    order_by = [F.col("time").asc_nulls_last(), "id"]
    expected = skewed.select(
        "*",
        F.row_number()
        .over(Window.partitionBy(*partition_by).orderBy(*order_by))
        .alias("number"),
        F.sum(F.zeroifnull("value"))
        .over(Window.partitionBy(*partition_by, *within).orderBy(*order_by))
        .alias("total"),
    )
    assert rows_of(
        with_running_totals(skewed, totals, [*nulls_last("time"), "id"], partition_by)
    ) == rows_of(expected)


def test_with_lag_matches_window_lag(skewed):
    expected = skewed.withColumn(
        "before", F.lag("value").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert rows_of(
        with_lag(skewed, "before", "value", ["time", "id"], ["key"])
    ) == rows_of(expected)


def test_running_totals_spread_hot_key_across_tasks(spark, skewed):
    with setting(spark, "spark.sql.shuffle.partitions", "32"):
        result = with_running_totals(
            skewed, [RunningTotal("number", F.lit(1))], ["time", "id"], ["key"]
        )
        assert get_max_task_share(spark, result) < 0.25


@pytest.mark.parametrize("count", [0, 1, 1234, NUM_ROWS - 1, NUM_ROWS + 1])
def test_first_n_rows_match_order_by_limit(skewed, count):
    assert rows_of(get_first_n_rows(skewed, count, ["time", "id"])) == rows_of(
        skewed.orderBy("time", "id").limit(count)
    )


def test_quantile_scores_count_strictly_lower_values(skewed):
    scored_rows = rows_of(
        with_quantile_scores(skewed.fillna(0), {"score": F.col("time")}, levels=101),
        "time",
        "score",
    )
    times = [time for time, _ in scored_rows]
    assert [score for _, score in scored_rows] == [
        101 * bisect_left(times, time) // NUM_ROWS for time in times
    ]


@pytest.mark.parametrize(
    ("method", "how"),
    [("attach", "left"), ("attach_matching", "inner"), ("unmatched", "anti")],
)
def test_salted_lookup_matches_unsalted_join(
    spark, skewed, without_broadcasts, method, how
):
    lookup_df = create_inline_table(
        spark, [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)], "key string, extra int"
    )
    expected = skewed.join(lookup_df, "key", how)
    assert rows_of(
        getattr(Lookup(lookup_df, "key"), method)(skewed), *expected.columns
    ) == rows_of(expected)


def test_salted_lookup_spreads_identical_rows_across_tasks(
    spark, skewed, without_broadcasts
):
    lookup_df = create_inline_table(spark, [("hot", 1)], "key string, extra int")
    with setting(spark, "spark.sql.shuffle.partitions", "32"):
        assert (
            get_max_task_share(
                spark, Lookup(lookup_df, "key").attach(skewed.select("key"))
            )
            < 0.25
        )


def test_fits_broadcast_accounts_for_string_length(spark):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "10KB"):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(
            spark.range(100).withColumn("text", F.repeat(F.lit("x"), 200))
        )


def test_frequent_key_counts_are_underestimated_within_error_bound(skewed):
    times = skewed.select(F.zeroifnull("time").cast("bigint").alias("time"))
    estimates = dict(rows_of(estimate_frequent_keys(times, "time", error=0.1)))
    exact_counts = Counter(collect_column(times, "time"))
    assert len(estimates) < len(exact_counts)
    assert all(
        0 <= count - estimates.get(time, 0) <= 0.1 * NUM_ROWS
        for time, count in exact_counts.items()
    )


def test_serial_ids_continue_without_gaps(skewed):
    assert collect_column(with_serial_ids(skewed.drop("id"), after=7), "id") == list(
        range(8, NUM_ROWS + 8)
    )


def test_run_scoped_ids_increase_with_run_date_across_loads(skewed):
    earlier_ids, later_ids = (
        collect_column(
            skewed.coalesce(3)
            .withColumn("run_date", F.lit(run_date))
            .withColumn("id", run_scoped_id(3)),
            "id",
        )
        for run_date in (date(2024, 5, 14), date(2024, 5, 21))
    )
    assert len(set(earlier_ids)) == NUM_ROWS
    assert 0 < earlier_ids[0] <= earlier_ids[-1] < later_ids[0]


def test_run_scoped_ids_support_hundreds_of_millions_of_rows_per_partition(spark):
    df = spark.range(2**28 + 2, numPartitions=1).withColumn(
        "run_date", F.lit(date(2024, 5, 14))
    )
    assert (
        df.select(run_scoped_id(1).alias("id"))
        .agg(F.max("id") - F.min("id"))
        .first()[0]
        == 2**28 + 1
    )


def test_null_keys_match_no_filter_values_and_are_not_orphans(spark):
    df = create_inline_table(spark, [("a",), ("b",), ("b",), (None,)], "key string")
    assert collect_column(filter_values(df, "key", keep=["a"]), "key") == ["a"]
    assert collect_column(filter_values(df, "key", keep=[]), "key") == []
    assert collect_column(filter_values(df, "key", drop=["b"]), "key") == [None, "a"]
    assert rows_of(find_orphan_keys(df, "key", df.filter("key = 'a'"), "key")) == [
        ("b", 2)
    ]
