"""Approximate aggregates from mergeable sketches, for metrics whose exact value requires shuffling all sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.analytics.sales import with_run_date
from salesmart.operators.rows import drop_incomplete
from salesmart.operators.sketches import estimate_frequent_keys

# 2**14 registers take 16 KB and give a standard error of 0.8%.
BUYER_SKETCH_BITS = 14

# Items per KLL level; keeps the quantile rank error within about 0.03% of the group size.
AMOUNT_SKETCH_ITEMS = 8192

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_weekly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the buyers for each run date and region."""
    return (
        with_run_date(drop_incomplete(sales, "customer_id", "region", "sale_time"))
        .groupBy("run_date", "region")
        .agg(F.hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over a week and region cube. Merges sketches, as distinct counts are not additive."""
    level = F.get(
        F.lit(["week_region", "week", "region", "all"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("run_date", "region")
        .agg(
            level.alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
        .select("level", "run_date", "region", "buyers")
    )


def estimate_amount_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts for each run date and region.

    The KLL sketch stores integer cents, so each estimate is an exact amount present in the data.
    """
    cents = (F.col("sale_amount") * 100).cast("bigint")
    sketches = (
        with_run_date(drop_incomplete(sales, "sale_amount", "region", "sale_time"))
        .groupBy("run_date", "region")
        .agg(
            F.count("*").alias("sale_count"),
            F.kll_sketch_agg_bigint(cents, AMOUNT_SKETCH_ITEMS).alias("sketch"),
        )
    )
    for name, rank in QUANTILES.items():
        estimate = (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).cast(
                "decimal(18,0)"
            )
            / 100
        )
        sketches = sketches.withColumn(name, estimate.cast("decimal(18,2)"))
    return sketches.drop("sketch")


def find_heavy_buyers(sales: DataFrame, error: float = 0.0001) -> DataFrame:
    """Find heavy hitters by share of sale count: all accounts with at least ``2 * error``, none below ``error``."""
    buyers = drop_incomplete(sales.select("customer_id"))
    total_sales = buyers.count()
    return (
        estimate_frequent_keys(buyers, "customer_id", error)
        .filter(F.col("estimate") >= error * total_sales)
        .select(
            "customer_id",
            F.col("estimate").alias("sale_count"),
            F.lit(total_sales).cast("bigint").alias("total_sales"),
        )
    )
