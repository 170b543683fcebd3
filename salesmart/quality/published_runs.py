"""Reconcile a warehouse's sales, staging and serving tables, which are not committed in a single transaction.

Both comparisons use a union and an aggregation instead of a join. This makes them null-safe and NaN-safe, and
skewed keys (such as a product with a third of all sales) are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import money_or_zero, money_sum, count_or_zero
from salesmart.operators.rows import union_all
from salesmart.schedule import Schedule
from salesmart.schemas import WEEKLY_KEY


def audit_published_runs(
    sales: DataFrame,
    staging: DataFrame,
    serving: DataFrame,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Return each table's row count and revenue, with a consistency flag, per scheduled or stored run date.

    ``staging_mismatches`` counts the (region, product) keys whose totals differ between sales and staging or that
    exist in only one of them. ``serving_mismatches`` counts the row inserts and deletes needed to match staging.
    """
    comparison = _compare_staging_to_sales(sales, staging).join(
        _compare_serving_to_staging(staging, serving), "run_date", "full"
    )
    if schedule:
        comparison = comparison.join(
            schedule.calendar(sales.sparkSession), "run_date", "full"
        )
    return comparison.select(
        "run_date",
        *(
            count_or_zero(name).alias(name)
            for name in ("sale_rows", "staged_rows", "served_rows")
        ),
        *(
            money_or_zero(name).alias(name)
            for name in ("sale_amount", "staged_amount", "served_amount")
        ),
        *(
            count_or_zero(name).alias(name)
            for name in ("staging_mismatches", "serving_mismatches")
        ),
    ).withColumn(
        "agrees", F.col("staging_mismatches") + F.col("serving_mismatches") == 0
    )


def _union_with_sign(source: DataFrame, target: DataFrame, *columns: str) -> DataFrame:
    """Union both tables, adding a ``sign`` column of 1 for source rows and -1 for target rows."""
    return union_all(
        *(
            df.select(*columns, F.lit(sign).alias("sign"))
            for df, sign in ((source, 1), (target, -1))
        )
    )


def _compare_staging_to_sales(sales: DataFrame, staging: DataFrame) -> DataFrame:
    is_sale = F.col("sign") > 0
    amount = F.col("sale_amount")
    product_totals = (
        _union_with_sign(sales, staging, *WEEKLY_KEY, "quantity", "sale_amount")
        .groupBy(*WEEKLY_KEY)
        .agg(
            F.count_if(is_sale).alias("sale_rows"),
            F.count_if(~is_sale).alias("staged_rows"),
            money_or_zero(F.sum(F.when(is_sale, amount))).alias("sale_amount"),
            money_or_zero(F.sum(F.when(~is_sale, amount))).alias("staged_amount"),
            count_or_zero(
                F.sum(F.col("sign") * F.col("quantity").cast("decimal(20,0)"))
            ).alias("units_apart"),
        )
    )
    is_unmatched = F.least("sale_rows", "staged_rows") == 0
    has_discrepancy = (
        is_unmatched | (F.col("units_apart") != 0) | (amount != F.col("staged_amount"))
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("sale_rows", "staged_rows", "sale_amount", "staged_amount")
    )
    return product_totals.groupBy("run_date").agg(
        *sum_exprs, F.count_if(has_discrepancy).alias("staging_mismatches")
    )


def _compare_serving_to_staging(staging: DataFrame, serving: DataFrame) -> DataFrame:
    compare_columns = *WEEKLY_KEY, "quantity", "sale_amount", "aov"
    count_exprs = F.count_if(F.col("sign") < 0).alias("served"), F.abs(
        F.sum("sign")
    ).alias("apart")
    return (
        _union_with_sign(staging, serving, *compare_columns)
        .groupBy(*compare_columns)
        .agg(*count_exprs)
        .groupBy("run_date")
        .agg(
            F.sum("served").alias("served_rows"),
            money_sum(F.col("served") * F.col("sale_amount")).alias("served_amount"),
            F.sum("apart").alias("serving_mismatches"),
        )
    )
