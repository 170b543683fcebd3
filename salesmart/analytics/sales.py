"""Units, revenue and average order value by week, region and product.

Aggregates use only sales with all six fields populated. Sales are not deduplicated, and strings are compared exactly.
Averages are always per sale, computed from exact sums and counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import run_date_of
from salesmart.functions.measures import (
    MONEY_TYPE,
    money_sum,
    safe_divide,
    sale_measures,
)
from salesmart.operators.lookup import Lookup
from salesmart.operators.ordering import RunningTotal, nulls_last, with_running_totals
from salesmart.operators.rows import drop_incomplete
from salesmart.schemas import SALE_FIELDS, WEEKLY_KEY
from salesmart.scratch import materialize


def filter_complete_sales(sales: DataFrame) -> DataFrame:
    """Return the sales with all six fields populated."""
    return drop_incomplete(sales, *SALE_FIELDS)


def with_run_date(sales: DataFrame) -> DataFrame:
    """Add the ``run_date`` whose reporting week contains each sale's ``sale_time``."""
    return sales.withColumn("run_date", run_date_of("sale_time"))


def aggregate_booked_sales(sales: DataFrame) -> DataFrame:
    """Compute ``sale_count``, ``quantity``, ``sale_amount`` and ``aov`` per assigned run date, region and product."""
    return (
        sales.groupBy(*WEEKLY_KEY)
        .agg(*sale_measures())
        .withColumn("aov", safe_divide("sale_amount", "sale_count"))
    )


def aggregate_weekly_sales(sales: DataFrame) -> DataFrame:
    """Compute units, revenue and average order value (``aov``) for each week of sale, region and product."""
    return aggregate_booked_sales(with_run_date(filter_complete_sales(sales))).drop(
        "sale_count"
    )


def compute_regional_product_totals(sales: DataFrame) -> DataFrame:
    """Compute all-time ``sale_count`` and ``sale_amount`` for each region and product."""
    return (
        filter_complete_sales(sales)
        .groupBy("region", "product_id")
        .agg(*sale_measures())
        .drop("quantity")
    )


def sales_totals(sales: DataFrame) -> DataFrame:
    """Compute sale count, revenue and average sale amount for each ``member`` of the region and product dimensions."""
    return (
        compute_regional_product_totals(sales)
        .groupingSets([["region"], ["product_id"]], "region", "product_id")
        .agg(F.sum("sale_count").alias("sale_count"), money_sum().alias("sale_amount"))
        .select(
            F.when(F.col("region").isNull(), "product")
            .otherwise("region")
            .alias("dimension"),
            F.coalesce("region", "product_id").alias("member"),
            "sale_count",
            "sale_amount",
            safe_divide("sale_amount", "sale_count").alias("average_sale_amount"),
        )
    )


def aggregate_sales_with_group_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by region and product, adding the region and product totals to each row.

    A product has one row per region, so its window partition is small. A region has a row for every product,
    so its totals are aggregated and joined instead.
    """
    region_product_totals = materialize(compute_regional_product_totals(sales))
    region_totals = region_product_totals.groupBy("region").agg(
        F.sum("sale_count").alias("region_count"), money_sum().alias("region_amount")
    )
    product_window = Window.partitionBy("product_id")
    return (
        Lookup(region_totals, "region")
        .attach(region_product_totals)
        .withColumn("region_average", safe_divide("region_amount", "region_count"))
        .withColumn("product_count", F.sum("sale_count").over(product_window))
        .withColumn(
            "product_amount", F.sum("sale_amount").over(product_window).cast(MONEY_TYPE)
        )
        .withColumn("product_average", safe_divide("product_amount", "product_count"))
    )


def add_sequence_numbers(sales: DataFrame) -> DataFrame:
    """Assign gapless sequence numbers in time order, overall and by region, with each region's cumulative revenue."""
    running_totals = [
        RunningTotal("sale_no", F.lit(1)),
        RunningTotal("region_sale_no", F.lit(1), within=("region",)),
        RunningTotal("region_amount_to_date", F.col("sale_amount"), within=("region",)),
    ]
    projected_sales = sales.select("id", "region", "sale_amount", "sale_time")
    return with_running_totals(
        projected_sales, running_totals, [*nulls_last("sale_time"), "id"]
    ).drop("sale_amount", "sale_time")
