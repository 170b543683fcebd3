"""Sales and product reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart import shop
from salesmart.analytics import estimates, products, sales, trends
from salesmart.functions.calendar import Period
from salesmart.operators.rows import filter_values, union_all
from salesmart.schedule import SHOP_SCHEDULE
from salesmart.sources.dataset import Dataset

ANALYSIS_PERIOD = Period(shop.ANALYSIS_START, shop.ANALYSIS_END)


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and average order value by week, region and product."""
    return sales.aggregate_weekly_sales(Dataset(spark, data_dir).sales)


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales count, revenue and average order value per region and per product."""
    return sales.sales_totals(Dataset(spark, data_dir).sales)


def sales_with_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by region and product, alongside the region and product totals."""
    return sales.aggregate_sales_with_group_totals(Dataset(spark, data_dir).sales)


def number_sales_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless sequence numbers to all sales in time order, with cumulative revenue per region."""
    return sales.add_sequence_numbers(Dataset(spark, data_dir).sales)


def regional_extract(
    spark: SparkSession,
    data_dir: str,
    regions: Sequence[str] = ("North", "East", "West"),
    excluded_products: Sequence[str] = ("000042",),
) -> DataFrame:
    """Return sales in the given regions, excluding the given products."""
    regional_sales = filter_values(
        Dataset(spark, data_dir).sales, "region", keep=regions
    )
    return filter_values(regional_sales, "product_id", drop=excluded_products)


def weekly_region_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's weekly time series for each region, including outage weeks."""
    return trends.build_weekly_region_series(
        Dataset(spark, data_dir).sales, SHOP_SCHEDULE
    )


def count_against_target(
    spark: SparkSession,
    data_dir: str,
    customer_target: int = shop.CUSTOMER_TARGET,
    sales_target: int = shop.SALES_TARGET,
) -> DataFrame:
    """Compare customer and sales counts with their targets for each run date."""
    data = Dataset(spark, data_dir)
    return union_all(
        trends.compute_target_progress(
            data.customers, "registered_at", "customers", customer_target, SHOP_SCHEDULE
        ),
        trends.compute_target_progress(
            data.sales, "sale_time", "sales", sales_target, SHOP_SCHEDULE
        ),
    )


def clip_reporting_weeks(
    spark: SparkSession, data_dir: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Summarize reporting weeks clipped to a period, with revenue per day so that partial weeks are comparable."""
    data = Dataset(spark, data_dir)
    return trends.summarize_weeks_in_period(data.customers, data.sales, period)


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Return daily sales per region, flagging outliers against the day-of-week baseline."""
    return trends.detect_daily_volume_anomalies(Dataset(spark, data_dir).sales, period)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts by week and region."""
    return estimates.estimate_amount_quantiles(Dataset(spark, data_dir).sales)


def top_products_weekly(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the best-selling products for each week and region."""
    return products.get_top_products(
        sales.aggregate_weekly_sales(Dataset(spark, data_dir).sales), count
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by their contribution to each region's revenue."""
    return products.assign_abc_classes(Dataset(spark, data_dir).sales)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchased products by number of shared buyers."""
    return products.find_co_purchased_products(Dataset(spark, data_dir).sales)


def product_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the graph of customers' consecutive purchases."""
    return products.compute_product_centrality(Dataset(spark, data_dir).sales)
