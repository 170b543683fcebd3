"""Customer reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart import shop
from salesmart.analytics import (
    calibration,
    customers,
    demographics,
    estimates,
    identity,
    trends,
)
from salesmart.queries.workspace import create_warehouse
from salesmart.schedule import SHOP_SCHEDULE
from salesmart.sources.dataset import Dataset
from salesmart.sources.warehouse import TableSpec

BUYER_SKETCHES = TableSpec(
    "buyer_sketches", "run_date date, region string, sketch binary"
)


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per customer, including customers with no purchases."""
    data = Dataset(spark, data_dir)
    return customers.get_customer_activity(data.customers, data.sales)


def customers_under_quota(
    spark: SparkSession, data_dir: str, per_tier: int = shop.SALES_PER_TIER
) -> DataFrame:
    """Return customers below their tier's lifetime sales quota, with their remaining quota."""
    data = Dataset(spark, data_dir)
    return customers.get_customers_under_quota(data.customers, data.sales, per_tier)


def assign_tiers(
    spark: SparkSession, data_dir: str, bounds: Sequence[int] = shop.TIER_SCORE_BOUNDS
) -> DataFrame:
    """Assign each customer a tier based on their revenue rank."""
    data = Dataset(spark, data_dir)
    return customers.assign_tiers_by_revenue(data.customers, data.sales, bounds)


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tier's actual share and sales with its configured values."""
    data = Dataset(spark, data_dir)
    return customers.tier_profile(data.customers, data.sales)


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = shop.SCORING_DAY
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(Dataset(spark, data_dir).sales, as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each registration-month cohort."""
    data = Dataset(spark, data_dir)
    return customers.compute_cohort_retention(data.customers, data.sales)


def active_buyers_trend(
    spark: SparkSession, data_dir: str, span_weeks: int = 52
) -> DataFrame:
    """Count new, returning and active buyers per week."""
    return trends.compute_active_buyers_trend(
        Dataset(spark, data_dir).sales, SHOP_SCHEDULE, span_weeks
    )


def map_customer_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer to a sales region and report their sales recorded in other regions."""
    data = Dataset(spark, data_dir)
    return demographics.get_customer_regions(data.customers, data.sales)


def city_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's customers, buyers and revenue relative to its population."""
    data = Dataset(spark, data_dir)
    return demographics.compute_city_penetration(
        data.table("cities"), data.customers, data.sales
    )


def sales_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the buyer's age band and the gender inferred from their first name."""
    data = Dataset(spark, data_dir)
    return demographics.aggregate_sales_by_age_and_gender(
        data.customers, data.sales, data.table("person_names")
    )


def monthly_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly sales by the buyer's province and city, with subtotals."""
    data = Dataset(spark, data_dir)
    return demographics.build_monthly_geography_rollup(data.customers, data.sales)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to a person, with that person's account and sales counts."""
    data = Dataset(spark, data_dir)
    return identity.resolve_identities(data.customers, data.sales)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a buyer sketch per week and region, then estimate distinct buyers from the sketches alone."""
    sketches = estimates.build_weekly_buyer_sketches(Dataset(spark, data_dir).sales)
    return estimates.estimate_distinct_buyers(
        create_warehouse(spark).store(BUYER_SKETCHES, sketches).read()
    )


def approx_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with a disproportionate share of sales (heavy hitters), such as shared or reseller accounts."""
    return estimates.find_heavy_buyers(Dataset(spark, data_dir).sales)


def calibrate_customer_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate customer weights to match both city populations and the configured tier shares."""
    data = Dataset(spark, data_dir)
    return calibration.calibrate_weights(data.customers, data.table("cities"))
