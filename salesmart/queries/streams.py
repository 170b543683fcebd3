"""Streaming queries that replay the stored tables in increments, restarting the job between increments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from salesmart.queries.workspace import create_warehouse
from salesmart.schedule import SHOP_SCHEDULE
from salesmart.sources.dataset import Dataset
from salesmart.streaming.customers import (
    CustomerVisits,
    QuotaTracker,
    SignupConversions,
)
from salesmart.streaming.deliveries import replay_deliveries
from salesmart.streaming.feeds import replay
from salesmart.streaming.sales import (
    PriceAlerts,
    RegionInactivityGaps,
    SalesDeduplicator,
    WeeklySales,
)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and ingest regional files as they arrive, with redeliveries replacing earlier versions."""
    return replay_deliveries(
        create_warehouse(spark), SHOP_SCHEDULE, Dataset(spark, data_dir).archive
    )


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the weekly aggregates from the sales stream, including late-arriving sales."""
    return replay(WeeklySales(create_warehouse(spark)), Dataset(spark, data_dir).sales)


def stream_deduplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a sales stream in which duplicates arrive with new ids."""
    return replay(
        SalesDeduplicator(create_warehouse(spark)), Dataset(spark, data_dir).sales
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming sale that has no list price or deviates too far from it."""
    data = Dataset(spark, data_dir)
    return replay(PriceAlerts(create_warehouse(spark), data.table("goods")), data.sales)


def stream_region_silences(
    spark: SparkSession, data_dir: str, gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Detect regional outages from long inactivity gaps in the sales stream."""
    return replay(
        RegionInactivityGaps(create_warehouse(spark), gap),
        Dataset(spark, data_dir).sales,
    )


def stream_quota_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's sales against their quota and record when it was reached."""
    data = Dataset(spark, data_dir)
    return replay(QuotaTracker(create_warehouse(spark), data.customers), data.sales)


def stream_signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the registration and sales streams to find purchases in a customer's first week."""
    data = Dataset(spark, data_dir)
    return replay(
        SignupConversions(create_warehouse(spark)), data.customers, data.sales
    )


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming single-product sales into customer visits to compute basket values."""
    return replay(
        CustomerVisits(create_warehouse(spark)), Dataset(spark, data_dir).sales
    )
