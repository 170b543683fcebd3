"""Machine learning queries. The default cutoffs hold out the last weeks of the year for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart import shop
from salesmart.models import (
    demand,
    recommendations,
    repeat_purchase,
    segments,
    tiers,
    unusual_sales,
)
from salesmart.sources.dataset import Dataset


def forecast_product_demand(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 29)
) -> DataFrame:
    """Forecast each product's unit sales for the next four weeks and compare them with actuals."""
    return demand.forecast_demand(Dataset(spark, data_dir).sales, cutoff)


def predict_customer_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's tier with a model trained on the purchases of customers with known tiers."""
    data = Dataset(spark, data_dir)
    return tiers.predict_tiers(data.customers, data.sales)


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict each buyer's probability of a repeat purchase within eight weeks."""
    data = Dataset(spark, data_dir)
    return repeat_purchase.predict_repeat_purchase(data.customers, data.sales, cutoff)


def segment_customers(
    spark: SparkSession, data_dir: str, as_of: date = shop.SCORING_DAY
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value."""
    return segments.segment_customers(Dataset(spark, data_dir).sales, as_of)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 3)
) -> DataFrame:
    """Recommend five products to each buyer, excluding those already purchased."""
    return recommendations.recommend_products(Dataset(spark, data_dir).sales, cutoff)


def score_unusual_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank complete sales by anomaly score, with a reason for each flagged sale."""
    data = Dataset(spark, data_dir)
    return unusual_sales.score_unusual_sales(
        data.sales, data.customers, data.table("goods")
    )
