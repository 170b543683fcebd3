"""Pricing, seeded imputation and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.analytics.customers import get_customers_under_quota
from salesmart.enrichment import people, prices, privacy
from salesmart.functions.draws import KeyedRandom
from salesmart.operators import sampling
from salesmart.plans import customers as customer_jobs
from salesmart.queries.workspace import create_warehouse
from salesmart.schemas import NAME_FIELDS, LOCATION_FIELDS
from salesmart.scratch import materialize_to_parquet
from salesmart.sources import sheets
from salesmart.sources.dataset import Dataset

SEED = 1


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price list's decimal-comma strings and return one list price per product."""
    return sheets.normalize_prices(Dataset(spark, data_dir).table("goods"))


def price_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each sale from the price list and compute the difference from its recorded amount."""
    data = Dataset(spark, data_dir)
    return prices.with_list_prices(
        data.sales, prices.build_price_lookup(data.table("goods"))
    )


def city_weight_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's cumulative population range."""
    return people.build_city_weight_ranges(Dataset(spark, data_dir).table("cities"))


def assign_cities(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each customer a city by population-weighted sampling."""
    data = Dataset(spark, data_dir)
    return people.assign_cities(
        _select_customer_fields(data), data.table("cities"), _create_customer_rng(seed)
    )


def fill_names(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Impute missing names by sampling from the name lists, using a single gender per customer."""
    data = Dataset(spark, data_dir)
    return people.fill_names(
        _select_customer_fields(data, *NAME_FIELDS),
        data.table("person_names"),
        _create_customer_rng(seed),
    )


def fill_addresses(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Impute missing addresses by sampling from the known addresses in each customer's city."""
    data = Dataset(spark, data_dir)
    return people.fill_addresses(
        _select_customer_fields(data, *LOCATION_FIELDS),
        data.table("addresses"),
        _create_customer_rng(seed),
    )


def fill_customer_dates(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Impute missing registration times and birth dates with random values that satisfy the shop's rules."""
    return people.fill_dates(
        _select_customer_fields(Dataset(spark, data_dir), "registered_at", "birthdate"),
        _create_customer_rng(seed),
    )


def complete_signups(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Impute all missing signup fields from the lookup tables and store the result."""
    inputs = map(
        Dataset(spark, data_dir).table,
        ("signups", "cities", "addresses", "person_names"),
    )
    return customer_jobs.impute_signups(create_warehouse(spark), *inputs, seed).read()


def quota_sample(
    spark: SparkSession, data_dir: str, sample_size: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample customers below their quota. The sample size defaults to a quarter of the total remaining quota."""
    data = Dataset(spark, data_dir)
    eligible_customers = materialize_to_parquet(
        get_customers_under_quota(data.customers, data.sales).select(
            "customer_id", "remaining"
        )
    )
    if sample_size is None:
        sample_size = sampling.total_quota(eligible_customers, "remaining") // 4
    return sampling.quota_sample(
        eligible_customers, "customer_id", "remaining", sample_size, seed
    )


def shuffle_customer_names(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Permute each of the three name columns across customers, preserving name frequencies."""
    return privacy.shuffle_columns(
        Dataset(spark, data_dir).customers, "id", NAME_FIELDS, seed
    )


def _select_customer_fields(data: Dataset, *fields: str) -> DataFrame:
    return data.customers.select(F.col("id").alias("customer_id"), *fields)


def _create_customer_rng(seed: int) -> KeyedRandom:
    return KeyedRandom(seed, ("customer_id",))
