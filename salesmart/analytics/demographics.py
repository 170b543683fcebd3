"""Sales by customer demographics and geography."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.analytics.customers import with_lifetime_sales
from salesmart.analytics.sales import filter_complete_sales
from salesmart.functions.calendar import month_start
from salesmart.functions.customers import age_in_years, sales_region
from salesmart.functions.measures import (
    money_sum,
    count_or_zero,
    safe_divide,
    sale_measures,
)
from salesmart.functions.parsing import normalize_text
from salesmart.operators.lookup import Lookup
from salesmart.sources.sheets import get_populated_cities

AGE_BAND_YEARS = 10


def get_customer_regions(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each customer's sales region, order count, and count of orders recorded under another region."""
    regions = sorted({*shop.PROVINCE_REGIONS.values(), shop.DEFAULT_REGION})
    counts_by_region = F.map_from_arrays(
        F.lit(regions),
        F.array(*(F.count_if(F.col("region") == name) for name in regions)),
    )
    order_counts = sales.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.count("region").alias("located"),
        counts_by_region.alias("by_region"),
    )
    customer_regions = customers.select(
        F.col("id").alias("customer_id"),
        F.col("region").alias("province"),
        sales_region("region").alias("sales_region"),
    )
    return customer_regions.join(order_counts, "customer_id", "left").select(
        *customer_regions.columns,
        count_or_zero("orders").alias("orders_count"),
        count_or_zero(
            F.col("located") - F.col("by_region")[F.col("sales_region")]
        ).alias("orders_elsewhere"),
    )


def compute_city_penetration(
    cities: DataFrame, customers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute customers, buyers, revenue and penetration per listed city, using trimmed, case-insensitive join keys."""
    join_keys = [
        normalize_text("region").alias("region_key"),
        normalize_text("city").alias("city_key"),
    ]
    deduplicated_cities = (
        get_populated_cities(cities)
        .groupBy(*join_keys)
        .agg(
            F.min_by(F.struct("region", "city", "population"), "sheet_row").alias(
                "listing"
            )
        )
    )
    city_metrics = (
        with_lifetime_sales(customers, sales)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("orders_count") > 0).alias("buyers"),
            money_sum().alias("sale_amount"),
        )
    )
    return (
        deduplicated_cities.join(city_metrics, ["region_key", "city_key"], "left")
        .select("listing.*", "customers", "buyers", "sale_amount")
        .fillna(0)
        .withColumn(
            "customers_per_1000", safe_divide(F.col("customers") * 1000, "population")
        )
    )


def aggregate_sales_by_age_and_gender(
    customers: DataFrame, sales: DataFrame, person_names: DataFrame
) -> DataFrame:
    """Aggregate sales by age band on the sale date and gender inferred from first name, each null if undetermined."""
    name_genders = (
        person_names.filter(
            (F.col("kind") == "first_name") & F.col("gender").isin(*shop.GENDERS)
        )
        .groupBy(normalize_text("spelling").alias("name"))
        .agg(
            F.when(F.min("gender") == F.max("gender"), F.min("gender")).alias("gender")
        )
    )
    demographics = Lookup(name_genders, "name").attach(
        customers.select(
            F.col("id").alias("customer_id"),
            "birthdate",
            normalize_text("first_name").alias("name"),
        )
    )
    age = age_in_years("birthdate", "day")
    age_band = F.when(
        age.between(shop.ADULT_AGE, shop.MAX_AGE),
        F.floor(age / AGE_BAND_YEARS) * AGE_BAND_YEARS,
    )
    return (
        filter_complete_sales(sales)
        .groupBy("customer_id", F.to_date("sale_time").alias("day"))
        .agg(*sale_measures())
        .join(demographics, "customer_id")
        .groupBy(age_band.cast("int").alias("age_band"), "gender")
        .agg(*_group_measures(buyers=F.count_distinct("customer_id")))
    )


def build_monthly_geography_rollup(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Roll up sales by month and the buyer's province and city, with the aggregation level in ``level``.

    A customer has one row per month and one location, so the row count equals the distinct buyer count.
    Only the grand total could double-count a customer, so it counts just their first month.
    """
    customer_locations = customers.select(
        F.col("id").alias("customer_id"), F.col("region").alias("province"), "city"
    )
    monthly_customer_sales = (
        filter_complete_sales(sales)
        .groupBy("customer_id", month_start("sale_time").alias("month"))
        .agg(*sale_measures())
        .withColumn(
            "is_first",
            F.row_number().over(Window.partitionBy("customer_id").orderBy("month"))
            == 1,
        )
        .join(customer_locations, "customer_id", "left")
    )
    is_grand_total = F.grouping("month") == 1
    level = (
        F.when(is_grand_total, "all")
        .when(F.grouping("province") == 1, "month")
        .when(F.grouping("city") == 1, "province")
        .otherwise("city")
    )
    buyer_count = F.when(is_grand_total, F.count_if("is_first")).otherwise(F.count("*"))
    totals = monthly_customer_sales.rollup("month", "province", "city").agg(
        *_group_measures(buyer_count), level.alias("level")
    )
    return totals.select("level", *totals.columns[:-1])


def _group_measures(buyers: Column) -> list[Column]:
    return [
        F.sum("sale_count").alias("sale_count"),
        buyers.alias("buyers"),
        money_sum().alias("sale_amount"),
        safe_divide(money_sum(), F.sum("sale_count")).alias("aov"),
    ]
