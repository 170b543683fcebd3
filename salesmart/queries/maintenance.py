"""Delete, reload and merge jobs, each run on working copies of the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.analytics.customers import with_lifetime_sales
from salesmart.functions.calendar import Period
from salesmart.functions.customers import registered_as_minor
from salesmart.plans import customers as customer_jobs
from salesmart.plans import orders as order_jobs
from salesmart.quality.gate import get_accepted_sales
from salesmart.queries.workspace import create_warehouse
from salesmart.schedule import SHOP_SCHEDULE
from salesmart.schemas import PERSON_FIELDS, SALE_FIELDS
from salesmart.sources.dataset import Dataset

FIRST_QUARTER = Period(date(2024, 1, 1), date(2024, 4, 1))
LAST_SUMMER = Period(date(2024, 6, 3), shop.ANALYSIS_END)


def deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales, keeping the first record loaded."""
    return order_jobs.store_deduplicated_orders(
        create_warehouse(spark), Dataset(spark, data_dir).sales
    ).read()


def reload_orders_from_files(
    spark: SparkSession, data_dir: str, period: Period = FIRST_QUARTER
) -> DataFrame:
    """Reload a period of stored sales from the accepted files. ``kept_id`` is set only for sales outside the period."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    orders = order_jobs.store_orders(warehouse, data.sales)
    order_jobs.reload_orders(
        warehouse, get_accepted_sales(data.archive, SHOP_SCHEDULE), period
    )
    return orders.read().select(
        "id",
        F.when(~period.holds("sale_time"), F.col("id")).alias("kept_id"),
        *SALE_FIELDS
    )


def merge_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert and return the delivered sales that belong to known customers and are not yet stored."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    order_jobs.store_orders(warehouse, data.sales)
    accepted_sales = get_accepted_sales(data.archive, SHOP_SCHEDULE)
    return order_jobs.merge_new_sales(warehouse, accepted_sales, data.customers).drop(
        "run_date"
    )


def cascade_delete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete customers who registered as minors, cascade the delete to their sales, and return the remaining sales."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    orders = order_jobs.store_orders(warehouse, data.sales)
    customer_jobs.store_customers(warehouse, data.customers)
    customer_jobs.delete_customers(warehouse, registered_as_minor())
    return orders.read().drop("run_date")


def reload_customers(
    spark: SparkSession, data_dir: str, period: Period = LAST_SUMMER
) -> DataFrame:
    """Reload a registration period from the signups and return all customers with their remaining sales counts."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    orders = order_jobs.store_orders(warehouse, data.sales)
    customers = customer_jobs.store_customers(warehouse, data.customers)
    customer_jobs.reload_customers(warehouse, data.table("signups"), period)
    customers_with_counts = with_lifetime_sales(customers.read(), orders.read())
    return customers_with_counts.select(
        F.col("customer_id").alias("id"), *PERSON_FIELDS, "signup_no", "orders_count"
    )


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the signups into the customer table and return it with the ``action`` taken on each customer."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    customers = customer_jobs.store_customers(warehouse, data.customers)
    changes = customer_jobs.upsert_customers(warehouse, data.table("signups"))
    return (
        customers.read()
        .select("id", *PERSON_FIELDS)
        .join(changes, "id", "left")
        .fillna("kept", ["action"])
    )
