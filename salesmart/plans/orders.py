"""Maintenance of the orders table, which stores sales partitioned by week of sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.analytics.sales import with_run_date
from salesmart.functions.calendar import Period
from salesmart.operators.ids import with_serial_ids
from salesmart.operators.lookup import Lookup, fits_broadcast
from salesmart.operators.rows import deduplicate, get_max_id, union_all, value_counts
from salesmart.schemas import SALE_SCHEMA, SALE_FIELDS, STORED_SALE_SCHEMA
from salesmart.scratch import materialize_to_parquet
from salesmart.sources.warehouse import Table, TableSpec, Warehouse

ORDERS = TableSpec(
    "orders",
    f"{STORED_SALE_SCHEMA}, run_date date",
    partition_by="run_date",
    holds_facts=True,
)
DEDUPLICATED_ORDERS = TableSpec(
    "deduplicated_orders", f"{STORED_SALE_SCHEMA}, copies bigint"
)
UNKNOWN_CUSTOMER_SALES = TableSpec(
    "unknown_customer_sales", f"{SALE_SCHEMA}, row_count bigint"
)


def store_orders(warehouse: Warehouse, sales: DataFrame) -> Table:
    """Overwrite the orders table with ``sales``."""
    return warehouse.store(ORDERS, with_run_date(sales))


def store_deduplicated_orders(warehouse: Warehouse, sales: DataFrame) -> Table:
    """Deduplicate and store sales, keeping each sale's first id and its occurrence count in ``copies``."""
    return warehouse.store(
        DEDUPLICATED_ORDERS, deduplicate(sales.select("id", *SALE_FIELDS))
    )


def reload_orders(warehouse: Warehouse, sales: DataFrame, period: Period) -> None:
    """Reload the orders in ``period`` from ``sales``, assigning new ids. Only affected partitions are rewritten."""
    orders = warehouse.table(ORDERS)
    in_period = period.holds("sale_time")
    to_insert = with_run_date(
        with_serial_ids(
            sales.filter(in_period).select(*SALE_FIELDS), get_max_id(orders.read())
        )
    )
    weeks = orders.partitions_of(union_all(orders.read().filter(in_period), to_insert))
    orders.replace(union_all(orders.read(weeks).filter(~in_period), to_insert), weeks)


def find_new_sales(orders: Table, sales: DataFrame) -> DataFrame:
    """Anti-join already deduplicated ``sales`` to ``orders`` on all six fields, scanning only matching partitions."""
    join_keys = list(SALE_FIELDS)
    existing = orders.read(orders.partitions_of(with_run_date(sales))).select(join_keys)
    if fits_broadcast(sales.select(join_keys)):
        existing = existing.join(F.broadcast(sales), join_keys, "left_semi")
    return sales.join(existing.distinct(), join_keys, "left_anti")


def merge_new_sales(
    warehouse: Warehouse, sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Deduplicate complete sales, insert those not already in the table, and return the inserted rows as stored.

    Sales with an unknown customer are rejected and written to ``UNKNOWN_CUSTOMER_SALES`` with their row counts.
    """
    orders = warehouse.table(ORDERS)
    customer_lookup = Lookup(
        customers.select(
            F.col("id").alias("customer_id"), F.lit(True).alias("is_known")
        ),
        "customer_id",
    )
    incoming = customer_lookup.attach(
        materialize_to_parquet(value_counts(sales, *SALE_FIELDS))
    )
    warehouse.store(UNKNOWN_CUSTOMER_SALES, incoming.filter(F.col("is_known").isNull()))
    max_id = get_max_id(orders.read())
    new_sales = find_new_sales(orders, incoming.filter("is_known").select(*SALE_FIELDS))
    orders.append(with_run_date(with_serial_ids(new_sales, max_id)))
    return orders.read().filter(F.col("id") > max_id)
