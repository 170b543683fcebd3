"""Streaming sales jobs: weekly aggregates, deduplication, price alerts and regional inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart import shop
from salesmart.analytics.sales import filter_complete_sales, with_run_date
from salesmart.enrichment.prices import find_price_alerts, build_price_lookup
from salesmart.functions.calendar import time_bucket
from salesmart.functions.measures import (
    merged_sale_measures,
    safe_divide,
    sale_measures,
)
from salesmart.operators.rows import deduplicate
from salesmart.plans.orders import find_new_sales
from salesmart.schemas import STORED_SALE_SCHEMA, WEEKLY_KEY
from salesmart.scratch import cached
from salesmart.sources.warehouse import TableSpec, Warehouse
from salesmart.streaming.job import BATCH_ID_COLUMN, StreamJob

LIVE_WEEKLY_SALES = TableSpec(
    "live_weekly_sales",
    "run_date date, region string, product_id string, sale_count bigint, quantity bigint, "
    f"sale_amount decimal(28,2), aov double, {BATCH_ID_COLUMN} bigint",
    partition_by="run_date",
    sort_by=("region", "product_id"),
)
UNIQUE_SALES = TableSpec(
    "unique_sales",
    f"{STORED_SALE_SCHEMA}, run_date date",
    partition_by="run_date",
    holds_facts=True,
)
PRICE_ALERTS = TableSpec(
    "price_alerts",
    "id bigint, product_id string, sale_amount decimal(18,2), list_amount decimal(28,2), alert string, run_date date",
    partition_by="run_date",
)
REGION_SILENCES = TableSpec(
    "region_silences",
    "region string, silent_from timestamp_ntz, silent_until timestamp_ntz",
)


class WeeklySales(StreamJob):
    """Maintains the weekly aggregates incrementally by adding each micro-batch's totals to the affected weeks.

    The table is the only state. Each week records the last batch id applied, so retries are not double-counted.
    """

    name = "weekly_sales"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.aggregates = warehouse.table(LIVE_WEEKLY_SALES)

    def writer(self, sales: DataFrame) -> DataStreamWriter:
        return with_run_date(filter_complete_sales(sales)).writeStream.foreachBatch(
            self._store
        )

    def result(self) -> DataFrame:
        return self.aggregates.read().drop(BATCH_ID_COLUMN)

    def _store(self, sales: DataFrame, batch_id: int) -> None:
        weeks = self.aggregates.partitions_of(sales)
        committed = self.aggregates.partitions_of(
            self.aggregates.read(weeks).filter(F.col(BATCH_ID_COLUMN) == batch_id)
        )
        incoming = (
            sales.filter(~F.col("run_date").cast("string").isin(*committed))
            .groupBy(*WEEKLY_KEY)
            .agg(*sale_measures())
        )
        existing = self.aggregates.read(weeks - committed).select(incoming.columns)
        totals = (
            existing.union(incoming).groupBy(*WEEKLY_KEY).agg(*merged_sale_measures())
        )
        derived_columns = {
            "aov": safe_divide("sale_amount", "sale_count"),
            BATCH_ID_COLUMN: F.lit(batch_id),
        }
        self.aggregates.replace(totals.withColumns(derived_columns))


class SalesDeduplicator(StreamJob):
    """Deduplicates complete sales, regardless of how late the duplicates arrive.

    Incoming sales are checked against the output table, which avoids an unbounded state store.
    """

    name = "unique_sales"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.sales = warehouse.table(UNIQUE_SALES)

    def writer(self, sales: DataFrame) -> DataStreamWriter:
        return filter_complete_sales(sales).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.sales.read().drop("run_date")

    def _store(self, sales: DataFrame, _: int) -> None:
        with cached(deduplicate(sales)) as deduplicated:
            self.sales.append(with_run_date(find_new_sales(self.sales, deduplicated)))


class PriceAlerts(StreamJob):
    """Flags each complete sale that has no list price or deviates from it by more than the tolerance."""

    name = "price_alerts"

    def __init__(
        self, warehouse: Warehouse, goods: DataFrame, tolerance_percent: int = 10
    ):
        super().__init__(warehouse)
        self.alerts = warehouse.table(PRICE_ALERTS)
        self.prices = build_price_lookup(goods)
        self.tolerance_percent = tolerance_percent

    def writer(self, sales: DataFrame) -> DataStreamWriter:
        return filter_complete_sales(sales).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("run_date")

    def _store(self, sales: DataFrame, _: int) -> None:
        with cached(
            find_price_alerts(
                with_run_date(sales), self.prices, self.tolerance_percent, ["run_date"]
            )
        ) as alerts:
            self.alerts.upsert(alerts, ["id"])


class RegionInactivityGaps(StreamJob):
    """Reports each period of at least ``gap`` in which a region had no sales. Ongoing gaps have a null end time.

    No such period fits inside a ``gap``-wide time bucket, so the state holds only the first and last sale time
    per region and bucket. It grows with the time range rather than sales volume, and late-arriving sales correct it.
    """

    name = "region_silences"
    partitions = len(shop.REGIONS)

    def __init__(self, warehouse: Warehouse, gap: timedelta = timedelta(hours=6)):
        super().__init__(warehouse)
        self.silences = warehouse.table(REGION_SILENCES)
        self.gap = gap

    def writer(self, sales: DataFrame) -> DataStreamWriter:
        bucket_aggs = (
            sales.filter(
                F.col("region").isin(*shop.REGIONS) & F.col("sale_time").isNotNull()
            )
            .groupBy("region", time_bucket("sale_time", self.gap).alias("cell"))
            .agg(
                F.min("sale_time").alias("first_sale"),
                F.max("sale_time").alias("last_sale"),
            )
        )
        return bucket_aggs.writeStream.outputMode("complete").foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.silences.read()

    def _store(self, bucket_aggs: DataFrame, _: int) -> None:
        with cached(bucket_aggs):
            next_sale = F.lead("first_sale").over(
                Window.partitionBy("region").orderBy("cell")
            )
            gaps = bucket_aggs.select(
                "region",
                F.col("last_sale").alias("silent_from"),
                next_sale.alias("silent_until"),
            )
            gap_end = F.coalesce(
                "silent_until", bucket_aggs.agg(F.max("last_sale")).scalar()
            )
            self.silences.overwrite(
                gaps.filter(gap_end - F.col("silent_from") >= F.lit(self.gap))
            )
