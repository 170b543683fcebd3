"""Customer-level streaming jobs: quota tracking, signup conversions and visit sessionization."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart import shop
from salesmart.analytics.sales import filter_complete_sales, with_run_date
from salesmart.functions.calendar import weekly_date_sequence, run_date_of, time_bucket
from salesmart.functions.customers import has_known_tier, sales_cap
from salesmart.functions.measures import merged_sale_measures, sale_measures
from salesmart.operators.lookup import Lookup, broadcast_if_small
from salesmart.operators.rows import drop_incomplete, union_all
from salesmart.scratch import cached
from salesmart.sources.warehouse import TableSpec, Warehouse
from salesmart.streaming.job import StreamJob
from salesmart.streaming.keyed_table import KeyedTable, customer_bucket


def _bucketed_table_spec(name: str, schema: str) -> TableSpec:
    return TableSpec(
        name,
        f"customer_id bigint, {schema}, bucket int",
        partition_by="bucket",
        sort_by=("customer_id",),
    )


CUSTOMER_CAPS = _bucketed_table_spec("customer_caps", "cap bigint")
QUOTA_STATUSES = _bucketed_table_spec(
    "quota_statuses", "cap bigint, orders_count bigint, earliest array<timestamp_ntz>"
)
REGISTRATIONS = _bucketed_table_spec("registrations", "registered_at timestamp_ntz")
PENDING_SALES = _bucketed_table_spec(
    "waiting_sales",
    "order_id bigint, sale_time timestamp_ntz, sale_amount decimal(18,2)",
)
CONVERSIONS = TableSpec(
    "conversions",
    "order_id bigint, customer_id bigint, registered_at timestamp_ntz, "
    "sale_time timestamp_ntz, sale_amount decimal(18,2), run_date date",
    partition_by="run_date",
)
VISITS = TableSpec(
    "customer_visits",
    "customer_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, "
    "sale_count bigint, quantity bigint, sale_amount decimal(28,2), run_date date",
    partition_by="run_date",
    sort_by=("customer_id",),
)


class QuotaTracker(StreamJob):
    """Tracks each customer's sale count against their tier's cap and reports when the cap was reached.

    A late-arriving sale can move that time earlier, so the state keeps the earliest sale times, up to the highest cap.
    ``customers`` is read once, at construction. Each micro-batch then reads only its own customers' buckets.
    """

    name = "quota_tracker"

    def __init__(
        self,
        warehouse: Warehouse,
        customers: DataFrame,
        per_tier: int = shop.SALES_PER_TIER,
    ):
        super().__init__(warehouse)
        self.statuses = KeyedTable(warehouse, QUOTA_STATUSES, ["customer_id"])
        eligible_customers = customers.filter(
            has_known_tier() & (F.col("category") > 0)
        )
        caps = eligible_customers.select(
            F.col("id").alias("customer_id"), sales_cap(per_tier).alias("cap")
        )
        self.caps = warehouse.store(CUSTOMER_CAPS, caps.select("*", customer_bucket()))
        self.highest_cap = max(shop.CATEGORIES) * per_tier

    def writer(self, sales: DataFrame) -> DataStreamWriter:
        return drop_incomplete(
            sales.select("customer_id", "sale_time")
        ).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.statuses.table.read().select(
            "customer_id",
            "cap",
            "orders_count",
            F.greatest(F.col("cap") - F.col("orders_count"), F.lit(0)).alias(
                "remaining"
            ),
            F.try_element_at("earliest", F.col("cap").cast("int")).alias("reached_at"),
        )

    def _store(self, sales: DataFrame, batch_id: int) -> None:
        self.statuses.update(batch_id, lambda: self._changes(sales))

    def _changes(self, sales: DataFrame) -> DataFrame:
        # Also group by input partition so that a skewed customer's sale times are not collected into a single list.
        partial_aggs = sales.groupBy(
            "customer_id", F.spark_partition_id().alias("task")
        ).agg(
            F.count("*").alias("orders_count"),
            self._earliest(F.collect_list("sale_time")),
        )
        customer_ids = broadcast_if_small(sales.select("customer_id").distinct())
        buckets = self.caps.partitions_of(sales.select(customer_bucket()))
        existing = self.statuses.table.read(buckets).join(
            customer_ids, "customer_id", "left_semi"
        )
        return (
            union_all(partial_aggs.drop("task"), existing.drop("cap", "bucket"))
            .groupBy("customer_id")
            .agg(
                F.sum("orders_count").alias("orders_count"),
                self._earliest(F.flatten(F.collect_list("earliest"))),
            )
            .join(
                self.caps.read(buckets).join(customer_ids, "customer_id", "left_semi"),
                "customer_id",
            )
            .withColumn("is_removed", F.lit(False))
        )

    def _earliest(self, sale_times: Column) -> Column:
        return F.slice(F.sort_array(sale_times), 1, self.highest_cap).alias("earliest")


class SignupConversions(StreamJob):
    """Joins the customer and sales streams to find purchases made within ``conversion_window`` of registration.

    A stream-stream join would keep every sale in state indefinitely. This job buffers a sale only until
    its customer record arrives, and each micro-batch reads only its own customers' buckets.
    """

    name = "signup_conversions"

    def __init__(
        self, warehouse: Warehouse, conversion_window: timedelta = timedelta(days=7)
    ):
        super().__init__(warehouse)
        self.registrations = warehouse.table(REGISTRATIONS)
        self.waiting = warehouse.table(PENDING_SALES)
        self.conversions = warehouse.table(CONVERSIONS)
        self.span = conversion_window

    def writer(self, customers: DataFrame, sales: DataFrame) -> DataStreamWriter:
        registrations = customers.select(
            F.col("id").alias("customer_id"), "registered_at"
        )
        purchases = drop_incomplete(sales, "id", "customer_id", "sale_time").select(
            F.col("id").alias("order_id"), "customer_id", "sale_time", "sale_amount"
        )
        return purchases.unionByName(
            registrations, allowMissingColumns=True
        ).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.conversions.read().drop("run_date")

    def _store(self, events: DataFrame, _: int) -> None:
        """Write a micro-batch idempotently: rows are replaced by key, and pending sales are cleared last."""
        events = events.select("*", customer_bucket())
        is_sale = F.col("order_id").isNotNull()
        self.registrations.upsert(
            events.filter(~is_sale & F.col("customer_id").isNotNull()), ["customer_id"]
        )
        buckets = self.waiting.partitions_of(events)
        new_sales = events.filter(is_sale).drop("registered_at")
        candidates = union_all(
            new_sales,
            self.waiting.read(buckets).join(new_sales, "order_id", "left_anti"),
        )
        registrations = self.registrations.read(buckets).withColumnRenamed(
            "bucket", "found_in"
        )
        elapsed = F.col("sale_time") - F.col("registered_at")
        is_conversion = (elapsed >= F.lit(timedelta(0))) & (elapsed < F.lit(self.span))
        is_pending = F.col("found_in").isNull()
        with cached(
            Lookup(registrations, "customer_id")
            .attach(candidates)
            .filter(is_conversion | is_pending)
        ) as sales:
            self.conversions.upsert(
                with_run_date(sales.filter(~is_pending)), ["order_id"]
            )
            self.waiting.replace(sales.filter(is_pending), buckets)


class CustomerVisits(StreamJob):
    """Sessionizes each customer's complete sales into visits, which end after more than ``gap`` of inactivity.

    Sales in the same ``gap``-wide time bucket always belong to one visit and are pre-aggregated before the shuffle.
    A customer's window partition therefore holds at most a few rows per time bucket, regardless of sales volume.
    A visit is stored in every weekly partition it overlaps, so a micro-batch reads only the weeks around its sales.
    """

    name = "customer_visits"

    def __init__(self, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)):
        super().__init__(warehouse)
        self.visits = KeyedTable(warehouse, VISITS, ["customer_id", "visit_start"])
        self.gap = gap

    def writer(self, sales: DataFrame) -> DataStreamWriter:
        return filter_complete_sales(sales).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return (
            self.visits.table.read()
            .filter(F.col("run_date") == run_date_of("visit_start"))
            .drop("run_date")
        )

    def _store(self, sales: DataFrame, batch_id: int) -> None:
        bucket_aggs = sales.groupBy(
            "customer_id", time_bucket("sale_time", self.gap).alias("cell")
        ).agg(
            F.min("sale_time").alias("visit_start"),
            F.max("sale_time").alias("visit_end"),
            *sale_measures(),
        )
        with cached(bucket_aggs.drop("cell")) as incoming:
            self.visits.update(
                batch_id, lambda: self._changes(self._with_stored_visits(incoming))
            )

    def _with_stored_visits(self, incoming: DataFrame) -> DataFrame:
        customer_ids = broadcast_if_small(incoming.select("customer_id").distinct())
        run_dates = incoming.select(
            _explode_run_dates(
                F.col("visit_start") - F.lit(self.gap),
                F.col("visit_end") + F.lit(self.gap),
            )
        )
        existing = (
            self.visits.near(run_dates)
            .join(customer_ids, "customer_id", "left_semi")
            .drop("run_date")
            .distinct()
        )
        return union_all(
            incoming.withColumn("is_new", F.lit(True)),
            existing.withColumn("is_new", F.lit(False)),
        )

    def _changes(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals into visits. Return new or updated visits, plus tombstones for the visits merged into them."""
        window = Window.partitionBy("customer_id").orderBy("visit_start", "is_new")
        timeout_at = F.max("visit_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ) + F.lit(self.gap)
        session_start = F.when(
            timeout_at.isNull() | (F.col("visit_start") > timeout_at),
            F.col("visit_start"),
        )
        return (
            intervals.withColumn("opening", session_start)
            .withColumn("opened_at", F.max("opening").over(window))
            .groupBy("customer_id", "opened_at")
            .agg(
                F.max("visit_end").alias("visit_end"),
                *merged_sale_measures(),
                F.max("is_new").alias("has_changed"),
                F.collect_list(F.when(~F.col("is_new"), F.col("visit_start"))).alias(
                    "absorbed"
                ),
            )
            .filter("has_changed")
            .withColumn(
                "visit_start",
                F.explode(F.array_union(F.array("opened_at"), "absorbed")),
            )
            .withColumn("is_removed", F.col("visit_start") != F.col("opened_at"))
            .select("*", _explode_run_dates(F.col("visit_start"), F.col("visit_end")))
        )


def _explode_run_dates(start: Column, end: Column) -> Column:
    return F.explode(weekly_date_sequence(run_date_of(start), run_date_of(end))).alias(
        "run_date"
    )
