"""All-time totals, either fully recomputed from deduplicated sales or refreshed incrementally by month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.analytics.sales import sales_totals
from salesmart.functions.calendar import month_start
from salesmart.functions.measures import merged_sale_measures, sale_measures
from salesmart.operators.rows import union_all
from salesmart.quality.gate import (
    LOADED,
    get_accepted_sales,
    conform_rows,
    with_validation_status,
)
from salesmart.schedule import Schedule
from salesmart.schemas import SALE_SCHEMA, SALE_FIELDS
from salesmart.scratch import materialize_inline
from salesmart.sources.landing import Landing
from salesmart.sources.warehouse import Table, TableSpec, Warehouse

TOTALS_SCHEMA = "dimension string, member string, sale_count bigint, sale_amount decimal(28,2), average_sale_amount double"
DISTINCT_SALES = TableSpec("distinct_sales", SALE_SCHEMA)
TOTALS_STAGING = TableSpec("totals_staging", TOTALS_SCHEMA)
TOTALS_SERVING = TableSpec(
    "totals_serving",
    f"{TOTALS_SCHEMA}, import_date date",
    sort_by=("dimension", "member"),
)

MEASURES = ("sale_count", "quantity", "sale_amount")
MONTHLY_TOTALS_SCHEMA = "month date, region string, product_id string, sale_count bigint, quantity bigint, sale_amount decimal(28,2)"
RUNNING_TOTALS = TableSpec(
    "running_totals", MONTHLY_TOTALS_SCHEMA, partition_by="month"
)
RUNNING_TOTAL_CHANGES = TableSpec(
    "running_total_changes", MONTHLY_TOTALS_SCHEMA, partition_by="month"
)


def publish_deduplicated_totals(
    warehouse: Warehouse, landing: Landing, schedule: Schedule
) -> Table:
    """Deduplicate and store accepted sales, aggregate them by region and by product, and publish the totals.

    Files are validated before deduplication. A rerun overwrites the previous output.
    """
    sales = warehouse.store(
        DISTINCT_SALES,
        get_accepted_sales(landing, schedule).select(*SALE_FIELDS).distinct(),
    )
    staging = warehouse.store(TOTALS_STAGING, sales_totals(sales.read()))
    return warehouse.store(
        TOTALS_SERVING, staging.read().withColumn("import_date", F.current_date())
    )


class RunningTotals:
    """Month-end snapshots of cumulative totals per region and product, for each month in which files landed.

    A refresh builds incrementally on the previous snapshot. It reads only the deliveries that landed in
    that month, which are added, and the ones they supersede, which are retracted.
    """

    def __init__(self, warehouse: Warehouse, landing: Landing, schedule: Schedule):
        self.totals = warehouse.table(RUNNING_TOTALS)
        self.changes = warehouse.table(RUNNING_TOTAL_CHANGES)
        self.landing = landing
        self._terms = materialize_inline(
            landing.files.join(
                F.broadcast(schedule.expected_files(warehouse.spark)),
                "file_name",
                "left_semi",
            )
            .groupBy("file_name", month_start("landed_at").alias("landed_in"))
            .agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("file_id"))
            .withColumn(
                "replaced_in",
                F.lead("landed_in").over(
                    Window.partitionBy("file_name").orderBy("landed_in")
                ),
            )
        )
        self.months: list[date] = sorted(
            {row.landed_in for row in self._terms.collect()}
        )

    def refresh(self, months: Sequence[date]) -> None:
        """Refresh a subset of ``self.months`` in chronological order. Earlier months must already be refreshed."""
        self.changes.replace(self._changes_in(months), months)
        for month in sorted(months):
            previous = [earlier for earlier in self.months if earlier < month][-1:]
            totals = (
                union_all(self.totals.read(previous), self.changes.read([month]))
                .groupBy("region", "product_id")
                .agg(*merged_sale_measures())
                .filter(F.col("sale_count") > 0)
            )
            self.totals.replace(
                totals.withColumn("month", F.lit(month)), [month], clustered=True
            )

    def _changes_in(self, months: Sequence[date]) -> DataFrame:
        """Return each month's deltas to the totals, with retractions as negated rows."""
        is_added = F.col("landed_in").isin(*months)
        is_superseded = F.col("replaced_in").isin(*months)
        accepted_files = with_validation_status(
            self.landing, self._terms.filter(is_added | is_superseded)
        ).filter(F.col("status") == LOADED)
        addition = F.struct(F.col("landed_in").alias("month"), *MEASURES)
        retraction = F.struct(
            F.col("replaced_in").alias("month"),
            *((-F.col(name)).alias(name) for name in MEASURES),
        )
        return (
            conform_rows(
                self.landing.rows_of(
                    accepted_files.select("file_id", "landed_in", "replaced_in")
                )
            )
            .filter("complete")
            .groupBy("landed_in", "replaced_in", "region", "product_id")
            .agg(*sale_measures())
            .select("region", "product_id", F.inline(F.array(addition, retraction)))
            .filter(F.col("month").isin(*months))
        )
