"""Load jobs, from file ingestion through to the serving table."""

from contextlib import suppress
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas, shop
from salesmart.analytics.sales import aggregate_weekly_sales
from salesmart.functions.calendar import reported_period, timestamp_ntz_literal
from salesmart.operators.rows import value_counts
from salesmart.plans import exports, lookups, relational, repairs, totals, weekly_load
from salesmart.plans.serving import (
    SERVING,
    STAGING,
    publish_to_serving,
    summarize_published_runs,
    stage_aggregates,
)
from salesmart.plans.steps import PUBLISH, LoadStopped
from salesmart.plans.weekly_load import SALES, WeeklyLoad
from salesmart.quality.gate import conform_rows
from salesmart.queries.workspace import create_warehouse, restore_landing_folder
from salesmart.schedule import SHOP_SCHEDULE, Schedule
from salesmart.scratch import new_scratch_path, materialize_inline
from salesmart.sources.csv_files import write_csv
from salesmart.sources.database import CONNECTIONS, Database
from salesmart.sources.dataset import Dataset
from salesmart.sources.landing import Landing

# Each of these run dates is missing one region's file.
OUTAGE_SCHEDULE = Schedule.between(date(2024, 5, 14), date(2024, 6, 4))


def weekly_run(
    spark: SparkSession, data_dir: str, run_date: date = OUTAGE_SCHEDULE.first
) -> DataFrame:
    """Run one scheduled load, from that week's CSV files to the serving table."""
    archive = Dataset(spark, data_dir).archive
    week_files = archive.files.join(
        Schedule((run_date,)).expected_files(spark), "file_name", "left_semi"
    )
    landing_folder = restore_landing_folder(archive.only(week_files))
    return weekly_load.run_week(
        spark, run_date, landing_folder, new_scratch_path(spark, "warehouse")
    )


def backfill_all_weeks(
    spark: SparkSession,
    data_dir: str,
    first: date = shop.FIRST_RUN,
    last: date = shop.LAST_RUN,
) -> DataFrame:
    """Backfill every scheduled week, from CSV files to the serving table, in one pass."""
    landing_folder = restore_landing_folder(Dataset(spark, data_dir).archive)
    return weekly_load.backfill(
        spark, first, last, landing_folder, new_scratch_path(spark, "warehouse")
    )


def conform_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered CSV file into typed columns, without failing on invalid values or dropping rows."""
    return conform_rows(
        Landing.from_folder(
            spark, restore_landing_folder(Dataset(spark, data_dir).archive)
        ).rows
    )


def load_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete rows of all accepted files into the sales table."""
    landing_folder = restore_landing_folder(Dataset(spark, data_dir).archive)
    sales = create_warehouse(spark).table(SALES)
    weekly_load.store_sales(
        sales,
        weekly_load.check_landing(spark, landing_folder, SHOP_SCHEDULE),
        SHOP_SCHEDULE,
    )
    return sales.read().drop("file_name")


def rerun_redelivered_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file's first delivery, rerun the weeks with redeliveries, and compare totals before and after."""
    archive = Dataset(spark, data_dir).archive
    first_file_id = F.min_by("file_id", F.struct("landed_at", "file_id"))
    first_deliveries = archive.files.groupBy("file_name").agg(
        first_file_id.alias("file_id")
    )
    landing_folder = restore_landing_folder(archive.only(first_deliveries))
    load = WeeklyLoad(landing_folder, create_warehouse(spark))

    def snapshot_totals(suffix: str) -> DataFrame:
        summary = load.summary(SHOP_SCHEDULE).select(
            "run_date", "sale_rows", "sale_amount"
        )
        return materialize_inline(
            summary.toDF("run_date", f"sales_{suffix}", f"amount_{suffix}")
        )

    load.run(SHOP_SCHEDULE)
    totals_before = snapshot_totals("before")
    archive.only(
        archive.files.join(first_deliveries, "file_id", "left_anti")
    ).deliver_to(landing_folder)
    is_rerun = F.col("run_date").isin(load.run(SHOP_SCHEDULE, only_pending=True))
    return totals_before.join(snapshot_totals("after"), "run_date").select(
        "run_date",
        is_rerun.alias("rerun"),
        "sales_before",
        "sales_after",
        "amount_before",
        "amount_after",
    )


def resume_stopped_backfill(
    spark: SparkSession, data_dir: str, stop_at: date = date(2024, 3, 5)
) -> DataFrame:
    """Interrupt a backfill between storing and publishing ``stop_at``, resume it, and summarize every run date."""
    landing_folder = restore_landing_folder(Dataset(spark, data_dir).archive)
    warehouse = create_warehouse(spark)
    partial_schedule = Schedule.between(SHOP_SCHEDULE.first, stop_at)
    interrupted_load = WeeklyLoad(
        landing_folder,
        warehouse,
        should_stop=lambda step, schedule: step == PUBLISH and schedule.last == stop_at,
    )
    with suppress(LoadStopped):
        interrupted_load.run(
            partial_schedule,
            only_pending=True,
            weeks_per_pass=len(partial_schedule.run_dates) - 1,
        )
    resumed_load = WeeklyLoad(landing_folder, warehouse)
    resumed_load.run(SHOP_SCHEDULE, only_pending=True)
    return resumed_load.summary(SHOP_SCHEDULE)


def publish_aggregates(
    spark: SparkSession, data_dir: str, republish_date: date = OUTAGE_SCHEDULE.first
) -> DataFrame:
    """Stage and publish the stored sales' aggregates after the last run, then republish one run date a day later."""
    warehouse = create_warehouse(spark)
    staging = warehouse.table(STAGING)
    serving = warehouse.table(SERVING)
    stage_aggregates(staging, aggregate_weekly_sales(Dataset(spark, data_dir).sales))
    publish_to_serving(
        staging.read(),
        serving,
        staging.partitions(),
        datetime(2024, 9, 17, 12, 45, tzinfo=UTC),
    )
    publish_to_serving(
        staging.read([republish_date]),
        serving,
        [republish_date],
        datetime(2024, 9, 18, 9, 0, tzinfo=UTC),
    )
    return serving.read()


def drop_runs(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[date, ...] = (shop.FIRST_RUN, *OUTAGE_SCHEDULE.run_dates),
) -> DataFrame:
    """Build a serving table from the stored sales, drop the ``run_dates`` partitions, and summarize the rest."""
    aggregates = aggregate_weekly_sales(Dataset(spark, data_dir).sales).withColumn(
        "load_at", F.current_timestamp()
    )
    serving = create_warehouse(spark).store(SERVING, aggregates)
    serving.drop(run_dates)
    return summarize_published_runs(serving)


def repair_published_runs(
    spark: SparkSession,
    data_dir: str,
    load_at: datetime = datetime(2024, 9, 24, 12, 45),
) -> DataFrame:
    """Rebuild the run dates that are inconsistent across an exported warehouse's tables and return its serving rows."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse(spark)
    sales = warehouse.store(
        replace(SALES, schema=schemas.DATASET_SCHEMAS["warehouse_sales"]),
        data.table("warehouse_sales"),
    )
    staging = warehouse.store(STAGING, data.table("warehouse_staging"))
    serving_ntz_spec = replace(
        SERVING, schema=f"{schemas.WEEKLY_AGGREGATE_SCHEMA}, load_at timestamp_ntz"
    )
    serving = warehouse.store(serving_ntz_spec, data.table("warehouse_serving"))
    repair_result = repairs.repair_published_runs(
        sales, staging, serving, timestamp_ntz_literal(load_at)
    )
    run_date = F.col("run_date")
    action = F.when(run_date.isin(repair_result.restaged), "restaged").when(
        run_date.isin(repair_result.republished), "republished"
    )
    return serving.read().withColumn("action", action.otherwise("kept"))


def publish_deduplicated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the year's delivered sales and publish their totals by region and by product."""
    landing = Landing.from_folder(
        spark, restore_landing_folder(Dataset(spark, data_dir).archive)
    )
    return totals.publish_deduplicated_totals(
        create_warehouse(spark), landing, SHOP_SCHEDULE
    ).read()


def refresh_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the all-time totals month by month as deliveries arrive and supersede earlier ones."""
    running_totals = totals.RunningTotals(
        create_warehouse(spark), Dataset(spark, data_dir).archive, SHOP_SCHEDULE
    )
    running_totals.refresh(running_totals.months)
    return running_totals.totals.read()


def export_weekly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored sales as one CSV delivery per region and week, and read back control totals."""
    export_folder = new_scratch_path(spark, "export")
    exports.export_weekly_files(Dataset(spark, data_dir).sales, export_folder)
    return exports.summarize_exports(spark, export_folder)


def load_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four lookup sheets from CSV as typed tables and report how much of each is usable."""
    sheets_folder = new_scratch_path(spark, "sheets")
    for name in schemas.SHEET_SCHEMAS:
        write_csv(Dataset(spark, data_dir).table(name), f"{sheets_folder}/{name}.csv")
    return lookups.load_lookups(create_warehouse(spark), sheets_folder)


def database_append_sales(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Append the clean sales to the database at ``url`` (embedded by default) and read them back with their ids."""
    return relational.append_sales(
        _get_database(spark, url, connections), Dataset(spark, data_dir).sales
    ).read()


def database_append_customers(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Append customers, then signups, to the database at ``url`` (embedded by default) and read them back."""
    data = Dataset(spark, data_dir)
    database = _get_database(spark, url, connections)
    overlong_customers = create_warehouse(spark).table(relational.OVERLONG_CUSTOMERS)
    relational.append_customers(
        database, data.customers, "existing customers", overlong_customers
    )
    return relational.append_customers(
        database, data.table("signups"), "signups", overlong_customers
    ).read()


def database_stage_aggregates(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    restage_date: date = OUTAGE_SCHEDULE.first,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Stage weekly aggregates in the database at ``url`` (embedded by default), restage one date, and scan them."""
    sales = Dataset(spark, data_dir).sales
    staging = relational.DatabaseStaging(_get_database(spark, url, connections))
    staging.append(aggregate_weekly_sales(sales))
    staging.replace(
        aggregate_weekly_sales(
            sales.filter(reported_period(restage_date).holds("sale_time"))
        ),
        [restage_date],
    )
    return staging.scan()


def database_weekly_load(
    spark: SparkSession,
    data_dir: str,
    first: date = shop.FIRST_RUN,
    last: date = shop.LAST_RUN,
    url: str | None = None,
    serving_url: str | None = None,
    rerun_date: date = OUTAGE_SCHEDULE.first,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Load every week's CSV files through the relational tables, rerun one week, and return the serving rows."""
    landing_folder = restore_landing_folder(Dataset(spark, data_dir).archive)
    target = relational.DatabaseWarehouse(
        *(
            _get_database(spark, database_url, connections)
            for database_url in (url, serving_url)
        )
    )
    weekly_load.load_into_database(first, last, landing_folder, target)
    weekly_load.load_into_database(rerun_date, rerun_date, landing_folder, target)
    sales_counts = value_counts(
        target.sales.read(), *schemas.WEEKLY_KEY
    ).withColumnRenamed("row_count", "stored_sales")
    return (
        target.published()
        .join(sales_counts, list(schemas.WEEKLY_KEY), "left")
        .fillna(0, ["stored_sales"])
    )


def _get_database(spark: SparkSession, url: str | None, connections: int) -> Database:
    return (
        Database(spark, url, connections=connections)
        if url
        else Database.embedded(spark, connections)
    )
