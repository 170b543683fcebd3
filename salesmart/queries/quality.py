"""Data quality reports for delivered files and stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.analytics.sales import aggregate_weekly_sales
from salesmart.functions.parsing import parse_sale_fields
from salesmart.plans import quarantine
from salesmart.quality import audits, file_reports, profiles, published_runs
from salesmart.quality.gate import get_accepted_sales
from salesmart.queries.workspace import create_warehouse
from salesmart.schedule import SHOP_SCHEDULE, Schedule
from salesmart.sources.dataset import Dataset

# Run dates whose reporting week falls in the analysis year.
TRADING_SCHEDULE = Schedule.between(date(2023, 9, 5), date(2024, 9, 3))


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each weekly regional file's status (loaded, rejected, empty or missing) and whether it arrived late."""
    return file_reports.build_batch_report(
        Dataset(spark, data_dir).archive, SHOP_SCHEDULE
    )


def regions_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the region values found in each weekly file."""
    return file_reports.count_regions_per_file(
        Dataset(spark, data_dir).archive, SHOP_SCHEDULE
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue booked outside the week in which the sale occurred."""
    return file_reports.build_late_rows_report(
        Dataset(spark, data_dir).archive, SHOP_SCHEDULE
    )


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each redelivered file against its previous delivery."""
    return file_reports.diff_redeliveries(Dataset(spark, data_dir).archive)


def outage_loss_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue absent from the warehouse for each missing, empty or rejected file."""
    return file_reports.estimate_outage_loss(
        Dataset(spark, data_dir).archive, SHOP_SCHEDULE, TRADING_SCHEDULE
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields that cause incomplete rows in each week."""
    return profiles.profile_field_quality(
        Dataset(spark, data_dir).archive, SHOP_SCHEDULE
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivery's column types from its values and flag drift from the declared schema."""
    return profiles.infer_file_schemas(Dataset(spark, data_dir).table("batch_rows"))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every delivered row excluded from the load, with its raw text and rejection reason."""
    table = create_warehouse(spark).table(quarantine.QUARANTINE)
    quarantine.quarantine_rows(table, Dataset(spark, data_dir).archive, SHOP_SCHEDULE)
    return table.read().drop("run_date")


def repair_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the rejected files that pass validation once known formatting errors are fixed."""
    table = create_warehouse(spark).table(quarantine.RECOVERED_SALES)
    return quarantine.repair_rejected_files(
        table, Dataset(spark, data_dir).archive, SHOP_SCHEDULE
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned customer and product keys in delivered and stored sales, and duplicates in the product list."""
    data = Dataset(spark, data_dir)
    sales_tables = {
        "batch_rows": data.table("batch_rows").withColumns(parse_sale_fields()),
        "shop_orders": data.sales,
    }
    return audits.find_key_violations(sales_tables, data.customers, data.table("goods"))


def reconcile_files_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the accepted files with the stored sales by week and region."""
    data = Dataset(spark, data_dir)
    return audits.reconcile_sales(
        get_accepted_sales(data.archive, SHOP_SCHEDULE), data.sales
    )


def double_loaded_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overcounting from duplicate sales per week and region, and flag those loaded twice."""
    return audits.find_double_loaded_weeks(Dataset(spark, data_dir).sales)


def audit_published_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile an exported warehouse's sales, staging and serving tables for each run date."""
    tables = map(
        Dataset(spark, data_dir).table,
        ("warehouse_sales", "warehouse_staging", "warehouse_serving"),
    )
    return published_runs.audit_published_runs(*tables, SHOP_SCHEDULE)


def serving_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly aggregates that would be corrupted by narrow numeric types in a serving table."""
    return audits.find_narrow_type_risks(
        aggregate_weekly_sales(Dataset(spark, data_dir).sales)
    )


def customer_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who violate the shop's business rules on age, registration, location and tier."""
    data = Dataset(spark, data_dir)
    return audits.audit_customer_rules(data.customers, data.sales, data.table("cities"))


def misspelt_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown province spellings, with the customers and revenue they map to the wrong sales region."""
    data = Dataset(spark, data_dir)
    return audits.find_misspelt_provinces(
        data.customers, data.sales, data.table("cities")
    )


def sales_over_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that exceed the lifetime quota of the customer's tier."""
    data = Dataset(spark, data_dir)
    return audits.find_sales_over_quota(data.customers, data.sales)
