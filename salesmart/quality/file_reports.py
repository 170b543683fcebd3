"""Ingestion reports: file status, misrouted and late-arriving rows, redeliveries and lost revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.functions.calendar import run_date_of, combine_date_and_time
from salesmart.functions.measures import money_sum, safe_divide
from salesmart.functions.parsing import parse_sale_fields
from salesmart.operators.lookup import Lookup
from salesmart.operators.rows import drop_incomplete, value_counts
from salesmart.quality.gate import (
    LOADED,
    validate_files,
    conform_rows,
    meets_completeness_threshold,
    row_count_aggregates,
)
from salesmart.schedule import Schedule
from salesmart.schemas import SALE_FIELDS
from salesmart.sources.landing import Landing


def build_batch_report(landing: Landing, schedule: Schedule) -> DataFrame:
    """Report the validation status of the file for each run date and region, and whether it arrived late."""
    return validate_files(landing, schedule).select(
        "run_date",
        F.col("file_region").alias("region"),
        "file_name",
        "deliveries",
        "total_rows",
        "complete_rows",
        "status",
        (F.col("landed_at") > combine_date_and_time("run_date", shop.RUN_TIME)).alias(
            "late"
        ),
    )


def count_regions_per_file(landing: Landing, schedule: Schedule) -> DataFrame:
    """Count rows per file and region to expose misrouted rows and typos. Invalid regions are grouped as null."""
    deliveries = landing.latest(schedule)
    region = parse_sale_fields()["region"].alias("region")
    counts = value_counts(
        landing.rows_of(deliveries.select("file_id")), "file_id", region
    )
    return counts.join(F.broadcast(deliveries), "file_id").select(
        "file_name",
        "region",
        "row_count",
        F.col("region").eqNullSafe(F.col("file_region")).alias("matches_file"),
    )


def build_late_rows_report(landing: Landing, schedule: Schedule) -> DataFrame:
    """Aggregate loaded sales by their file's run date and the ``due_date`` derived from their sale time.

    ``share`` is the fraction of a due date's sales loaded under the run date. Completeness is checked
    from the per-week row counts, so the files are scanned only once.
    """
    rows = conform_rows(
        landing.rows_of(landing.latest(schedule).select("file_id", "run_date"))
    )
    due_date = F.when(F.col("complete"), run_date_of("sale_time")).alias("due_date")
    file_window = Window.partitionBy("file_id")
    loaded_totals = (
        rows.groupBy("file_id", "run_date", due_date)
        .agg(*row_count_aggregates(), money_sum().alias("sale_amount"))
        .withColumn(
            "loaded",
            meets_completeness_threshold(
                F.sum("complete_rows").over(file_window),
                F.sum("total_rows").over(file_window),
            ),
        )
        .filter(F.col("loaded") & F.col("due_date").isNotNull())
        .groupBy("run_date", "due_date")
        .agg(
            F.sum("complete_rows").alias("sale_count"), money_sum().alias("sale_amount")
        )
    )
    return loaded_totals.select(
        "run_date",
        "due_date",
        (F.datediff("run_date", "due_date") / 7).cast("int").alias("weeks_late"),
        "sale_count",
        "sale_amount",
        safe_divide(
            "sale_count", F.sum("sale_count").over(Window.partitionBy("due_date"))
        ).alias("share"),
    )


def diff_redeliveries(landing: Landing) -> DataFrame:
    """Count unchanged, removed and added raw rows in each redelivery, compared with the file's previous version."""
    previous_file_id = F.lag("file_id").over(
        Window.partitionBy("file_name").orderBy("landed_at", "file_id")
    )
    redeliveries = drop_incomplete(
        landing.files.select(
            "file_id", "file_name", previous_file_id.alias("previous_file_id")
        )
    )
    versions = redeliveries.select(
        F.col("file_id").alias("redelivery"),
        F.posexplode(F.array("previous_file_id", "file_id")).alias("is_new", "file_id"),
    )
    raw_fields = [F.coalesce(field, F.lit("")).alias(field) for field in SALE_FIELDS]
    counts = (
        Lookup(versions, "file_id")
        .attach_matching(landing.rows)
        .groupBy("redelivery", *raw_fields)
        .agg(F.sum(1 - F.col("is_new")).alias("before"), F.sum("is_new").alias("after"))
    )
    unchanged_count = F.least("before", "after")
    changes = counts.groupBy(F.col("redelivery").alias("file_id")).agg(
        F.sum(unchanged_count).alias("unchanged_rows"),
        F.sum(F.col("before") - unchanged_count).alias("removed_rows"),
        F.sum(F.col("after") - unchanged_count).alias("added_rows"),
    )
    return redeliveries.join(changes, "file_id", "left").fillna(0, changes.columns[1:])


def estimate_outage_loss(
    landing: Landing, schedule: Schedule, trading_schedule: Schedule
) -> DataFrame:
    """Estimate each region's lost revenue for the weeks in ``trading_schedule`` that were not loaded.

    Interpolates linearly between the region's nearest loaded weeks in ``schedule``. If only one side has a
    loaded week, its amount is used.
    """
    amount = F.col("complete_amount").cast("double").alias("amount")
    loaded_run = F.when(F.col("status") == LOADED, F.struct("run_date", amount))
    region_window = Window.partitionBy("file_region").orderBy("run_date")
    outages = (
        validate_files(landing, schedule)
        .withColumn(
            "previous",
            F.max(loaded_run).over(
                region_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "next",
            F.min(loaded_run).over(
                region_window.rowsBetween(1, Window.unboundedFollowing)
            ),
        )
        .filter(
            (F.col("status") != LOADED)
            & F.col("run_date").between(trading_schedule.first, trading_schedule.last)
        )
    )
    weight = F.datediff("run_date", "previous.run_date") / F.datediff(
        "next.run_date", "previous.run_date"
    )
    interpolated = (
        F.col("previous.amount")
        + (F.col("next.amount") - F.col("previous.amount")) * weight
    )
    return outages.select(
        F.col("file_region").alias("region"),
        "run_date",
        F.col("previous.run_date").alias("previous_run"),
        F.col("next.run_date").alias("next_run"),
        F.coalesce(interpolated, "previous.amount", "next.amount").alias(
            "estimated_amount"
        ),
    )
