"""Quarantine rejected rows with a reason, and recover files with known formatting errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import money_or_zero
from salesmart.functions.parsing import parse_sale_fields
from salesmart.quality.gate import (
    LOADED,
    REJECTED,
    validate_files,
    read_validated_sales,
    with_validation_status,
)
from salesmart.schedule import Schedule
from salesmart.schemas import RAW_SALE_SCHEMA, SALE_SCHEMA
from salesmart.sources.landing import Landing
from salesmart.sources.warehouse import Table, TableSpec

QUARANTINE = TableSpec(
    "quarantined_rows",
    f"file_name string, {RAW_SALE_SCHEMA}, reason string, invalid_fields string, run_date date",
    partition_by="run_date",
    holds_facts=True,
)
RECOVERED_SALES = TableSpec(
    "recovered_sales",
    f"{SALE_SCHEMA}, run_date date",
    partition_by="run_date",
    holds_facts=True,
)


def quarantine_rows(quarantine: Table, landing: Landing, schedule: Schedule) -> None:
    """Overwrite the schedule's quarantine partitions with the raw rows that are incomplete or in a rejected file."""
    file_statuses = validate_files(landing, schedule).select(
        "file_id", "file_name", "run_date", "status"
    )
    invalid_fields = F.concat_ws(
        ",",
        *(
            F.when(value.isNull(), field)
            for field, value in parse_sale_fields().items()
        ),
    )
    reason = F.when(F.col("invalid_fields") != "", "incomplete").when(
        F.col("status") != LOADED, "file_rejected"
    )
    rows = (
        landing.rows_of(file_statuses)
        .withColumn("invalid_fields", invalid_fields)
        .withColumn("reason", reason)
    )
    quarantine.replace(rows.filter(F.col("reason").isNotNull()), schedule.run_dates)


def build_field_repairs() -> dict[str, Column]:
    """Return expressions that fix known formatting errors: integers like ``12.0``, decimal commas, day-first dates."""
    day_first_pattern = r"\A *([0-9]{2})\.([0-9]{2})\.([0-9]{4}) "
    return {
        "customer_id": F.regexp_replace("customer_id", r"\.0 *\z", ""),
        "quantity": F.regexp_replace("quantity", r"\.0 *\z", ""),
        "sale_amount": F.translate("sale_amount", ",", "."),
        "sale_time": F.regexp_replace("sale_time", day_first_pattern, "$3-$2-$1 "),
    }


def repair_rejected_files(
    recovered_sales: Table, landing: Landing, schedule: Schedule
) -> DataFrame:
    """Repair and revalidate rejected files, store the sales of those that now pass, and return a per-file report."""
    rejected = validate_files(landing, schedule).filter(F.col("status") == REJECTED)
    repaired = Landing(
        landing.files, landing.rows.withColumns(build_field_repairs()), landing.absent
    )
    file_statuses = with_validation_status(
        repaired,
        rejected.select(
            "file_id",
            "file_name",
            "run_date",
            F.col("complete_rows").alias("complete_before"),
        ),
    )
    recovered_sales.replace(
        read_validated_sales(repaired, file_statuses),
        schedule.run_dates,
        clustered=True,
    )
    return file_statuses.select(
        "file_name",
        "total_rows",
        "complete_before",
        F.col("complete_rows").alias("complete_after"),
        money_or_zero("complete_amount").alias("sale_amount"),
        (F.col("status") == LOADED).alias("recovered"),
    )
