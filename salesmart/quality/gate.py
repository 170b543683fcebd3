"""The completeness check that decides which delivered files are loaded.

A row is *complete* if all six fields are valid. A file below the completeness threshold is rejected
entirely, since that indicates a problem with the upstream export. Other files are not affected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.functions.measures import money_sum
from salesmart.functions.parsing import parse_sale_fields
from salesmart.operators.rows import all_not_null
from salesmart.schedule import Schedule
from salesmart.schemas import SALE_FIELDS
from salesmart.scratch import materialize_to_parquet, materialize_inline
from salesmart.sources.landing import Landing, rows_of

LOADED = "loaded"
REJECTED = "rejected"
EMPTY = "empty"
MISSING = "missing"
BAD_HEADER = "bad_header"


class FileValidationResult(NamedTuple):
    """The status of each expected file, and the typed sales from accepted files with their file name and run date."""

    verdicts: DataFrame
    sales: DataFrame


def conform_rows(df: DataFrame) -> DataFrame:
    """Parse the six raw fields, set invalid values to null, and flag ``complete`` rows. No rows are dropped."""
    parsed_fields = F.struct(
        *(value.alias(field) for field, value in parse_sale_fields().items())
    )
    passthrough_columns = [column for column in df.columns if column not in SALE_FIELDS]
    # The generator blocks predicate pushdown, so downstream filters do not parse each field again.
    return df.select(*passthrough_columns, F.inline(F.array(parsed_fields))).withColumn(
        "complete", all_not_null(SALE_FIELDS)
    )


def meets_completeness_threshold(
    complete_rows: Column,
    total_rows: Column,
    min_percent: int = shop.MIN_COMPLETE_PERCENT,
) -> Column:
    """Check that a file is non-empty and at least ``min_percent`` complete. Integer math keeps the boundary exact."""
    return (total_rows > 0) & (complete_rows * 100 >= total_rows * min_percent)


def row_count_aggregates() -> list[Column]:
    """Return the ``total_rows`` and ``complete_rows`` aggregate expressions for conformed rows."""
    return [
        F.count("*").alias("total_rows"),
        F.count_if("complete").alias("complete_rows"),
    ]


def file_status(min_percent: int = shop.MIN_COMPLETE_PERCENT) -> Column:
    """Derive a delivery's validation status from its ``file_id``, ``absent_columns`` and row counts."""
    return (
        F.when(F.col("file_id").isNull(), MISSING)
        .when(F.col("absent_columns").isNotNull(), BAD_HEADER)
        .when(F.col("total_rows") == 0, EMPTY)
        .when(
            meets_completeness_threshold(
                F.col("complete_rows"), F.col("total_rows"), min_percent
            ),
            LOADED,
        )
        .otherwise(REJECTED)
    )


def with_validation_status(
    landing: Landing,
    deliveries: DataFrame,
    min_percent: int = shop.MIN_COMPLETE_PERCENT,
) -> DataFrame:
    """Add row counts, ``complete_amount``, ``absent_columns`` and ``status`` to ``deliveries`` in a single scan."""
    return _validate_deliveries(
        landing,
        deliveries,
        conform_rows(landing.rows_of(deliveries.select("file_id"))),
        min_percent,
    )


def validate_files(
    landing: Landing, schedule: Schedule, min_percent: int = shop.MIN_COMPLETE_PERCENT
) -> DataFrame:
    """Return the validation status of the latest delivery of each scheduled file."""
    return with_validation_status(landing, landing.latest(schedule), min_percent)


def validate_and_parse_files(
    landing: Landing, schedule: Schedule, min_percent: int = shop.MIN_COMPLETE_PERCENT
) -> FileValidationResult:
    """Parse each scheduled file once into Parquet, and derive both the file statuses and the sales from it.

    Parquet is splittable, so downstream stages run in parallel even if a single task had to parse the source file.
    """
    deliveries = landing.latest(schedule)
    parsed_rows = materialize_to_parquet(
        conform_rows(landing.rows_of(deliveries.select("file_id")))
    )
    file_statuses = _validate_deliveries(landing, deliveries, parsed_rows, min_percent)
    accepted_files = file_statuses.filter(F.col("status") == LOADED).select(
        "file_id", "file_name", "run_date"
    )
    sales = rows_of(parsed_rows.filter("complete"), accepted_files)
    return FileValidationResult(
        file_statuses, sales.select(*SALE_FIELDS, "run_date", "file_name")
    )


def read_validated_sales(
    landing: Landing, file_statuses: DataFrame, *columns: str
) -> DataFrame:
    """Return the parsed, complete rows of accepted files, with each file's ``run_date`` and any extra ``columns``."""
    accepted_files = file_statuses.filter(F.col("status") == LOADED).select(
        "file_id", "run_date", *columns
    )
    return (
        conform_rows(landing.rows_of(accepted_files))
        .filter("complete")
        .select(*SALE_FIELDS, "run_date", *columns)
    )


def get_accepted_sales(
    landing: Landing, schedule: Schedule, min_percent: int = shop.MIN_COMPLETE_PERCENT
) -> DataFrame:
    """Validate the scheduled files and return the sales from those that pass."""
    return validate_and_parse_files(landing, schedule, min_percent).sales.drop(
        "file_name"
    )


def _validate_deliveries(
    landing: Landing, deliveries: DataFrame, parsed_rows: DataFrame, min_percent: int
) -> DataFrame:
    complete_amount = money_sum(F.when(F.col("complete"), F.col("sale_amount"))).alias(
        "complete_amount"
    )
    return materialize_inline(
        deliveries.join(
            parsed_rows.groupBy("file_id").agg(
                *row_count_aggregates(), complete_amount
            ),
            "file_id",
            "left",
        )
        .fillna(0, ["total_rows", "complete_rows"])
        .withColumn("absent_columns", landing.absent_columns())
        .withColumn("status", file_status(min_percent))
    )
