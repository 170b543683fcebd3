"""Export stored sales as CSV deliveries, one per region and week."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.functions.calendar import delivery_file_name, run_date_of
from salesmart.functions.measures import money_or_zero, money_sum, count_or_zero
from salesmart.operators.rows import repartition_for_write
from salesmart.schemas import SALE_SCHEMA, SALE_FIELDS
from salesmart.sources.csv_files import read_csv, write_csv
from salesmart.sources.folders import ensure_folder, list_names, move

HISTORY_SUFFIX = ".history"


def export_weekly_files(sales: DataFrame, folder: str) -> None:
    """Export sales with a timestamp and a known region, without ids, to paths like ``<folder>/North_2024_7.csv``.

    Each delivery is a folder of CSV files with headers, so large ones can be written in parallel. An existing
    delivery with the same name is archived in ``<folder>.history``. The output is a standard landing folder.
    If interrupted, rerun the export.
    """
    spark = sales.sparkSession
    folder = ensure_folder(spark, folder)
    work_folder = f"{folder}{HISTORY_SUFFIX}/export-{uuid.uuid4().hex}"
    exportable = sales.filter(
        F.col("region").isin(*shop.REGIONS) & F.col("sale_time").isNotNull()
    )
    export_rows = exportable.select(
        *SALE_FIELDS,
        delivery_file_name("region", run_date_of("sale_time")).alias("file_name"),
    )
    write_csv(
        repartition_for_write(export_rows, "file_name", salted=True),
        work_folder,
        "file_name",
    )
    existing_names = set(list_names(spark, folder))
    for partition_folder in list_names(spark, work_folder):
        file_name = partition_folder.removeprefix("file_name=")
        if file_name in existing_names:
            move(spark, f"{folder}/{file_name}", f"{work_folder}/{file_name}")
        move(spark, f"{work_folder}/{partition_folder}", f"{folder}/{file_name}")


def summarize_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read back an export folder and compute control totals for each delivery."""
    file_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    return (
        read_csv(spark, folder, SALE_SCHEMA, recursiveFileLookup=True)
        .groupBy(file_name.alias("file_name"))
        .agg(
            run_date_of(F.min("sale_time")).alias("run_date"),
            F.count("*").alias("row_count"),
            F.count_distinct(F.nullif("product_id", F.lit(""))).alias("products"),
            count_or_zero(F.sum("quantity")).alias("quantity"),
            money_or_zero(money_sum()).alias("sale_amount"),
        )
    )
