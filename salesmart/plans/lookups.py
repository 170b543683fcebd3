"""Load spreadsheet exports into typed lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.rows import drop_incomplete, union_all
from salesmart.sources.sheets import read_sheet, parse_sheet
from salesmart.sources.warehouse import TableSpec, Warehouse

LOOKUPS = (
    TableSpec("goods", "sheet_row bigint, product_id string, price decimal(18,2)"),
    TableSpec("cities", "sheet_row bigint, region string, city string, population int"),
    TableSpec(
        "addresses", "sheet_row bigint, region string, city string, address string"
    ),
    TableSpec(
        "person_names", "sheet_row bigint, kind string, spelling string, gender string"
    ),
)


def load_lookups(warehouse: Warehouse, export_folder: str) -> DataFrame:
    """Store each sheet's valid rows and return its total, valid and distinct row counts."""
    return union_all(
        *(_load_lookup(warehouse, spec, export_folder) for spec in LOOKUPS)
    )


def _load_lookup(
    warehouse: Warehouse, spec: TableSpec, export_folder: str
) -> DataFrame:
    sheet = read_sheet(warehouse.spark, export_folder, spec.name)
    valid_rows = (
        warehouse.store(spec, drop_incomplete(parse_sheet(sheet)))
        .read()
        .drop("sheet_row")
    )
    counts = valid_rows.agg(
        F.count("*").alias("usable_rows"),
        F.count_distinct(*valid_rows.columns).alias("distinct_rows"),
    )
    return counts.select(
        F.lit(spec.name).alias("lookup"),
        sheet.agg(F.count("*")).scalar().alias("total_rows"),
        "*",
    )
