"""Read and parse the manually maintained lookup sheets: price list, cities, addresses and name lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas, shop
from salesmart.functions.parsing import parse_int, parse_price
from salesmart.operators.lookup import Lookup
from salesmart.operators.rows import drop_incomplete
from salesmart.sources.csv_files import read_csv


def read_sheet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a sheet's raw values from its export ``<name>.csv``, which may be a file or a folder of files."""
    return read_csv(spark, f"{folder}/{name}.csv", schemas.SHEET_SCHEMAS[name])


def parse_sheet(sheet_df: DataFrame) -> DataFrame:
    """Parse any sheet's numeric columns and replace empty or invalid values with null."""
    population = parse_int(F.col("population"))
    column_exprs = {
        "sheet_row": F.col("sheet_row"),
        "price": parse_price(F.col("price")),
        "population": F.when(population > 0, population),
        "gender": F.when(F.col("gender").isin(*shop.GENDERS), F.col("gender")),
    }
    return sheet_df.select(
        *(
            column_exprs.get(name, F.nullif(name, F.lit(""))).alias(name)
            for name in sheet_df.columns
        )
    )


def get_list_prices(goods_df: DataFrame) -> DataFrame:
    """Return one row per ``product_id`` with its ``list_price``, the first valid price in the sheet."""
    return (
        _get_valid_price_rows(goods_df)
        .groupBy("product_id")
        .agg(F.min_by("price", "sheet_row").alias("list_price"))
    )


def normalize_prices(goods_df: DataFrame) -> DataFrame:
    """Parse the price in every row of the price list and flag the row that sets each product's list price."""
    list_price_rows_df = (
        _get_valid_price_rows(goods_df)
        .groupBy("product_id")
        .agg(F.min("sheet_row").alias("list_row"))
    )
    return (
        Lookup(list_price_rows_df, "product_id")
        .attach(goods_df)
        .select(
            "sheet_row",
            "product_id",
            parse_price(F.col("price")).alias("price"),
            F.col("sheet_row").eqNullSafe(F.col("list_row")).alias("is_list_price"),
        )
    )


def get_populated_cities(cities_df: DataFrame) -> DataFrame:
    """Parse ``population`` and keep the rows that have a province, a city and a positive population."""
    parsed_df = cities_df.withColumn(
        "population", parse_int(F.col("population")).cast("bigint")
    )
    return drop_incomplete(parsed_df, "region", "city").filter(F.col("population") > 0)


def _get_valid_price_rows(goods_df: DataFrame) -> DataFrame:
    return drop_incomplete(goods_df.withColumn("price", parse_price(F.col("price"))))
