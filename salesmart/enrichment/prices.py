"""Comparison of sale amounts with list prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import MONEY_TYPE
from salesmart.operators.lookup import Lookup
from salesmart.sources.sheets import get_list_prices


def build_price_lookup(products: DataFrame) -> Lookup:
    """Build a ``list_price`` lookup, deduplicated by product so that joins to sales never fan out."""
    return Lookup(get_list_prices(products), "product_id")


def list_amount() -> Column:
    """Return a sale's amount at list price."""
    return (F.col("quantity") * F.col("list_price")).cast(MONEY_TYPE)


def with_list_prices(
    sales: DataFrame, prices: Lookup, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each sale with its ``list_price``, ``list_amount`` and ``difference`` (sale amount minus list amount)."""
    columns = ["id", "product_id", "quantity", "sale_amount", *extra_cols]
    return (
        prices.attach(sales.select(*columns))
        .select(*columns, "list_price", list_amount().alias("list_amount"))
        .withColumn(
            "difference", (F.col("sale_amount") - F.col("list_amount")).cast(MONEY_TYPE)
        )
    )


def find_price_alerts(
    sales: DataFrame,
    prices: Lookup,
    tolerance_percent: int = 10,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return sales that have no list price or deviate from their list amount by more than the tolerance."""
    threshold = F.abs("list_amount") * tolerance_percent
    alert = (
        F.when(F.col("list_price").isNull(), "no_price")
        .when(F.col("difference") * 100 < -threshold, "below")
        .when(F.col("difference") * 100 > threshold, "above")
    )
    alerts = (
        with_list_prices(sales, prices, extra_cols)
        .withColumn("alert", alert)
        .filter(F.col("alert").isNotNull())
    )
    return alerts.select(
        "id", "product_id", "sale_amount", "list_amount", "alert", *extra_cols
    )
