"""Monetary aggregates. Sums use exact decimals; only ratios use doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"


def money_sum(amount: Column | str = "sale_amount") -> Column:
    """Return the exact sum of the amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def count_or_zero(count: Column | str) -> Column:
    """Replace a null count with 0."""
    return F.coalesce(count, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    dividend, divisor = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Perform exact integer division, avoiding the cast to double that ``/`` applies."""
    return F.call_function("div", numerator, denominator)


def sale_measures() -> list[Column]:
    """Return aggregate expressions for ``sale_count``, total ``quantity`` and total ``sale_amount``."""
    return [
        F.count("*").alias("sale_count"),
        F.sum("quantity").alias("quantity"),
        money_sum().alias("sale_amount"),
    ]


def merged_sale_measures() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated ``sale_measures``."""
    return [F.sum("sale_count").alias("sale_count"), *sale_measures()[1:]]
