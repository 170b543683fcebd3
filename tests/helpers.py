"""Helpers for building test data and inspecting results."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from math import sqrt
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas
from salesmart.scratch import create_inline_table


def make_sale(
    id,
    customer=1,
    product="007",
    quantity=1,
    amount="10.00",
    region="North",
    time="2023-09-04 10:00:00",
):
    """Build a row matching the stored sale schema."""
    return (
        id,
        customer,
        product,
        quantity,
        amount and Decimal(amount),
        region,
        time and datetime.fromisoformat(time),
    )


def make_person(
    id,
    name="Аля",
    address="д. 1",
    born="1990-01-01",
    registered="2023-05-01",
    category=1,
):
    """Build a synthetic customer or signup row."""
    birthdate = born and date.fromisoformat(born)
    registered_at = registered and datetime.fromisoformat(registered)
    return (
        id,
        name,
        "Первых",
        "Лукична",
        "Дальний край",
        "Глухов",
        address,
        birthdate,
        registered_at,
        category,
    )


def create_sales_df(spark: SparkSession, *sales: tuple) -> DataFrame:
    return create_inline_table(spark, sales, schemas.STORED_SALE_SCHEMA)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows_of(df, column)]


def write_landing_csv(folder: Path, name: str, *lines: str) -> None:
    """Write a sales CSV file to a plain landing folder."""
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(
        "\n".join([",".join(schemas.SALE_FIELDS), *lines, ""]), encoding="utf-8"
    )


def assert_counts_near(observed: Counter, expected: Mapping) -> None:
    """Assert that only expected values occur, each within five standard deviations of its expected count."""
    assert observed.keys() <= expected.keys()
    for value, count in expected.items():
        assert abs(observed[value] - count) <= 5 * sqrt(count) + 2, value


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopping_at(spark: SparkSession, *keywords: str, after: int = 0) -> Iterator[None]:
    """Inject and expect a failure at a SQL statement containing all ``keywords``, once ``after`` matches have run."""
    original_sql, matched_statements = spark.sql, []

    def failing_sql(statement: str) -> DataFrame:
        if all(keyword in statement for keyword in keywords):
            matched_statements.append(statement)
            if len(matched_statements) > after:
                raise ConnectionError("stopped by the test")
        return original_sql(statement)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test|failed for"
    ):
        patch.setattr(spark, "sql", failing_sql)
        yield
