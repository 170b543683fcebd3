"""Assertions that compare query results against their reference SQL."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart import schemas
from salesmart.queries.sql import build_statement


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.DATASET_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sorted_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sorted_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sorted_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{field.name}: {actual_col.combine_chunks().diff(expected_col.combine_chunks())[:500]}"


def assert_matches_sql(
    result: DataFrame,
    query_name: str,
    data_dir: str,
    excluded_columns: tuple[str, ...] = (),
) -> None:
    """Assert that the result matches its reference SQL. ``excluded_columns`` need only be non-null (and unique for ``id``)."""
    actual = result.toArrow()
    assert all(actual[column].null_count == 0 for column in excluded_columns)
    if "id" in excluded_columns:
        assert len(actual["id"].unique()) == actual.num_rows
    with create_duckdb_connection(data_dir) as connection:
        assert_same_table(
            actual.drop_columns(list(excluded_columns)),
            connection.sql(build_statement(query_name)).to_arrow_table(),
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]
