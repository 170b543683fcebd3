"""Read and write CSV files with headers, preserving commas, quotes, whitespace and leading zeros.

Known limitation: Spark's parser drops NUL characters from values that also contain a quote or line break.
"""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.folders import read_first_bytes

HEADER_BYTES = 4096

Header = tuple[str, ...]

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Multiline CSV files are not splittable, so cap the number of records per file.
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}
READ_OPTIONS = {**_DIALECT, "mode": "PERMISSIVE", "multiLine": "true"}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | None,
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with headers using ``schema``, or infer the schema if it is None.

    Pass ``multiLine=False`` for large single files: each line is then one row, and a file can be split across tasks.
    """
    return spark.read.options(**READ_OPTIONS | options).csv(
        path, schema=schema, inferSchema=schema is None
    )


def read_headers(spark: SparkSession, paths: Sequence[str]) -> list[Header]:
    """Return the raw header of each file or folder of files, or an empty tuple if it has no content."""
    texts = (
        head.decode(errors="replace")
        for head in read_first_bytes(spark, paths, HEADER_BYTES)
    )
    return [
        tuple(next(filter(None, csv.reader(io.StringIO(text, newline=""))), ()))
        for text in texts
    ]


def absent_columns(header: Header, required: Sequence[str]) -> list[str]:
    """Return the required columns that are missing from the header or duplicated in it."""
    return [name for name in required if _normalize_header(header).count(name) != 1]


def read_columns(
    spark: SparkSession,
    paths: list[str],
    header: Header,
    required: Sequence[str],
    *partition_ddl: str,
    **options: str,
) -> DataFrame:
    """Read files that share a header as strings, resolving the required columns by name.

    Spark validates each file's header against ``header``, so a mismatched file within a folder fails the read
    instead of misaligning columns. Validation is skipped if the header has duplicate, padded or non-identifier
    names. ``partition_ddl`` declares the partition columns derived from folder names.
    """
    names = _normalize_header(header)
    can_validate = list(header) == names and len(
        {name.lower() for name in names if name.isidentifier()}
    ) == len(names)
    columns = (
        name if can_validate or name in required else f"_unused_{index}"
        for index, name in enumerate(names)
    )
    schema = ", ".join([*(f"`{column}` string" for column in columns), *partition_ddl])
    return read_csv(spark, paths, schema, enforceSchema=not can_validate, **options)


def write_csv(df: DataFrame, folder: str, *partition_by: str) -> None:
    """Append ``df`` to a folder as CSV files with headers."""
    df.write.options(**WRITE_OPTIONS).partitionBy(*partition_by).mode("append").csv(
        folder
    )


def _normalize_header(header: Header) -> list[str]:
    """Strip the spaces, byte order mark and leftover quotes that spreadsheet exports add to column names."""
    return [name.strip('\ufeff "') for name in header]
