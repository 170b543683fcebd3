"""Helpers for running NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.operators.rows import repartition_for_explode
from salesmart.scratch import is_local_mode

SLICE_BYTES = 4 << 20
MAX_PARTIAL_COUNTS = 1_000_000

Columns = Sequence[pa.Array | np.ndarray | list]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches. It must yield lists of columns in ``schema`` order."""
    spark_schema, arrow_schema = _prepare(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound the group size."""
    spark_schema, arrow_schema = _prepare(df.sparkSession, schema)
    groups = repartition_for_explode(df, *keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), spark_schema
    )


def map_column_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a large ``column`` with the columns in ``schema``, computed by ``func`` for each slice of rows."""
    passthrough_fields = [
        field for field in df.schema.toNullable() if field.name != column
    ]
    passthrough_names = [field.name for field in passthrough_fields]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, column, slice_bytes):
            yield [*batch.select(passthrough_names).columns, *func(batch)]

    return map_partitions(
        df,
        process_partition,
        StructType([*passthrough_fields, *StructType.fromDDL(schema)]),
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``slice_bytes`` of ``column``, not counting each slice's first value."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        split_indices = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
        for start, end in pairwise([0, *split_indices, batch.num_rows]):
            yield batch.slice(start, end - start)


def sum_by_key(tables: Iterable[pa.Table], keys: list[str]) -> Iterator[Columns]:
    """Yield partial sums of a task's tables, buffering a bounded number of rows. ``keys`` must be the first columns."""
    buffer: list[pa.Table] = []
    for table in filter(len, tables):
        buffer.append(table)
        if sum(map(len, buffer)) > MAX_PARTIAL_COUNTS:
            yield _merge_partial_sums(buffer, keys)
            buffer = []
    if buffer:
        yield _merge_partial_sums(buffer, keys)


def _merge_partial_sums(tables: list[pa.Table], keys: list[str]) -> Columns:
    value_columns = tables[0].column_names[len(keys) :]
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([(name, "sum") for name in value_columns])
    )
    return sums.select([*keys, *(f"{name}_sum" for name in value_columns)]).columns


def _prepare(
    spark: SparkSession, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    """Return the Spark and Arrow output schemas. In local mode, also add this library to the workers' PYTHONPATH."""
    if is_local_mode(spark):
        environment = spark.sparkContext.environment
        existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            [*filter(None, existing_paths), str(Path(__file__).resolve().parents[2])]
        )
        environment["PYTHONPATH"] = os.pathsep.join(paths)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)
