"""Surrogate key generation without a database sequence or a shuffle."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.scratch import create_inline_table, materialize_to_parquet

# Bit width of each date's id block (about two trillion ids). Covers dates from year 1 to beyond 9999.
BLOCK_BITS = 41


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its Spark partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def run_scoped_id(max_partitions: int) -> Column:
    """Return a unique id from the block reserved for the row's ``run_date``. Each date must be written in full.

    Later dates get higher blocks, so ids stay unique and ordered by date across reruns and backfills,
    without reading existing data. Ids are interleaved across at most ``max_partitions`` partitions,
    so a block accommodates a few large partitions as well as many small ones.
    """
    offset = row_index_in_partition() * max_partitions + F.spark_partition_id() + 1
    in_bounds = (offset < 2**BLOCK_BITS) & (F.spark_partition_id() < max_partitions)
    block_start = (
        F.datediff("run_date", F.lit("0001-01-01")).cast("bigint") * 2**BLOCK_BITS
    )
    return F.when(in_bounds, block_start + offset).otherwise(
        F.raise_error("the rows do not fit their run date's block of ids")
    )


def with_serial_ids(df: DataFrame, after: int) -> DataFrame:
    """Materialize ``df`` and assign consecutive ids starting at ``after + 1``, in no particular order."""
    indexed = materialize_to_parquet(
        df.withColumns(
            {"_task": F.spark_partition_id(), "_row": row_index_in_partition()}
        )
    )
    partition_sizes = dict(sorted(indexed.groupBy("_task").count().collect()))
    first_ids = zip(
        partition_sizes,
        accumulate(partition_sizes.values(), initial=after + 1),
        strict=False,
    )
    partition_offsets = create_inline_table(
        df.sparkSession, first_ids, "_task int, _first bigint"
    )
    serial_id = (F.col("_first") + F.col("_row")).alias("id")
    return indexed.join(F.broadcast(partition_offsets), "_task").select(
        serial_id, *df.columns
    )
