"""Helpers for materializing intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.sources.folders import get_filesystem_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_INLINE_ROWS = 100_000


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where tasks share a process and a disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="salesmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, for reuse or to truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in a scratch folder that is deleted when the application exits.

    Slower to start than ``materialize``, but the output is smaller and supports column and row group pruning.
    """
    folder = new_scratch_path(df.sparkSession, "pinned")
    df.write.parquet(folder)
    fs, path = get_filesystem_and_path(df.sparkSession, folder)
    fs.deleteOnExit(path)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within a ``with`` block. Unlike ``materialize`` it leaves no files, so it suits streaming jobs."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def materialize_inline(df: DataFrame) -> DataFrame:
    """Collect a small result once and inline it in later query plans. Raise if it exceeds ``MAX_INLINE_ROWS``."""
    arrow_table = df.limit(MAX_INLINE_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_INLINE_ROWS:
        raise ValueError(f"expected at most {MAX_INLINE_ROWS} rows of {df.columns}")
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, inlined in the query plan so that it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
