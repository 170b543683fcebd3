"""Parquet file stream sources and helpers for replaying stored tables through them."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.scratch import new_scratch_path
from salesmart.sources.folders import ensure_folder
from salesmart.streaming.job import StreamJob

# Prevents a large backlog from being processed as a single micro-batch.
MAX_BATCH_BYTES = 200 * 2**30


class ParquetFeed:
    """A streaming source folder to which producers append Parquet files with a declared schema."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = ensure_folder(spark, folder)
        self.schema = schema

    def send(self, df: DataFrame) -> None:
        """Append rows to the feed."""
        df.write.mode("append").parquet(self.folder)

    def stream(self) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES
        )
        return reader.parquet(self.folder)


def split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a DataFrame into consecutive ranges of its first column, which must be a non-null sequential id."""
    id_col = F.col(df.columns[0])
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min(id_col), F.max(id_col)).first()
    )
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        df.filter(id_col.between(start, next_start - 1))
        for start, next_start in pairwise(boundaries)
    ]


def replay(job: StreamJob, *tables: DataFrame, num_batches: int = 3) -> DataFrame:
    """Stream stored tables through a job, restarting it from its checkpoint between batches, and return its result."""
    spark = tables[0].sparkSession
    feeds = [
        ParquetFeed(spark, new_scratch_path(spark, "feed"), table.schema)
        for table in tables
    ]
    for batches in zip(
        *(split_into_batches(table, num_batches) for table in tables), strict=True
    ):
        for feed, batch in zip(feeds, batches, strict=True):
            feed.send(batch)
        job.catch_up(*(feed.stream() for feed in feeds))
    return job.result()
