"""Table-backed streaming state. Each micro-batch reads and rewrites only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.sources.warehouse import TableSpec, Warehouse
from salesmart.streaming.job import BATCH_ID_COLUMN

IDS_PER_BUCKET = 100_000
BUCKETS = 4096


def customer_bucket() -> Column:
    """Bucket customers by id range, so bucket sizes stay stable and new customers fall into only a few buckets."""
    return (
        F.pmod(F.floor(F.col("customer_id") / IDS_PER_BUCKET), F.lit(BUCKETS))
        .cast("int")
        .alias("bucket")
    )


class KeyedTable:
    """A partitioned table whose keys are unique within each partition.

    Writes are not atomic across partitions, so a micro-batch's changes go to a write-ahead journal first. If Spark
    retries the batch, they are replayed from the journal instead of being recomputed from a partially updated table.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec, keys: Sequence[str]):
        self.table = warehouse.table(spec)
        journal_schema = f"{spec.schema}, is_removed boolean, {BATCH_ID_COLUMN} bigint"
        self.journal = warehouse.table(
            TableSpec(
                f"{spec.name}_journal", journal_schema, partition_by=BATCH_ID_COLUMN
            )
        )
        self.keys = [spec.partition_by, *keys]

    def near(self, df: DataFrame) -> DataFrame:
        """Read the table partitions whose partition values appear in ``df``."""
        return self.table.read(self.table.partitions_of(df))

    def update(self, batch_id: int, compute_changes: Callable[[], DataFrame]) -> None:
        """Upsert the rows returned by ``compute_changes`` by key, deleting those marked ``is_removed``."""
        logged_ids = self.journal.partitions()
        if str(batch_id) not in logged_ids:
            self.journal.replace(
                compute_changes().withColumn(BATCH_ID_COLUMN, F.lit(batch_id)),
                logged_ids,
                clustered=True,
            )
        changes = self.journal.read([batch_id])
        partitions = self.table.partitions_of(changes)
        unchanged = self.table.read(partitions).join(changes, self.keys, "left_anti")
        self.table.replace(
            unchanged.unionByName(
                changes.filter("NOT is_removed").select(unchanged.columns)
            ),
            partitions,
        )
