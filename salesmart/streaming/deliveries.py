"""Streaming ingestion of regional files as they land, as an alternative to the weekly batch load."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from salesmart.functions.measures import sale_measures
from salesmart.quality.gate import read_validated_sales, with_validation_status
from salesmart.schedule import Schedule
from salesmart.schemas import SALE_SCHEMA
from salesmart.scratch import new_scratch_path, materialize_inline
from salesmart.sources.landing import (
    LOG_ENTRY_SCHEMA,
    LOG_FOLDER,
    Landing,
    Layout,
    get_latest_deliveries,
)
from salesmart.sources.warehouse import TableSpec, Warehouse
from salesmart.streaming.feeds import split_into_batches
from salesmart.streaming.job import StreamJob

logger = logging.getLogger(__name__)

SUPERSEDED = "superseded"
UNEXPECTED = "unexpected"
MAX_LOG_FILES_PER_BATCH = 1000

RECEIPTS = TableSpec(
    "receipts",
    f"{LOG_ENTRY_SCHEMA}, status string, total_rows bigint, absent_columns string, run_date date",
    partition_by="run_date",
)
INGESTED_SALES = TableSpec(
    "ingested_sales",
    f"{SALE_SCHEMA}, run_date date, file_name string",
    partition_by="file_name",
    holds_facts=True,
)


class FileIngest(StreamJob):
    """Ingests the latest delivery of each expected file in a logged landing folder, if it passes the completeness check.

    A log entry commits its delivery, so the job streams the log and never reads a partial delivery. Each micro-batch
    overwrites only the partitions for its file names. Every logged delivery gets a status in ``receipts``, which
    records the actual ``total_rows`` and the declared ``row_count``. A mismatch is logged as a warning.
    """

    name = "file_ingest"

    def __init__(self, warehouse: Warehouse, schedule: Schedule, landing_folder: str):
        super().__init__(warehouse)
        self.spark = warehouse.spark
        self.receipts = warehouse.table(RECEIPTS)
        self.sales = warehouse.table(INGESTED_SALES)
        self.schedule = schedule
        self.landing_folder = landing_folder

    def deliveries(self) -> DataFrame:
        """Return the stream of committed deliveries. Plain folders are rejected because they have no commit markers."""
        if Layout.of(self.spark, self.landing_folder) is not Layout.LOGGED:
            raise ValueError(
                f"{self.landing_folder} is not a logged landing folder; load its pending weeks instead"
            )
        reader = self.spark.readStream.schema(LOG_ENTRY_SCHEMA).option(
            "maxFilesPerTrigger", MAX_LOG_FILES_PER_BATCH
        )
        return reader.parquet(f"{self.landing_folder}/{LOG_FOLDER}")

    def writer(self, deliveries: DataFrame) -> DataStreamWriter:
        return deliveries.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        """Return the latest delivery for each file name, with its status and ingested sales totals."""
        return (
            self.receipts.read()
            .filter(~F.col("status").isin(SUPERSEDED, UNEXPECTED))
            .select("file_name", "run_date", "file_id", "status")
            .join(
                self.sales.read().groupBy("file_name").agg(*sale_measures()),
                "file_name",
                "left",
            )
            .fillna(0)
        )

    def _store(self, log_entries: DataFrame, _: int) -> None:
        """Overwrite the sales partitions, then write the receipts. Both steps are idempotent."""
        expected = self.schedule.expected_files(self.spark).select(
            "file_name", "run_date"
        )
        incoming = materialize_inline(
            log_entries.dropDuplicates(["file_id"]).join(expected, "file_name", "left")
        )
        run_dates = {file.run_date for file in incoming.collect()}
        existing = self.receipts.read(run_dates).join(incoming, "file_id", "left_anti")
        receipts = materialize_inline(
            incoming.unionByName(existing, allowMissingColumns=True)
        )
        latest = get_latest_deliveries(
            receipts.select("file_id", "file_name", "landed_at"), self.schedule
        )
        files_to_load = materialize_inline(
            incoming.join(latest, "file_id", "left_semi")
        )
        landing = Landing.of_deliveries(self.landing_folder, files_to_load)
        validation_results = with_validation_status(landing, files_to_load)
        file_names = [file.file_name for file in validation_results.collect()]
        self.sales.replace(
            read_validated_sales(landing, validation_results, "file_name"),
            file_names,
            clustered=True,
        )
        for file in validation_results.filter(
            F.col("row_count") != F.col("total_rows")
        ).collect():
            logger.warning(
                "%s has %d rows, but %d were announced",
                file.file_name,
                file.total_rows,
                file.row_count,
            )
        is_superseded = F.col("status").isNull() | F.col("file_name").isin(file_names)
        status = F.coalesce(
            F.when(F.col("run_date").isNull(), UNEXPECTED).when(
                is_superseded, SUPERSEDED
            ),
            "status",
        )
        other_receipts = receipts.join(
            validation_results, "file_id", "left_anti"
        ).withColumn("status", status)
        self.receipts.replace(
            other_receipts.unionByName(
                validation_results.select(other_receipts.columns)
            )
        )


def replay_deliveries(
    warehouse: Warehouse, schedule: Schedule, archive: Landing, num_batches: int = 3
) -> DataFrame:
    """Land archived deliveries as CSV in batches, resume the ingest job after each batch, and return its result."""
    job = FileIngest(warehouse, schedule, new_scratch_path(warehouse.spark, "landing"))
    for files in split_into_batches(archive.files, num_batches):
        archive.only(files).deliver_to(job.landing_folder)
        job.catch_up(job.deliveries())
    return job.result()
