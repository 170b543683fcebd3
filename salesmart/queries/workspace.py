"""Helpers that create output locations for queries in the shared scratch directory."""

from pyspark.sql import SparkSession

from salesmart.scratch import new_scratch_path
from salesmart.sources.landing import Landing
from salesmart.sources.warehouse import Warehouse


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse at a new scratch path."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def restore_landing_folder(archive: Landing) -> str:
    """Restore the archived deliveries, unchanged, as CSV files in a new landing folder and return its path."""
    landing_folder = new_scratch_path(archive.files.sparkSession, "landing")
    archive.deliver_to(landing_folder)
    return landing_folder
