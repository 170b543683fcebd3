"""Reader for a data folder with one Parquet file or folder per table, named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas
from salesmart.sources.landing import Landing


@dataclass(frozen=True)
class Dataset:
    """The tables in a data folder, each read with its schema from ``schemas.DATASET_SCHEMAS``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(schemas.DATASET_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def sales(self) -> DataFrame:
        """The stored sales, each for a single product."""
        return self.table("shop_orders")

    @property
    def customers(self) -> DataFrame:
        """The stored customer accounts."""
        return self.table("shop_customers")

    @property
    def archive(self) -> Landing:
        """The full delivery history, with rows as raw strings."""
        return Landing(self.table("batch_files"), self.table("batch_rows"))
