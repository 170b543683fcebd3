"""Warehouse tables: external catalog tables whose partitions are replaced by swapping locations.

New data is written to a new folder, and ``ALTER TABLE`` then points the partition at it. As a result, each
partition is replaced atomically, a table can be overwritten from its own rows, in-flight readers keep their
files, and an interrupted write leaves every partition either old or new. Files are never deleted;
``Table.retired_folders`` lists what a retention job can clean up. Concurrent writes to a table are not supported.
"""

import hashlib
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.operators.rows import repartition_for_write
from salesmart.sources.folders import ensure_folder, list_names

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
INITIAL_LOCATION = "base"

Partition = str | None


@dataclass(frozen=True)
class TableSpec:
    """A Parquet table's name, DDL schema, partition column and sort order within files.

    ``holds_facts`` marks a fact table with one row per sale, whose partitions may be skewed.
    """

    name: str
    schema: str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    holds_facts: bool = False


class Warehouse:
    """A catalog database whose tables are stored under ``folder``. Its default name is derived from the folder."""

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = ensure_folder(spark, folder)
        self.database = (
            database
            or f"salesmart_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {_quote_literal(self.folder)}"
        )

    def table(self, spec: TableSpec) -> "Table":
        """Return a table, creating it if it does not exist."""
        name = f"{_quote_identifier(self.database)}.{_quote_identifier(spec.name)}"
        return Table(self.spark, spec, name, f"{self.folder}/{spec.name}")

    def store(self, spec: TableSpec, rows: DataFrame) -> "Table":
        """Get or create a table and overwrite it with ``rows``."""
        table = self.table(spec)
        table.overwrite(rows)
        return table


class Table:
    """A warehouse table. Partition values may be passed as dates, numbers, strings or None."""

    def __init__(self, spark: SparkSession, spec: TableSpec, name: str, folder: str):
        self.spark = spark
        self.spec = spec
        self.name = name
        self.folder = folder
        self.schema = StructType.fromDDL(spec.schema)
        if not spark.catalog.tableExists(name):
            self._create()

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Materialize the result to isolate it from later writes."""
        df = self.spark.table(self.name).select(*self.schema.names)
        if partitions is None:
            return df
        requested = _as_partitions(partitions)
        column = self.spec.partition_by
        data_type = self.schema[column].dataType.simpleString()
        values_sql = ", ".join(
            f"CAST({_quote_literal(value)} AS {data_type})"
            for value in sorted(requested - {None})
        )
        predicate = (
            F.expr(f"{column} IN ({values_sql})") if values_sql else F.lit(False)
        )
        return df.filter(
            predicate | F.col(column).isNull() if None in requested else predicate
        )

    def partitions(self) -> set[Partition]:
        """Return the table's partition values as strings."""
        return {
            _parse_partition_value(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``rows`` as strings."""
        values_df = (
            rows.select(self.spec.partition_by)
            .distinct()
            .select(F.col(self.spec.partition_by).cast("string"))
        )
        return {row[0] for row in values_df.collect()}

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        if self.spec.partition_by:
            self.replace(rows, self.partitions())
        else:
            self._relocate(self._write(self._arranged(rows, clustered=True)))

    def replace(
        self, rows: DataFrame, partitions: Iterable = (), clustered: bool = False
    ) -> None:
        """Overwrite each partition present in ``rows`` and drop any others listed in ``partitions``.

        Set ``clustered`` to skip the shuffle if each task already holds rows for only a few partitions.
        """
        folder = self._write(self._arranged(rows, clustered))
        new_paths = {
            _parse_partition_value(name): f"{folder}/{name}"
            for name in list_names(self.spark, folder)
        }
        existing = self.partitions()
        for value in new_paths.keys() & existing:
            self._relocate(new_paths[value], self._clause(value))
        if add_clauses := [
            f"{self._clause(value)} LOCATION {_quote_literal(new_paths[value])}"
            for value in new_paths.keys() - existing
        ]:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(add_clauses)}")
        self._drop_stored((_as_partitions(partitions) & existing) - new_paths.keys())

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` by ``keys``, rewriting only the affected partitions.

        Keys must never move between partitions. ``rows`` is evaluated three times.
        """
        unchanged_df = self.read(self.partitions_of(rows)).join(
            rows.select(*keys), list(keys), "left_anti"
        )
        self.replace(unchanged_df.unionByName(rows.select(*self.schema.names)))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``. Unlike the other writes, an interrupted append may leave partially written data."""
        self._arranged(rows).select(
            *self.spark.table(self.name).columns
        ).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def drop(self, partitions: Iterable) -> None:
        """Drop the given partitions, ignoring any that do not exist."""
        self._drop_stored(_as_partitions(partitions) & self.partitions())

    def locations(self) -> dict[Partition, str]:
        """Return each partition's current location, for readers that do not use the catalog."""
        return {
            value: self._location(self._clause(value)) for value in self.partitions()
        }

    def retired_folders(self) -> list[str]:
        """List the folders that contain all replaced or dropped files and no live ones. Do not call during a write."""
        table_dir = self._location().rsplit("/", 1)[-1]
        locations = self.locations() if self.spec.partition_by else {}
        live_partitions = {
            (location.split("/")[-2], value) for value, location in locations.items()
        }
        live_dirs, stale_paths = {
            table_dir,
            *(write_dir for write_dir, _ in live_partitions),
        }, []
        for write_dir in list_names(self.spark, self.folder):
            if write_dir not in live_dirs:
                stale_paths.append(write_dir)
            elif self.spec.partition_by:
                names = list_names(self.spark, f"{self.folder}/{write_dir}")
                stale_paths += [
                    f"{write_dir}/{name}"
                    for name in names
                    if (write_dir, _parse_partition_value(name)) not in live_partitions
                ]
        return [f"{self.folder}/{path}" for path in stale_paths]

    def _drop_stored(self, partitions: set[Partition]) -> None:
        if partitions:
            # Appends create partitions under the table location, so change it to keep dropped files from reappearing.
            self._relocate(ensure_folder(self.spark, self._new_folder()))
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(map(self._clause, partitions))}"
            )

    def _location(self, partition_clause: str = "") -> str:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} {partition_clause}"
        ).collect()
        return next(row.data_type for row in details if row.col_name == "Location")

    def _relocate(self, folder: str, partition_clause: str = "") -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} {partition_clause} SET LOCATION {_quote_literal(folder)}"
        )

    def _create(self) -> None:
        spec = self.spec
        location = ensure_folder(self.spark, f"{self.folder}/{INITIAL_LOCATION}")
        if len(list_names(self.spark, self.folder)) > 1 or list_names(
            self.spark, location
        ):
            raise FileExistsError(
                f"{self.folder} holds data of a table that this session's catalog does not know"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({spec.schema}) USING parquet "
            + (f"PARTITIONED BY ({spec.partition_by}) " if spec.partition_by else "")
            + f"LOCATION {_quote_literal(location)}"
        )

    def _arranged(self, rows: DataFrame, clustered: bool = False) -> DataFrame:
        """Cast ``rows`` to the table schema, then repartition and sort as needed for writing."""
        rows = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        partition_columns = [self.spec.partition_by] if self.spec.partition_by else []
        if not clustered:
            rows = repartition_for_write(
                rows, *partition_columns, salted=self.spec.holds_facts
            )
        return (
            rows.sortWithinPartitions(*partition_columns, *self.spec.sort_by)
            if self.spec.sort_by
            else rows
        )

    def _write(self, rows: DataFrame) -> str:
        folder = self._new_folder()
        rows.write.parquet(folder, partitionBy=self.spec.partition_by)
        return folder

    def _new_folder(self) -> str:
        return f"{self.folder}/write-{uuid.uuid4().hex}"

    def _clause(self, value: Partition) -> str:
        return f"PARTITION ({self.spec.partition_by} = {'NULL' if value is None else _quote_literal(value)})"


def _as_partitions(values: Iterable) -> set[Partition]:
    return {None if value is None else str(value) for value in values}


def _parse_partition_value(folder_name: str) -> Partition:
    value = unquote(folder_name.partition("=")[2])
    return None if value == NULL_PARTITION else value


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
