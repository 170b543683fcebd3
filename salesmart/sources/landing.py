"""Access to the landing folder, where regions deliver their weekly CSV files. Consumers treat it as read-only.

Two layouts are supported. A *plain* folder contains files such as ``North_2024_7.csv``, and a redelivery
overwrites the previous file. A large delivery may be a folder of files, named either the same way or as a Spark
partition, ``file_name=North_2024_7.csv``. A *logged* folder retains every delivery: its CSV files are written to
``deliveries/file_id=<n>/``, and an entry in ``log/`` then commits it with a file name and timestamp.

Both layouts use the same CSV dialect, and each delivery's columns are resolved by name from its own header.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators.lookup import Lookup
from salesmart.operators.rows import in_integer_list, repartition_for_write, union_all
from salesmart.schedule import Schedule
from salesmart.schemas import SALE_FIELDS
from salesmart.scratch import MAX_INLINE_ROWS, create_inline_table, materialize_inline
from salesmart.sources.csv_files import (
    Header,
    absent_columns,
    read_columns,
    read_headers,
    write_csv,
)
from salesmart.sources.folders import (
    absolute_path,
    ensure_folder,
    list_names,
    get_modification_times,
)

DELIVERIES_FOLDER = "deliveries"
DELIVERED_ROW_SCHEMA = f"{schemas.RAW_SALE_SCHEMA}, file_id bigint"
LOG_FOLDER = "log"

# A producer may supply an expected row count, which the ingest stream then validates.
LOG_ENTRY_SCHEMA = f"{schemas.DELIVERY_SCHEMA}, row_count bigint"


class Layout(Enum):
    """The directory layout of a landing folder."""

    PLAIN = "plain"
    LOGGED = "logged"

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Layout":
        """Detect a folder's layout. Raise on a mixed layout, since reading it as either one would miss deliveries."""
        names = set(list_names(spark, folder))
        logged_names = {LOG_FOLDER, DELIVERIES_FOLDER}
        if names == logged_names:
            return cls.LOGGED
        if names & logged_names:
            raise ValueError(
                f"{folder} mixes layouts: it must hold either deliveries or just {sorted(logged_names)}"
            )
        return cls.PLAIN


@dataclass(frozen=True)
class Landing:
    """Delivery metadata and rows, independent of where they are stored.

    ``files`` has a ``file_id``, ``file_name`` and ``landed_at`` per delivery. ``rows`` has a ``file_id`` and
    the six sale fields as strings. Deliveries with the same name are ordered by ``landed_at``, then ``file_id``.
    ``absent`` maps a ``file_id`` to the columns missing from its header; such a delivery has no rows.
    """

    files: DataFrame
    rows: DataFrame
    absent: Mapping[int, list[str]] = field(default_factory=dict)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, schedule: Schedule | None = None
    ) -> "Landing":
        """Read the CSV deliveries in a landing folder of either layout, optionally only those ``schedule`` expects.

        Without a schedule, ``rows`` also includes logged-layout deliveries that are not yet committed to the log.
        """
        files_df = list_deliveries(spark, folder)
        if schedule:
            expected_df = files_df.join(
                schedule.expected_files(spark), "file_name", "left_semi"
            ).select(files_df.columns)
            return cls.of_deliveries(folder, materialize_inline(expected_df))
        return cls._read(folder, files_df, _get_delivery_paths(spark, folder))

    @classmethod
    def of_deliveries(cls, folder: str, files_df: DataFrame) -> "Landing":
        """Read the deliveries listed in ``files_df``, a ``materialize_inline`` result. No other file is opened."""
        paths = _get_delivery_paths(files_df.sparkSession, folder)
        # A logged delivery without rows has no folder.
        existing_ids = paths.keys() & {row.file_id for row in files_df.collect()}
        return cls._read(
            folder, files_df, {file_id: paths[file_id] for file_id in existing_ids}
        )

    @classmethod
    def _read(
        cls, folder: str, files_df: DataFrame, paths: Mapping[int, str]
    ) -> "Landing":
        """Read deliveries using one scan per distinct header."""
        spark = files_df.sparkSession
        missing_by_file_id = {}
        paths_by_header = defaultdict(list)
        for file_id, header in zip(
            paths, read_headers(spark, list(paths.values())), strict=True
        ):
            if header and (missing_columns := absent_columns(header, SALE_FIELDS)):
                missing_by_file_id[file_id] = missing_columns
            elif header:
                paths_by_header[header].append(paths[file_id])
        scan = (
            _scan_logged if Layout.of(spark, folder) is Layout.LOGGED else _scan_plain
        )
        dfs = [
            scan(spark, folder, group_paths, header)
            for header, group_paths in paths_by_header.items()
        ]
        return cls(
            files_df,
            (
                union_all(*dfs)
                if dfs
                else create_inline_table(spark, [], DELIVERED_ROW_SCHEMA)
            ),
            missing_by_file_id,
        )

    def only(self, deliveries_df: DataFrame) -> "Landing":
        """Filter files and rows to the ``file_id`` values in ``deliveries_df``, which must be unique."""
        ids_df = deliveries_df.select("file_id")
        if len(id_rows := ids_df.take(MAX_INLINE_ROWS + 1)) <= MAX_INLINE_ROWS:
            is_selected = in_integer_list("file_id", (row.file_id for row in id_rows))
            return replace(
                self,
                files=self.files.filter(is_selected),
                rows=self.rows.filter(is_selected),
            )
        lookup = Lookup(ids_df, "file_id")
        return replace(
            self,
            files=lookup.attach_matching(self.files),
            rows=lookup.attach_matching(self.rows),
        )

    def deliver_to(self, folder: str) -> None:
        """Append these deliveries to a logged landing folder, writing the data files before their log entries."""
        create_logged_folder(self.files.sparkSession, folder)
        df = repartition_for_write(self.rows, "file_id", salted=True)
        write_csv(df, f"{folder}/{DELIVERIES_FOLDER}", "file_id")
        self.files.write.mode("append").parquet(f"{folder}/{LOG_FOLDER}")

    def latest(self, schedule: Schedule) -> DataFrame:
        """Return one row per expected file, with its ``deliveries`` count and latest delivery, if any."""
        return materialize_inline(get_latest_deliveries(self.files, schedule))

    def rows_of(self, deliveries_df: DataFrame) -> DataFrame:
        """Return the rows of the given deliveries using the module-level ``rows_of``. Other files are not read."""
        return rows_of(self.rows, deliveries_df)

    def absent_columns(self) -> Column:
        """Return the comma-separated missing header columns for each row's ``file_id``, or null if there are none."""
        file_ids = F.lit(list(self.absent))
        missing_columns = F.lit([",".join(columns) for columns in self.absent.values()])
        missing_by_file_id = F.map_from_arrays(
            file_ids.cast("array<bigint>"), missing_columns.cast("array<string>")
        )
        return F.try_element_at(missing_by_file_id, F.col("file_id"))


def rows_of(df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the given deliveries and join their metadata columns on ``file_id``.

    ``deliveries_df`` should be selected from a ``materialize_inline`` result, such as that of ``Landing.latest``.
    """
    file_ids = {row.file_id for row in deliveries_df.select("file_id").collect()} - {
        None
    }
    df = df.filter(in_integer_list("file_id", file_ids))
    return (
        df
        if deliveries_df.columns == ["file_id"]
        else df.join(F.broadcast(deliveries_df), "file_id")
    )


def create_logged_folder(spark: SparkSession, folder: str) -> None:
    """Initialize a logged landing folder on the producer side. Raise if it contains plain deliveries."""
    if set(list_names(spark, ensure_folder(spark, folder))) - {
        LOG_FOLDER,
        DELIVERIES_FOLDER,
    }:
        raise ValueError(f"{folder} is a plain landing folder")
    for name in (DELIVERIES_FOLDER, LOG_FOLDER):
        ensure_folder(spark, f"{folder}/{name}")


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List the deliveries in a landing folder. In the plain layout, ``landed_at`` is the file's modification time."""
    if Layout.of(spark, folder) is Layout.LOGGED:
        return spark.read.schema(schemas.DELIVERY_SCHEMA).parquet(
            f"{folder}/{LOG_FOLDER}"
        )
    entries_df = create_inline_table(
        spark,
        get_modification_times(spark, folder).items(),
        "entry string, landed_at timestamp_ntz",
    )
    file_name = F.regexp_replace("entry", "^file_name=", "")
    return entries_df.select(
        F.xxhash64("entry").alias("file_id"), file_name.alias("file_name"), "landed_at"
    )


def get_latest_deliveries(files_df: DataFrame, schedule: Schedule) -> DataFrame:
    """Left join the schedule's expected files to the latest delivery per file name, keeping all its columns."""
    extra_columns = [
        column
        for column in files_df.columns
        if column not in ("file_name", "landed_at", "file_id")
    ]
    latest_df = files_df.groupBy("file_name").agg(
        F.count("*").alias("deliveries"),
        F.max(F.struct("landed_at", "file_id", *extra_columns)).alias("latest"),
    )
    return (
        schedule.expected_files(files_df.sparkSession)
        .join(latest_df, "file_name", "left")
        .select("run_date", "file_region", "file_name", "deliveries", "latest.*")
        .fillna(0, ["deliveries"])
    )


def _get_delivery_paths(spark: SparkSession, folder: str) -> dict[int, str]:
    """Map each ``file_id`` to its file or folder path."""
    if Layout.of(spark, folder) is Layout.LOGGED:
        root = f"{folder}/{DELIVERIES_FOLDER}"
        return {
            int(name.removeprefix("file_id=")): f"{root}/{name}"
            for name in list_names(spark, root)
        }
    entries_df = create_inline_table(
        spark, [(name,) for name in list_names(spark, folder)], "entry string"
    )
    return {
        file_id: f"{folder}/{name}"
        for file_id, name in entries_df.select(F.xxhash64("entry"), "entry").collect()
    }


def _scan_logged(
    spark: SparkSession, folder: str, paths: list[str], header: Header
) -> DataFrame:
    df = read_columns(
        spark,
        paths,
        header,
        SALE_FIELDS,
        "file_id bigint",
        basePath=f"{folder}/{DELIVERIES_FOLDER}",
    )
    return df.select(*SALE_FIELDS, "file_id")


def _scan_plain(
    spark: SparkSession, folder: str, paths: list[str], header: Header
) -> DataFrame:
    """Read plain deliveries, hashing the name of each row's top-level file or folder to get its ``file_id``."""
    df = read_columns(spark, paths, header, SALE_FIELDS, recursiveFileLookup="true")
    depth = absolute_path(spark, folder).rstrip("/").count("/") + 2
    encoded_name = F.substring_index(
        F.substring_index("_metadata.file_path", "/", depth), "/", -1
    )
    # Scans report percent-encoded paths with literal plus signs, which url_decode would turn into spaces.
    entry_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return df.select(*SALE_FIELDS, F.xxhash64(entry_name).alias("file_id"))
