"""Tests for landing folders, warehouse tables and shared scratch storage."""

from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from salesmart import scratch
from salesmart.schedule import Schedule
from salesmart.schemas import SALE_FIELDS
from salesmart.scratch import create_inline_table
from salesmart.sources.csv_files import read_csv, write_csv
from salesmart.sources.dataset import Dataset
from salesmart.sources.landing import Landing
from salesmart.sources.warehouse import TableSpec, Warehouse
from tests.helpers import rows_of, stopping_at, collect_column, write_landing_csv

ONE = date(2024, 1, 2)
TWO = date(2024, 1, 9)
THREE = date(2024, 1, 16)
NOTES_SPEC = TableSpec(
    "notes", "run_date date, note string", partition_by="run_date", sort_by=("note",)
)


def create_notes_df(spark, *rows):
    return create_inline_table(spark, rows, NOTES_SPEC.schema)


def test_landing_folder_round_trip_preserves_text(spark, awkward_dir, tmp_path):
    archive = Dataset(spark, awkward_dir).archive
    archive.deliver_to(str(tmp_path))
    landing = Landing.from_folder(spark, str(tmp_path))
    fields = ("file_id", *SALE_FIELDS)
    assert rows_of(landing.files) == rows_of(archive.files)
    assert rows_of(landing.rows.fillna(""), *fields) == rows_of(
        archive.rows.fillna(""), *fields
    )


def round_trip_csv(spark, folder, characters):
    """Write every string of one to three of the given characters to CSV and return (written, read) pairs.

    Each string is written as both the first and the last field of a row.
    """
    texts = sorted(
        {"".join(chars) for chars in product(["", *characters], repeat=3)} - {""}
    )
    schema = "first string, number int, last string"
    write_csv(
        create_inline_table(
            spark, [(text, index, text) for index, text in enumerate(texts)], schema
        ),
        str(folder),
    )
    rows = rows_of(read_csv(spark, str(folder), schema), "number", "first", "last")
    return [
        (text, field)
        for text, (_, *fields) in zip(texts, rows, strict=True)
        for field in fields
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    assert all(
        read == written
        for written, read in round_trip_csv(
            spark, tmp_path, 'a ,"\\\n\r\t#\ufeff\u2028'
        )
    )


def test_csv_round_trip_with_nul_preserves_rows_and_other_characters(spark, tmp_path):
    for written, read in round_trip_csv(spark, tmp_path, 'a,"\n\0'):
        assert read.replace("\0", "") == written.replace("\0", "")
        assert read == written or '"' in written or "\n" in written


def test_landing_reads_only_scheduled_deliveries(spark, awkward_dir, tmp_path):
    Dataset(spark, awkward_dir).archive.deliver_to(str(tmp_path))
    landing = Landing.from_folder(spark, str(tmp_path), Schedule((TWO,)))
    assert collect_column(landing.files, "file_id") == [1, 2, 3, 4]
    assert collect_column(landing.rows.select("file_id").distinct(), "file_id") == [
        1,
        2,
        3,
    ]
    assert Landing.from_folder(spark, str(tmp_path), Schedule((ONE,))).rows.isEmpty()


def test_plain_folder_maps_rows_to_source_files_with_arbitrary_names(spark, tmp_path):
    write_landing_csv(tmp_path, "North_2024_1.csv", "1,007,,,,", "2,too short")
    write_landing_csv(tmp_path, "North (1)+50%.csv", '3,"a,b",,,,,too long')
    write_landing_csv(tmp_path, "West_2024_1.csv")
    write_landing_csv(tmp_path / "East_2024_1.csv", "part-1.csv", "4,z")
    landing = Landing.from_folder(spark, str(tmp_path))
    assert rows_of(
        landing.files.join(landing.rows, "file_id", "full"), "product_id", "file_name"
    ) == [
        (None, "West_2024_1.csv"),
        ("007", "North_2024_1.csv"),
        ("a,b", "North (1)+50%.csv"),
        ("too short", "North_2024_1.csv"),
        ("z", "East_2024_1.csv"),
    ]


def test_read_csv_infers_types_when_schema_is_none(spark, tmp_path):
    write_landing_csv(
        tmp_path, "North_2024_1.csv", "1,007,2,21.00,North,2023-12-25 10:00:00"
    )
    assert collect_column(
        read_csv(spark, str(tmp_path), schema=None), "product_id"
    ) == [7]


def test_replace_does_not_rewrite_other_partitions(spark, warehouse):
    table = warehouse.store(
        NOTES_SPEC,
        create_notes_df(spark, (ONE, "a"), (TWO, "b"), (THREE, "c"), (None, "d")),
    )
    files_before = collect_column(
        table.read([THREE]).select(F.input_file_name().alias("file")), "file"
    )
    table.replace(
        table.read([ONE, None]).withColumn("note", F.upper("note")), [ONE, TWO]
    )
    assert rows_of(warehouse.table(NOTES_SPEC).read()) == [
        (None, "D"),
        (ONE, "A"),
        (THREE, "c"),
    ]
    assert (
        collect_column(
            table.read([THREE]).select(F.input_file_name().alias("file")), "file"
        )
        == files_before
    )


def test_drop_is_idempotent_and_append_does_not_restore_dropped_rows(spark, warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.append(create_notes_df(spark, (ONE, "a"), (TWO, "b")))
    for _ in range(2):
        table.drop([ONE, THREE])
        assert rows_of(table.read()) == [(TWO, "b")]
    table.append(create_notes_df(spark, (ONE, "c"), (TWO, "d")))
    assert rows_of(table.read()) == [(ONE, "c"), (TWO, "b"), (TWO, "d")]


def test_interrupted_overwrite_is_atomic_per_partition(spark, warehouse):
    table = warehouse.store(
        NOTES_SPEC, create_notes_df(spark, (ONE, "old"), (TWO, "old"))
    )
    with stopping_at(spark, "SET LOCATION", after=1):
        table.overwrite(create_notes_df(spark, (ONE, "new"), (TWO, "new")))
    assert collect_column(table.read(), "run_date") == [ONE, TWO]
    assert collect_column(table.read(), "note") == ["new", "old"]


def test_files_follow_table_spec_sort_order(spark, warehouse):
    table = warehouse.store(
        NOTES_SPEC, create_notes_df(spark, *((ONE, note) for note in "dbeac"))
    )
    assert [row.note for row in table.read().collect()] == list("abcde")


def test_retired_folders_contain_all_obsolete_files_and_no_active_files(
    spark, warehouse
):
    def read_retired_notes():
        folders = (
            Path(folder.removeprefix("file:")) for folder in table.retired_folders()
        )
        files = [str(file) for folder in folders for file in folder.rglob("*.parquet")]
        return collect_column(spark.read.parquet(*files), "note") if files else []

    table = warehouse.store(
        NOTES_SPEC, create_notes_df(spark, (ONE, "a"), (TWO, "b"), (None, "c"))
    )
    table.append(create_notes_df(spark, (THREE, "d")))
    assert read_retired_notes() == []
    table.replace(create_notes_df(spark, (ONE, "e"), (THREE, "f")))
    assert read_retired_notes() == ["a", "d"]
    table.drop([TWO, THREE])
    assert read_retired_notes() == ["a", "b", "d", "f"]
    assert collect_column(table.read(), "note") == ["c", "e"]


def test_opening_table_from_another_catalog_raises(spark, warehouse):
    warehouse.store(NOTES_SPEC, create_notes_df(spark, (ONE, "a")))
    with pytest.raises(FileExistsError, match="does not know"):
        Warehouse(spark, warehouse.folder, database="another").table(NOTES_SPEC)


def make_fake_cluster_session(master, settings):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: settings.get("spark.checkpoint.dir")
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_use_shared_checkpoint_dir():
    session = make_fake_cluster_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_scratch_path(session, "any").startswith("hdfs:///shared/any-")


def test_materialize_inline_rejects_results_over_row_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        scratch.materialize_inline(spark.range(scratch.MAX_INLINE_ROWS + 1))
