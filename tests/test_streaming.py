"""Tests that streaming jobs match batch results despite out-of-order data and replayed micro-batches."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.analytics.sales import with_run_date
from salesmart.schedule import SHOP_SCHEDULE
from salesmart.sources.csv_files import write_csv
from salesmart.sources.dataset import Dataset
from salesmart.sources.landing import (
    DELIVERIES_FOLDER,
    LOG_FOLDER,
    create_logged_folder,
)
from salesmart.streaming.customers import (
    CustomerVisits,
    QuotaTracker,
    SignupConversions,
)
from salesmart.streaming.deliveries import FileIngest
from salesmart.streaming.feeds import ParquetFeed
from salesmart.streaming.keyed_table import IDS_PER_BUCKET
from salesmart.streaming.sales import (
    PriceAlerts,
    RegionInactivityGaps,
    SalesDeduplicator,
    WeeklySales,
)
from tests.awkward_data import write_tables
from tests.comparing import assert_matches_sql
from tests.helpers import (
    make_person,
    rows_of,
    make_sale,
    create_sales_df,
    stopping_at,
    collect_column,
)

JOBS = {
    "stream_weekly_sales": lambda warehouse, _: WeeklySales(warehouse),
    "stream_deduplicate_sales": lambda warehouse, _: SalesDeduplicator(warehouse),
    "stream_price_alerts": lambda warehouse, data: PriceAlerts(
        warehouse, data.table("goods")
    ),
    "stream_region_silences": lambda warehouse, _: RegionInactivityGaps(warehouse),
    "stream_quota_tracker": lambda warehouse, data: QuotaTracker(
        warehouse, data.customers
    ),
    "stream_signup_conversion": lambda warehouse, _: SignupConversions(warehouse),
    "stream_customer_visits": lambda warehouse, _: CustomerVisits(warehouse),
}


def fail_before_commit(job, *streams):
    """Fail the job after it writes a micro-batch, so that Spark replays the same batch on restart."""
    original_store = job._store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise ConnectionError("stopped by the test")

    job._store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up(*streams)


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_result_with_out_of_order_data_and_replay(
    spark, awkward_dir, warehouse, tmp_path, name
):
    data = Dataset(spark, awkward_dir)
    tables = (
        [data.customers, data.sales]
        if name == "stream_signup_conversion"
        else [data.sales]
    )
    feeds = [
        ParquetFeed(spark, str(tmp_path / f"feed{index}"), table.schema)
        for index, table in enumerate(tables)
    ]
    for batch_id in range(3):
        for feed, table in zip(feeds, tables, strict=True):
            feed.send(table.filter(F.pmod(F.xxhash64("id"), F.lit(3)) == batch_id))
        if batch_id == 1:
            fail_before_commit(
                JOBS[name](warehouse, data), *(feed.stream() for feed in feeds)
            )
        else:
            JOBS[name](warehouse, data).catch_up(*(feed.stream() for feed in feeds))
    nondeterministic_columns = ("id",) if name == "stream_deduplicate_sales" else ()
    assert_matches_sql(
        JOBS[name](warehouse, data).result(),
        name,
        awkward_dir,
        nondeterministic_columns,
    )


def test_late_older_deliveries_do_not_overwrite_newer_ones(
    spark, awkward_dir, warehouse, tmp_path
):
    archive = Dataset(spark, awkward_dir).archive
    folder = str(tmp_path / "landing")
    failing_job, job = (FileIngest(warehouse, SHOP_SCHEDULE, folder) for _ in range(2))
    is_superseded = F.col("file_id").isin(6, 7, 10)
    archive.only(archive.files.filter(~is_superseded)).deliver_to(folder)
    fail_before_commit(failing_job, failing_job.deliveries())
    archive.only(archive.files.filter(is_superseded)).deliver_to(folder)
    job.catch_up(job.deliveries())
    assert_matches_sql(job.result(), "stream_file_ingest", awkward_dir)
    statuses = dict(rows_of(job.receipts.read(), "file_id", "status"))
    assert list(statuses) == collect_column(archive.files, "file_id")
    assert [statuses[file_id] for file_id in (6, 7, 10, 12)] == [
        *["superseded"] * 3,
        "unexpected",
    ]


def test_ingest_waits_for_log_entry_and_reports_row_count_mismatch(
    spark, awkward_dir, warehouse, tmp_path, caplog
):
    archive = Dataset(spark, awkward_dir).archive
    job = FileIngest(warehouse, SHOP_SCHEDULE, str(tmp_path / "landing"))
    create_logged_folder(spark, job.landing_folder)
    for _ in range(2):
        write_csv(
            archive.rows.filter("file_id = 7"),
            f"{job.landing_folder}/{DELIVERIES_FOLDER}",
            "file_id",
        )
        job.catch_up(job.deliveries())
        assert job.result().isEmpty()
    log_entry_df = archive.files.filter("file_id = 7").withColumn(
        "row_count", F.lit(59).cast("long")
    )
    log_entry_df.write.mode("append").parquet(f"{job.landing_folder}/{LOG_FOLDER}")
    job.catch_up(job.deliveries())
    assert rows_of(job.result(), "status", "sale_count") == [("loaded", 60)]
    assert "North_2023_36.csv has 60 rows, but 59 were announced" in caplog.messages


def test_running_ingest_loads_new_deliveries_without_rewriting_others(
    spark, awkward_dir, warehouse, tmp_path
):
    archive = Dataset(spark, awkward_dir).archive
    job = FileIngest(warehouse, SHOP_SCHEDULE, str(tmp_path / "landing"))
    create_logged_folder(spark, job.landing_folder)
    query = job.start(job.deliveries(), every="100 milliseconds")
    try:
        for file_id in (8, 11):
            archive.only(archive.files.filter(F.col("file_id") == file_id)).deliver_to(
                job.landing_folder
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(job.result(), "status", "sale_count") == [
        ("loaded", 19),
        ("loaded", 25),
    ]
    assert job.sales.retired_folders() == []


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"stream_region_silences"}))
def test_micro_batch_prunes_unrelated_partitions_and_preserves_partition_count(
    spark, warehouse, tmp_path, name
):
    customers = [
        make_person(1, registered="2023-09-01"),
        make_person(IDS_PER_BUCKET, registered="2024-01-01"),
    ]
    data = Dataset(spark, write_tables(tmp_path, {"shop_customers": customers}))
    job = JOBS[name](warehouse, data)
    sales_feed = ParquetFeed(spark, str(tmp_path / "sales"), schemas.STORED_SALE_SCHEMA)
    customer_feed = ParquetFeed(
        spark, str(tmp_path / "customers"), schemas.CUSTOMER_SCHEMA
    )
    customer_feed.send(data.customers)
    feeds = (
        [customer_feed, sales_feed]
        if name == "stream_signup_conversion"
        else [sales_feed]
    )

    def ingest_and_count_partitions(*sales):
        sales_feed.send(create_sales_df(spark, *sales))
        job.catch_up(*(feed.stream() for feed in feeds))
        tables = [
            f"{warehouse.database}.{table.name}"
            for table in spark.catalog.listTables(warehouse.database)
        ]
        return [spark.sql(f"SHOW PARTITIONS {table}").count() for table in tables]

    counts_before = ingest_and_count_partitions(
        make_sale(1), make_sale(2, IDS_PER_BUCKET, time="2024-01-03")
    )
    files = Path(warehouse.folder.removeprefix("file:")).rglob("*.parquet")
    unrelated_files = [
        file
        for file in files
        if file.parent.name in ("bucket=0", "run_date=2023-09-12")
    ]
    for file in unrelated_files:
        file.write_text("made up for the test: reading this would fail")
    assert (
        unrelated_files
        and ingest_and_count_partitions(make_sale(3, IDS_PER_BUCKET, time="2024-01-04"))
        == counts_before
    )


def test_late_sale_merges_two_visits(spark, warehouse, tmp_path):
    job = CustomerVisits(warehouse)
    feed = ParquetFeed(spark, str(tmp_path / "feed"), create_sales_df(spark).schema)
    for times, expected_counts in [
        (["10:00:00", "11:00:00", "11:30:01"], [1, 1, 1]),
        (["10:30:00"], [3, 1]),
    ]:
        feed.send(
            create_sales_df(
                spark, *(make_sale(1, time=f"2024-01-01 {time}") for time in times)
            )
        )
        job.catch_up(feed.stream())
        assert [
            count for _, count in rows_of(job.result(), "visit_start", "sale_count")
        ] == expected_counts


@pytest.mark.parametrize(
    ("job_type", "counts"), [(CustomerVisits, [4]), (WeeklySales, [2, 2])]
)
def test_retrying_partially_written_micro_batch_does_not_double_count(
    spark, warehouse, job_type, counts
):
    week_boundary_df = create_sales_df(
        spark,
        make_sale(1, time="2023-09-10 23:50"),
        make_sale(2, time="2023-09-11 00:10"),
    )
    job = job_type(warehouse)
    sales = with_run_date(week_boundary_df)
    job._store(sales, 0)
    with stopping_at(spark, "run_date", "SET LOCATION", after=1):
        job._store(sales, 1)
    job._store(sales, 1)
    assert collect_column(job.result(), "sale_count") == counts
