"""Tests that table maintenance jobs are idempotent and recover from an interruption when rerun."""

from datetime import date

from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.calendar import Period
from salesmart.functions.customers import registered_as_minor
from salesmart.plans import customers, exports, orders, quarantine, totals
from salesmart.schedule import SHOP_SCHEDULE
from salesmart.scratch import create_inline_table
from salesmart.sources.dataset import Dataset
from salesmart.sources.landing import Landing
from tests.helpers import (
    make_person,
    rows_of,
    make_sale,
    create_sales_df,
    stopping_at,
    collect_column,
)


def get_files_by_id(table):
    return dict(rows_of(table.read().select("id", F.input_file_name().alias("file"))))


def test_rerun_completes_interrupted_reload_without_rewriting_other_weeks(
    spark, warehouse
):
    times = ["2023-09-05", "2023-09-07", "2023-09-12", "2023-09-14", "2023-10-01", None]
    table = orders.store_orders(
        warehouse,
        create_sales_df(
            spark, *(make_sale(id, time=time) for id, time in enumerate(times))
        ),
    )
    files_before = get_files_by_id(table)
    incoming_sales = create_sales_df(
        spark, *(make_sale(None, product="new", time=time) for time in times)
    )
    period = Period(date(2023, 9, 7), date(2023, 9, 14))
    with stopping_at(spark, "SET LOCATION", after=1):
        orders.reload_orders(warehouse, incoming_sales, period)
    orders.reload_orders(warehouse, incoming_sales, period)
    assert collect_column(table.read().filter("product_id = '007'"), "id") == [
        0,
        3,
        4,
        5,
    ]
    assert (
        len({id for id in collect_column(table.read(), "id") if id > 5})
        == table.read().count() - 4
        == 2
    )
    assert [get_files_by_id(table)[id] for id in (4, 5)] == [
        files_before[4],
        files_before[5],
    ]


def test_sales_merge_is_idempotent_and_quarantines_unknown_customer_sales(
    spark, warehouse
):
    orders.store_orders(
        warehouse, create_sales_df(spark, make_sale(10), make_sale(11, product=None))
    )
    incoming_sales = create_sales_df(
        spark,
        make_sale(None),
        *[make_sale(None, product="7"), make_sale(None, customer=2)] * 2
    )
    known_customers = create_inline_table(
        spark, [make_person(1)], schemas.CUSTOMER_SCHEMA
    )
    assert rows_of(
        orders.merge_new_sales(warehouse, incoming_sales, known_customers),
        "id",
        "product_id",
    ) == [(12, "7")]
    assert orders.merge_new_sales(warehouse, incoming_sales, known_customers).isEmpty()
    assert rows_of(
        warehouse.table(orders.UNKNOWN_CUSTOMER_SALES).read(),
        "customer_id",
        "row_count",
    ) == [(2, 2)]


def test_interrupted_cascade_delete_creates_no_orphans_and_completes_on_rerun(
    spark, warehouse
):
    customer_rows = [
        make_person(1),
        make_person(2, born="2010-01-01"),
        make_person(3, born=None),
    ]
    customers_table = customers.store_customers(
        warehouse, create_inline_table(spark, customer_rows, schemas.CUSTOMER_SCHEMA)
    )
    sale_rows = [
        make_sale(1),
        make_sale(2, customer=2),
        make_sale(3, customer=2, time=None),
        make_sale(4, customer=None),
        make_sale(5, customer=9),
    ]
    orders_table = orders.store_orders(warehouse, create_sales_df(spark, *sale_rows))
    with stopping_at(spark, "ALTER", "`customers`"):
        customers.delete_customers(warehouse, registered_as_minor())
    assert (
        collect_column(customers_table.read(), "id"),
        collect_column(orders_table.read(), "id"),
    ) == ([1, 2, 3], [1, 4, 5])
    customers.delete_customers(warehouse, registered_as_minor())
    assert (
        collect_column(customers_table.read(), "id"),
        collect_column(orders_table.read(), "id"),
    ) == ([1, 3], [1, 4, 5])


def test_customer_reload_never_reuses_ids_and_records_rejection_reasons(
    spark, warehouse
):
    customer_rows = [make_person(1, registered="2023-01-01"), make_person(8)]
    customers_table = customers.store_customers(
        warehouse, create_inline_table(spark, customer_rows, schemas.CUSTOMER_SCHEMA)
    )
    signups = [
        make_person(1, registered=None),
        make_person(2),
        make_person(3, registered="2023-06-01"),
        make_person(4, name="я" * 51),
    ]
    period = Period(date(2023, 5, 1), date(2023, 6, 1))
    customers.reload_customers(
        warehouse, create_inline_table(spark, signups, schemas.SIGNUP_SCHEMA), period
    )
    assert rows_of(customers_table.read(), "id", "signup_no") == [(1, None), (9, 2)]
    rejected_signups = warehouse.table(customers.REJECTED_SIGNUPS).read()
    assert rows_of(rejected_signups, "signup_no", "reason") == [
        (1, "undated"),
        (3, "out_of_range"),
        (4, "too_long"),
    ]


def test_customer_upsert_is_idempotent(spark, warehouse):
    customers_table = customers.store_customers(
        warehouse,
        create_inline_table(
            spark, [make_person(5), make_person(6)], schemas.CUSTOMER_SCHEMA
        ),
    )
    signups = [
        make_person(1, " АЛЯ", "д. 2"),
        make_person(2, "аля", "д. 3"),
        make_person(3, "Валя", None),
        make_person(4, " "),
    ]
    for _ in range(2):
        customers.upsert_customers(
            warehouse, create_inline_table(spark, signups, schemas.SIGNUP_SCHEMA)
        )
        stored_rows = rows_of(customers_table.read(), "id", "first_name", "address")
        assert stored_rows == [
            (5, "Аля", "д. 3"),
            (6, "Аля", "д. 3"),
            (7, "Валя", None),
        ]
    assert collect_column(
        warehouse.table(customers.UNIDENTIFIED_SIGNUPS).read(), "signup_no"
    ) == [4]


def test_export_overwrites_only_files_with_same_name(spark, tmp_path):
    output_dir = tmp_path / "out"
    initial_sales = create_sales_df(
        spark, make_sale(1), make_sale(2), make_sale(3, region="West", quantity=None)
    )
    exports.export_weekly_files(initial_sales, str(output_dir))
    exports.export_weekly_files(
        create_sales_df(
            spark, make_sale(4, product="0,8"), make_sale(5, region="north")
        ),
        str(output_dir),
    )
    assert {entry.name for entry in output_dir.iterdir()} == {
        "North_2023_37.csv",
        "West_2023_37.csv",
    }
    assert sorted(
        line
        for file in output_dir.glob("*/*")
        for line in file.read_text().splitlines()
    ) == [
        '1,"0,8",1,10.00,North,2023-09-04 10:00:00',
        "1,007,,10.00,West,2023-09-04 10:00:00",
        *[",".join(schemas.SALE_FIELDS)] * 2,
    ]


def test_totals_refresh_is_incremental_and_idempotent(spark, awkward_dir, warehouse):
    archive = Dataset(spark, awkward_dir).archive
    running_totals = totals.RunningTotals(warehouse, archive, SHOP_SCHEDULE)
    running_totals.refresh(running_totals.months)
    expected = rows_of(running_totals.totals.read())
    redelivered = archive.only(archive.files.filter("file_name = 'North_2024_10.csv'"))
    totals.RunningTotals(
        warehouse, Landing(archive.files, redelivered.rows), SHOP_SCHEDULE
    ).refresh([date(2024, 4, 1)])
    assert rows_of(running_totals.totals.read()) == expected


def test_repaired_files_are_stored_as_typed_rows(spark, awkward_dir, warehouse):
    table = warehouse.table(quarantine.RECOVERED_SALES)
    quarantine.repair_rejected_files(
        table, Dataset(spark, awkward_dir).archive, SHOP_SCHEDULE
    )
    expected_sale = make_sale(
        None, 5, "007", 2, "20.50", "East", "2024-01-03 10:00:00"
    )[1:]
    assert rows_of(table.read()) == [(*expected_sale, date(2024, 1, 9))] * 19
