"""Tests that check reports against hand-calculated values for seven sales, three customers and four deliveries.

The customers and the invalid row are synthetic. The sales include a duplicate and both boundaries of a week.
"""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.analytics import customers, demographics, products, sales, trends
from salesmart.functions.calendar import Period
from salesmart.operators.rows import deduplicate
from salesmart.quality import audits, file_reports, profiles
from salesmart.quality.gate import get_accepted_sales
from salesmart.quality.published_runs import audit_published_runs
from salesmart.schedule import Schedule
from salesmart.scratch import create_inline_table
from salesmart.sources.dataset import Dataset
from tests.awkward_data import write_tables
from tests.helpers import rows_of, make_sale

WEEKS = Schedule.between(date(2023, 9, 12), date(2023, 9, 26), regions=["North"])
SALES = [
    make_sale(1, 1, "007", 2, "21.00", "North", "2023-09-04 00:00:00"),
    make_sale(2, 1, "007", 2, "21.00", "North", "2023-09-04 00:00:00"),
    make_sale(3, 1, "007", 5, "52.50", "North", "2023-09-10 23:59:59"),
    make_sale(4, 1, "120", 1, "99.90", "North", "2023-09-06 12:00:00"),
    make_sale(5, 2, "007", 4, "42.00", "West", "2023-09-07 08:30:00"),
    make_sale(6, 3, "120", 15, "1498.50", "South", "2023-09-08 19:15:00"),
    make_sale(7, 3, "120", 1, "99.90", "South", "2023-09-11 00:00:00"),
]
CUSTOMERS = [
    (
        1,
        "Аля",
        None,
        None,
        "Нижегородская обл",
        "Верхов",
        None,
        date(1993, 9, 7),
        datetime(2023, 8, 1),
        1,
    ),
    (
        2,
        "Боря",
        None,
        None,
        "рязанская обл.",
        "Низов",
        None,
        date(2010, 1, 1),
        datetime(2023, 9, 8),
        0,
    ),
    (
        4,
        "Валя",
        None,
        None,
        "Нижегородская обл",
        "Верхов",
        None,
        date(1930, 1, 1),
        datetime(2023, 8, 15),
        9,
    ),
]
INVALID_SALE = make_sale(None, quantity="2.0", amount=None)
BATCH_FILES = {
    (1, "North_2023_37.csv", datetime(2023, 9, 11)): [SALES[0], SALES[1], INVALID_SALE],
    (2, "North_2023_37.csv", datetime(2023, 9, 13)): [SALES[0], SALES[2], SALES[3]],
    (3, "North_2023_38.csv", datetime(2023, 9, 18)): [INVALID_SALE],
    (4, "North_2023_39.csv", datetime(2023, 9, 25)): [SALES[4], SALES[6]],
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    tables = {
        "shop_orders": SALES,
        "shop_customers": CUSTOMERS,
        "batch_files": list(BATCH_FILES),
        "batch_rows": [
            (file[0], *(value and str(value) for value in row[1:]))
            for file, rows in BATCH_FILES.items()
            for row in rows
        ],
        "cities": [
            (1, "Нижегородская обл", "Верхов", "1000"),
            (2, "Рязанская обл", "Низов", "500"),
        ],
        "goods": [(1, "007", "10,50"), (2, "007", "11")],
        "person_names": [(1, "first_name", "аля", "ж")],
    }
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("worked"), tables))


def format_rows(df, *columns):
    rows = rows_of(df, *columns)
    return [
        " ".join(
            f"{value:g}" if isinstance(value, float) else str(value) for value in row
        )
        for row in rows
    ]


def test_weekly_sales_before_and_after_deduplication(data):
    assert format_rows(sales.aggregate_weekly_sales(data.sales)) == [
        "2023-09-12 North 007 9 94.50 31.5",
        "2023-09-12 North 120 1 99.90 99.9",
        "2023-09-12 South 120 15 1498.50 1498.5",
        "2023-09-12 West 007 4 42.00 42",
        "2023-09-19 South 120 1 99.90 99.9",
    ]
    assert (
        format_rows(sales.aggregate_weekly_sales(deduplicate(data.sales)))[0]
        == "2023-09-12 North 007 7 73.50 36.75"
    )


def test_totals_by_region_and_product(data):
    assert format_rows(sales.sales_totals(data.sales)) == [
        "product 007 4 136.50 34.125",
        "product 120 3 1698.30 566.1",
        "region North 4 194.40 48.6",
        "region South 2 1598.40 799.2",
        "region West 1 42.00 42",
    ]
    assert (
        format_rows(sales.aggregate_sales_with_group_totals(data.sales))[0]
        == "North 007 3 94.50 4 194.40 48.6 4 136.50 34.125"
    )


def test_sequence_numbers_follow_sale_time(data):
    numbered_df = sales.add_sequence_numbers(data.sales)
    assert format_rows(
        numbered_df, "sale_no", "id", "region_sale_no", "region_amount_to_date"
    ) == [
        "1 1 1 21.00",
        "2 2 2 42.00",
        "3 4 3 141.90",
        "4 5 1 42.00",
        "5 6 1 1498.50",
        "6 3 4 194.40",
        "7 7 2 1598.40",
    ]


def test_product_rankings(data):
    north_df = data.sales.filter("region = 'North'")
    assert format_rows(
        products.get_top_products(sales.aggregate_weekly_sales(north_df)),
        "position",
        "product_id",
    ) == ["1 120", "2 007"]
    assert format_rows(
        products.assign_abc_classes(north_df),
        "product_id",
        "cumulative_share",
        "abc_class",
    ) == [
        "007 1 A",
        "120 0.513889 A",
    ]
    assert format_rows(
        products.find_co_purchased_products(data.sales, min_shared=1)
    ) == ["007 1 120 1 0.75", "120 1 007 1 0.75"]


def test_weekly_series_include_weeks_without_sales(data):
    assert format_rows(trends.build_weekly_region_series(data.sales, WEEKS)) == [
        "2023-09-12 North 4 1 10 194.40 48.6 None 194.40",
        "2023-09-19 North 0 0 0 0.00 None -194.40 194.40",
        "2023-09-26 North 0 0 0 0.00 None 0.00 194.40",
    ]
    progress = trends.compute_target_progress(
        data.sales, "sale_time", "sales", 10, WEEKS
    )
    assert format_rows(progress, "actual", "shortfall") == ["6 4", "7 3", "7 3"]
    assert format_rows(
        trends.compute_active_buyers_trend(data.sales, WEEKS, span_weeks=2)
    ) == [
        "2023-09-12 3 0 3 2",
        "2023-09-19 0 1 3 2.33333",
        "2023-09-26 0 0 1 1",
    ]


def test_partial_weeks_and_daily_volume_anomalies(data):
    assert format_rows(
        trends.summarize_weeks_in_period(
            data.customers, data.sales, Period(date(2023, 9, 8), date(2023, 9, 13))
        )
    ) == [
        "2023-09-12 2023-09-08 2023-09-11 3 1 2 1551.00 517",
        "2023-09-19 2023-09-11 2023-09-13 2 0 1 99.90 49.95",
    ]
    daily_df = trends.detect_daily_volume_anomalies(
        data.sales, Period(date(2023, 9, 4), date(2023, 9, 12)), history_weeks=1
    )
    assert format_rows(daily_df.drop("sale_day")) == [
        "East 0 0 normal",
        "North 0 2 low",
        "South 1 0 high",
        "West 0 0 normal",
    ]


def test_customer_quota_tier_rfm_and_retention_reports(data):
    under_quota_df = customers.get_customers_under_quota(data.customers, data.sales)
    assert format_rows(under_quota_df, "customer_id", "orders_count", "remaining") == [
        "1 4 1",
        "4 0 45",
    ]
    assert format_rows(customers.tier_profile(data.customers, data.sales))[:3] == [
        "0 1 0.5 0.1 0 0 1 42.00",
        "1 1 0.5 0.2 0 1 0 194.40",
        "2 0 0 0.5 0 0 0 0.00",
    ]
    assert format_rows(
        customers.compute_rfm_metrics(data.sales, date(2023, 9, 11))
    ) == [
        "1 1 4 194.40",
        "2 4 1 42.00",
        "3 3 1 1498.50",
    ]
    assert format_rows(
        customers.compute_cohort_retention(data.customers, data.sales)
    ) == [
        "2023-08-01 1 2 1 0.5 194.40",
        "2023-09-01 0 1 1 1 42.00",
    ]


def test_sales_by_location_age_and_gender(data):
    regions = demographics.get_customer_regions(data.customers, data.sales)
    assert format_rows(regions.drop("province")) == [
        "1 North 4 0",
        "2 East 1 1",
        "4 North 0 0",
    ]
    cities = demographics.compute_city_penetration(
        data.table("cities"), data.customers, data.sales
    )
    assert format_rows(cities.drop("region")) == [
        "Верхов 1000 2 1 194.40 2",
        "Низов 500 0 0 0.00 0",
    ]
    assert format_rows(
        demographics.aggregate_sales_by_age_and_gender(
            data.customers, data.sales, data.table("person_names")
        )
    ) == [
        "None None 1 1 42.00 42",
        "20 ж 3 1 141.90 47.3",
        "30 ж 1 1 52.50 52.5",
    ]
    rollup = demographics.build_monthly_geography_rollup(
        data.customers, data.sales
    ).filter("level IN ('all', 'city')")
    assert format_rows(
        rollup, "level", "city", "sale_count", "buyers", "sale_amount"
    ) == [
        "all None 7 3 1834.80",
        "city None 2 1 1598.40",
        "city Верхов 4 1 194.40",
        "city Низов 1 1 42.00",
    ]


def test_delivery_reports(data):
    report = file_reports.build_batch_report(data.archive, WEEKS).drop(
        "region", "file_name"
    )
    assert format_rows(report) == [
        "2023-09-12 2 3 3 loaded True",
        "2023-09-19 1 1 0 rejected False",
        "2023-09-26 1 2 2 loaded False",
    ]
    regions = file_reports.count_regions_per_file(data.archive, WEEKS).drop("file_name")
    assert format_rows(regions) == [
        "North 1 True",
        "North 3 True",
        "South 1 False",
        "West 1 False",
    ]
    assert format_rows(file_reports.build_late_rows_report(data.archive, WEEKS)) == [
        "2023-09-12 2023-09-12 0 3 173.40 0.75",
        "2023-09-26 2023-09-12 2 1 42.00 0.25",
        "2023-09-26 2023-09-19 1 1 99.90 1",
    ]
    assert format_rows(file_reports.diff_redeliveries(data.archive)) == [
        "2 North_2023_37.csv 1 1 2 2"
    ]
    losses = file_reports.estimate_outage_loss(data.archive, WEEKS, WEEKS)
    assert format_rows(losses) == ["North 2023-09-19 2023-09-12 2023-09-26 157.65"]


def test_profiling_flags_invalid_fields_and_schema_drift(data):
    assert format_rows(
        profiles.profile_field_quality(data.archive, WEEKS).filter("valid_rows = 0")
    ) == [
        "2023-09-19 quantity 0 0 1 0 3",
        "2023-09-19 sale_amount 1 0 0 0 0",
    ]
    assert format_rows(
        profiles.infer_file_schemas(data.archive.rows).filter("drifted").drop("drifted")
    ) == [
        "1 quantity 3 decimal",
        "3 quantity 1 decimal",
        "3 sale_amount 0 empty",
    ]


def test_key_and_business_rule_audits(data):
    assert format_rows(
        audits.find_key_violations(
            {"sales": data.sales}, data.customers, data.table("goods")
        )
    ) == [
        "goods repeated_product 007 2",
        "sales unknown_customer 3 2",
        "sales unknown_product 120 3",
    ]
    assert format_rows(
        audits.audit_customer_rules(data.customers, data.sales, data.table("cities"))
    ) == [
        "2 sale_before_registration",
        "2 under_18",
        "2 unknown_city",
        "4 bad_category",
        "4 over_87",
    ]
    misspelt_df = audits.find_misspelt_provinces(
        data.customers, data.sales, data.table("cities")
    )
    assert format_rows(misspelt_df) == [
        "рязанская обл. Рязанская обл East West 1 42.00"
    ]
    over_quota_df = audits.find_sales_over_quota(data.customers, data.sales, per_tier=3)
    assert format_rows(over_quota_df, "id", "cap", "sale_number") == ["3 3 4", "5 0 1"]


def test_stored_sales_audits(data):
    assert format_rows(
        audits.reconcile_sales(get_accepted_sales(data.archive, WEEKS), data.sales)
    ) == [
        "2023-09-12 North 3 0 1 -21.00",
        "2023-09-12 South 0 0 1 -1498.50",
        "2023-09-12 West 1 0 0 0.00",
        "2023-09-19 South 1 0 0 0.00",
    ]
    assert format_rows(
        audits.find_double_loaded_weeks(data.sales.filter("id <= 2"))
    ) == ["2023-09-12 North 2 1 21.00 1 False"]
    large_quantity_df = sales.aggregate_weekly_sales(
        data.sales.withColumn("quantity", F.lit(16_384))
    )
    assert format_rows(audits.find_narrow_type_risks(large_quantity_df)) == [
        "2023-09-12 North 007 49152 94.50 True False"
    ]


def test_published_runs_audit_uses_exact_null_and_nan_safe_equality(spark):
    def create_aggregate_df(*rows):
        full_rows = [
            (WEEKS.first, region, product, quantity, None, aov)
            for region, product, quantity, aov in rows
        ]
        return create_inline_table(spark, full_rows, schemas.WEEKLY_AGGREGATE_SCHEMA)

    null_nan_row = (None, None, None, float("nan"))
    source_df = create_aggregate_df(
        null_nan_row, ("North", "007", 3, None), ("West", "007", 0, None)
    )
    staging_df = create_aggregate_df(
        null_nan_row, ("North", "007", 1, 1.0), ("North", "007", 2, 1.0)
    )
    serving_df = create_aggregate_df(
        null_nan_row, null_nan_row, ("North", "007", 1, 1.0), ("North", "7", 2, 1.0)
    )
    assert format_rows(audit_published_runs(source_df, staging_df, serving_df, WEEKS))[
        :2
    ] == [
        "2023-09-12 3 3 4 0.00 0.00 0.00 1 3 False",
        "2023-09-19 0 0 0 0.00 0.00 0.00 0 0 True",
    ]


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir", "large_dir"])
def test_flags_only_the_double_loaded_week(spark, request, folder):
    weeks = audits.find_double_loaded_weeks(
        Dataset(spark, request.getfixturevalue(folder)).sales
    )
    assert format_rows(weeks.filter("loaded_twice"), "run_date", "region") == [
        "2024-02-13 South"
    ]
