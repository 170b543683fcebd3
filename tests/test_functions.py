"""Tests for column functions and the run schedule. All malformed inputs are synthetic."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.functions.calendar import Period, delivery_file_name, run_date_of
from salesmart.functions.customers import (
    age_in_years,
    last_adult_birthdate,
    sales_region,
    tier_of,
)
from salesmart.functions.parsing import parse_amount, parse_int, parse_price, parse_time
from salesmart.schedule import SHOP_SCHEDULE, Schedule
from salesmart.scratch import create_inline_table


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_inline_table(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def reference_parse_int(text):
    is_int32 = re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31
    return int(text) if is_int32 else None


def reference_parse_amount(text):
    if not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text):
        return None
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
    return amount if abs(amount) < 10**16 else None


FUZZ_STRINGS = st.text("0159+-.,e \t\n٣", max_size=8)
NUMERIC_STRINGS = st.from_regex(
    r" ?[+-]?[0-9]{1,20}(\.[0459]{1,50})? ?", fullmatch=True
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(FUZZ_STRINGS | NUMERIC_STRINGS, min_size=30, max_size=60))
def test_numeric_parsers_match_python_reference(spark, texts):
    assert evaluate(spark, parse_int, texts) == [
        reference_parse_int(text) for text in texts
    ]
    assert evaluate(spark, parse_amount, texts) == [
        reference_parse_amount(text) for text in texts
    ]


def test_parse_price_accepts_decimal_comma_or_point(spark):
    cases = {
        "12,50": Decimal("12.5"),
        "12.5": Decimal("12.5"),
        "-0,005": Decimal("-0.01"),
        "1 234,50": None,
        "": None,
    }
    assert_maps(spark, parse_price, cases)


def test_parse_time_accepts_only_valid_full_format_timestamps(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01",
        "2024-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2024-1-1 0:0:0",
    ]
    assert_maps(
        spark,
        parse_time,
        {
            " 2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
            **dict.fromkeys(invalid),
        },
    )


def test_run_date_week_starts_at_monday_midnight(spark):
    cases = {
        datetime(2023, 9, 4): date(2023, 9, 12),
        datetime(2023, 9, 10, 23, 59, 59): date(2023, 9, 12),
        datetime(2023, 9, 11): date(2023, 9, 19),
    }
    assert_maps(spark, run_date_of, cases, "timestamp_ntz")


def test_file_names_use_iso_year_and_unpadded_week(spark):
    cases = {date(2024, 1, 2): "East_2024_1.csv", date(2024, 12, 31): "East_2025_1.csv"}
    assert_maps(
        spark, lambda day: delivery_file_name(F.lit("East"), day), cases, "date"
    )


def test_period_end_is_exclusive_by_default(spark):
    week = Period(date(2023, 9, 4), date(2023, 9, 11))
    timestamps = [
        datetime(2023, 9, 4),
        datetime(2023, 9, 11),
        datetime(2023, 9, 11, 0, 0, 1),
        None,
    ]
    assert evaluate(
        spark, lambda _: week.holds("value"), timestamps, "timestamp_ntz"
    ) == [True, False, False, False]
    inclusive_week = week.including_end()
    assert evaluate(
        spark, lambda _: inclusive_week.holds("value"), timestamps, "timestamp_ntz"
    ) == [True, True, False, False]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    birthdate = F.lit(date(2004, 2, 29))
    assert_maps(
        spark,
        lambda day: age_in_years(birthdate, day),
        {date(2022, 2, 28): 17, date(2022, 3, 1): 18},
        "date",
    )
    cases = {date(2022, 2, 28): date(2004, 2, 28), date(2024, 2, 29): date(2006, 2, 28)}
    assert_maps(spark, last_adult_birthdate, cases, "date")


def test_unmapped_provinces_default_to_east(spark):
    assert_maps(
        spark,
        sales_region,
        {"Рязанская обл": "West", "рязанская обл": "East", None: "East"},
    )


def test_tier_upper_bounds_are_inclusive(spark):
    assert_maps(
        spark,
        tier_of,
        {0: 0, 10: 0, 11: 1, 30: 1, 31: 2, 80: 2, 81: 3, 97: 3, 98: 4, 100: 4},
        "int",
    )


def test_schedule_is_non_empty_and_contains_only_tuesdays():
    assert len(SHOP_SCHEDULE.run_dates) == 58
    assert Schedule.between(date(2024, 5, 8), date(2024, 5, 21)).run_dates == (
        date(2024, 5, 14),
        date(2024, 5, 21),
    )
    with pytest.raises(ValueError, match="not a Tuesday"):
        Schedule((date(2024, 5, 15),))
    with pytest.raises(ValueError, match="at least one"):
        Schedule.between(date(2024, 5, 15), date(2024, 5, 20))
