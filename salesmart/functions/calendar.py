"""Reporting weeks, run dates and the file names derived from them."""

from datetime import date, datetime, timedelta
from datetime import time as time_of_day
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days from the Monday that starts a week to its run date, the Tuesday of the following week.
REPORTING_DELAY_DAYS = 8


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def combine_date_and_time(date_col: str, time: time_of_day) -> Column:
    """Combine a date column and a time of day into a ``timestamp_ntz``."""
    return F.col(date_col).cast("timestamp_ntz") + F.lit(
        timedelta(hours=time.hour, minutes=time.minute, seconds=time.second)
    )


class Period(NamedTuple):
    """A half-open time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date | datetime
    end: date | datetime

    def holds(self, time: str) -> Column:
        """Return whether a timestamp falls within the period. False for null timestamps."""
        return (
            F.col(time).isNotNull()
            & (F.col(time) >= timestamp_ntz_literal(self.start))
            & (F.col(time) < timestamp_ntz_literal(self.end))
        )

    def including_end(self) -> "Period":
        """Return a period that also includes the exact ``end`` timestamp, like SQL's BETWEEN."""
        return Period(
            self.start,
            datetime.fromisoformat(self.end.isoformat()) + timedelta(microseconds=1),
        )


def reported_period(run_date: date) -> Period:
    """Return the Monday-to-Sunday week before the one containing ``run_date``."""
    monday = run_date - timedelta(days=run_date.weekday())
    return Period(monday - timedelta(weeks=1), monday)


def week_start(time: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(F.to_date(time), "week")


def month_start(time: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(time), "month")


def run_date_of(time: Column | str) -> Column:
    """Return the run date for a timestamp: the Tuesday after its Monday-to-Sunday week."""
    return F.date_add(week_start(time), REPORTING_DELAY_DAYS)


def reported_week(run_date: Column | str) -> tuple[Column, Column]:
    """Return the start (inclusive) and end (exclusive) Mondays of the week reported on ``run_date``."""
    return F.date_sub(week_start(run_date), 7), week_start(run_date)


def weekly_date_sequence(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` in 7-day steps. ``end`` must not precede ``start``."""
    return F.sequence(start, end, F.expr("INTERVAL 7 DAYS"))


def delivery_file_name(region: Column | str, run_date: Column | str) -> Column:
    """Build a file name such as ``North_2024_7.csv``. Uses the ISO year so that no two run dates share a name."""
    return F.format_string(
        "%s_%d_%d.csv",
        region,
        F.extract(F.lit("YEAROFWEEK"), run_date),
        F.weekofyear(run_date),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two ``timestamp_ntz`` columns."""
    return (end - start).cast("long")


def time_bucket(time: str, width: timedelta) -> Column:
    """Return a timestamp's fixed-width bucket index. Timestamps in the same bucket are less than ``width`` apart."""
    if width < timedelta(seconds=1):
        raise ValueError("a time cell must be at least a second wide")
    seconds = seconds_between(timestamp_ntz_literal(date.min), F.col(time))
    return F.call_function("div", seconds, F.lit(int(width.total_seconds())))
