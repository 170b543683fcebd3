"""Weekly demand forecasting per product.

Most products' sales are too sparse for their own time series, so each forecast is the product's exponentially
smoothed share of total units times the shop's recent weekly volume. A backtest selects the decay half-life.
"""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.functions.calendar import (
    REPORTING_DELAY_DAYS,
    timestamp_ntz_literal,
    week_start,
)
from salesmart.functions.measures import count_or_zero
from salesmart.operators.rows import drop_incomplete
from salesmart.scratch import materialize

HALF_LIVES_IN_WEEKS = (2, 4, 8, 16, 32, 64)

# Weekly volume is the median over this many recent weeks, making it robust to a promotion or an outage.
VOLUME_WEEKS = 5


def forecast_demand(sales: DataFrame, cutoff: date, weeks_ahead: int = 4) -> DataFrame:
    """Return weekly forecast and actual units from ``cutoff`` (a Monday) onward, for each product sold before it."""
    if cutoff.weekday() != 0:
        raise ValueError(f"the cutoff {cutoff} is not a Monday")
    week_offset = (
        (F.datediff(week_start("sale_time"), F.lit(cutoff)) / 7)
        .cast("int")
        .alias("week")
    )
    weekly_sales = materialize(
        drop_incomplete(sales, "product_id")
        .filter(F.col("quantity").between(*shop.USUAL_QUANTITY))
        .filter(
            F.col("sale_time")
            < timestamp_ntz_literal(cutoff + timedelta(weeks=weeks_ahead))
        )
        .groupBy("product_id", week_offset)
        .agg(F.sum("quantity").alias("units"))
    )
    weekly_totals = dict(
        sorted(
            weekly_sales.filter(F.col("week") < 0)
            .groupBy("week")
            .sum("units")
            .collect()
        )
    )
    forecast = _forecast(
        weekly_totals,
        0,
        _select_best_half_life(weekly_sales, weekly_totals, weeks_ahead),
    )
    return (
        weekly_sales.groupBy("product_id")
        .agg(
            F.min("week").alias("first_week"),
            forecast.alias("forecast_quantity"),
            _actuals(0, weeks_ahead),
        )
        .filter(F.col("first_week") < 0)
        .select("*", F.posexplode("actuals").alias("week", "actual_quantity"))
        .withColumn(
            "run_date",
            F.date_add(F.lit(cutoff), F.col("week") * 7 + REPORTING_DELAY_DAYS),
        )
        .select("product_id", "run_date", "forecast_quantity", "actual_quantity")
    )


def _forecast(weekly_totals: dict[int, int], start: int, half_life: int) -> Column:
    """Build an aggregate expression that forecasts a product's weekly units from sales before week ``start``."""
    history = {week: units for week, units in weekly_totals.items() if week < start}
    if not history:
        return F.lit(0.0)
    last_week = max(history)
    weighted_total = sum(
        units * 0.5 ** ((last_week - week) / half_life)
        for week, units in history.items()
    )
    weighted_units = F.when(
        F.col("week") < start,
        F.col("units") * F.pow(0.5, (last_week - F.col("week")) / half_life),
    )
    # Sum as decimals so that the forecast does not depend on row order.
    share = (
        count_or_zero(F.sum(weighted_units.cast("decimal(28,9)"))).cast("double")
        / weighted_total
    )
    return share * median(list(history.values())[-VOLUME_WEEKS:])


def _actuals(start: int, weeks: int) -> Column:
    sums = (
        count_or_zero(F.sum(F.when(F.col("week") == week, F.col("units"))))
        for week in range(start, start + weeks)
    )
    return F.array(*sums).alias("actuals")


def _select_best_half_life(
    weekly_sales: DataFrame, weekly_totals: dict[int, int], backtest_weeks: int
) -> int:
    """Return the half-life with the lowest absolute error over the last ``backtest_weeks`` before the cutoff."""
    forecasts = F.array(
        *(
            _forecast(weekly_totals, -backtest_weeks, half_life)
            for half_life in HALF_LIVES_IN_WEEKS
        )
    )
    errors = (
        weekly_sales.groupBy("product_id")
        .agg(forecasts.alias("forecasts"), _actuals(-backtest_weeks, backtest_weeks))
        .select("actuals", F.posexplode("forecasts").alias("candidate", "forecast"))
        .withColumn("actual", F.explode("actuals"))
        .groupBy("candidate")
        .agg(
            F.sum(
                F.abs(F.col("forecast") - F.col("actual")).cast("decimal(28,6)")
            ).alias("error")
        )
    )
    _, best_index = min(
        ((row.error, row.candidate) for row in errors.collect()), default=(0, 0)
    )
    return HALF_LIVES_IN_WEEKS[best_index]
