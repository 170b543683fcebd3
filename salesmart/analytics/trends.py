"""Gap-filled time series that include weeks and days without sales.

All window functions here run on pre-aggregated data, with at most one row per week or day in each partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.analytics.sales import filter_complete_sales, with_run_date
from salesmart.functions.calendar import (
    Period,
    weekly_date_sequence,
    reported_week,
    run_date_of,
)
from salesmart.functions.measures import (
    MONEY_TYPE,
    count_or_zero,
    safe_divide,
    sale_measures,
)
from salesmart.operators.rows import drop_incomplete, value_counts
from salesmart.schedule import Schedule
from salesmart.scratch import create_inline_table


def build_weekly_region_series(sales: DataFrame, schedule: Schedule) -> DataFrame:
    """Build each region's dashboard series: sales, buyers, and revenue with its weekly change and rolling 4-week sum."""
    weekly_sales = (
        with_run_date(
            filter_complete_sales(sales).filter(F.col("region").isin(*schedule.regions))
        )
        .groupBy("run_date", "region")
        .agg(*sale_measures(), F.count_distinct("customer_id").alias("buyers"))
    )
    region_window = Window.partitionBy("region").orderBy("run_date")
    return (
        schedule.regional_calendar(sales.sparkSession)
        .join(weekly_sales, ["run_date", "region"], "left")
        .select("run_date", "region", "sale_count", "buyers", "quantity", "sale_amount")
        .fillna(0)
        .withColumn("aov", safe_divide("sale_amount", "sale_count"))
        .withColumn(
            "amount_change",
            (F.col("sale_amount") - F.lag("sale_amount").over(region_window)).cast(
                MONEY_TYPE
            ),
        )
        .withColumn(
            "amount_4_weeks",
            F.sum("sale_amount")
            .over(region_window.rowsBetween(-3, 0))
            .cast(MONEY_TYPE),
        )
    )


def compute_target_progress(
    df: DataFrame, time_column: str, measure: str, target: int, schedule: Schedule
) -> DataFrame:
    """Compute the cumulative row count and target shortfall per run date. Rows with a null timestamp always count."""
    first_run_date = F.greatest(run_date_of(time_column), F.lit(schedule.first)).alias(
        "run_date"
    )
    new_row_counts = value_counts(df, first_run_date).filter(
        F.col("run_date") <= schedule.last
    )
    run_dates = F.explode(weekly_date_sequence(F.col("run_date"), F.lit(schedule.last)))
    cumulative_counts = (
        new_row_counts.withColumn("run_date", run_dates)
        .groupBy("run_date")
        .agg(F.sum("row_count").alias("actual"))
    )
    return (
        schedule.calendar(df.sparkSession)
        .join(cumulative_counts, "run_date", "left")
        .fillna(0, ["actual"])
        .select(
            F.lit(measure).alias("measure"),
            "run_date",
            "actual",
            F.lit(target).cast("bigint").alias("target"),
        )
        .withColumn("shortfall", F.col("target") - F.col("actual"))
    )


def summarize_weeks_in_period(
    customers: DataFrame, sales: DataFrame, period: Period
) -> DataFrame:
    """Summarize each week, clipped to ``period``, with revenue per day to make partial weeks comparable."""
    start = F.lit(period.start)
    end = F.lit(period.end)
    monday, next_monday = reported_week("run_date")
    weeks = (
        sales.sparkSession.range(1, numPartitions=1)
        .filter(start < end)
        .select(
            F.explode(
                weekly_date_sequence(
                    run_date_of(start), run_date_of(F.date_sub(end, 1))
                )
            ).alias("run_date")
        )
        .withColumns(
            {
                "period_start": F.greatest(monday, start),
                "period_end": F.least(next_monday, end),
            }
        )
        .withColumn("days", F.datediff("period_end", "period_start"))
    )
    weekly_registrations = value_counts(
        customers.filter(period.holds("registered_at")), run_date_of("registered_at")
    )
    weekly_sales = (
        with_run_date(sales.filter(period.holds("sale_time")))
        .groupBy("run_date")
        .agg(*sale_measures())
    )
    return (
        weeks.join(
            weekly_registrations.toDF("run_date", "new_customers"), "run_date", "left"
        )
        .join(weekly_sales.drop("quantity"), "run_date", "left")
        .fillna(0)
        .withColumn("amount_per_day", safe_divide("sale_amount", "days"))
    )


def compute_active_buyers_trend(
    sales: DataFrame, schedule: Schedule, span_weeks: int = 52
) -> DataFrame:
    """Compute new, returning and active buyers, and sales per active buyer, for each run date.

    Each purchase week keeps a customer active for ``span_weeks``, but counts only toward run dates that their
    previous purchase week does not cover. Exact rolling distinct counts can therefore be computed as sums.
    """
    span_days = 7 * span_weeks
    weekly_customer_sales = value_counts(
        drop_incomplete(sales, "customer_id", "sale_time"),
        "customer_id",
        run_date_of("sale_time").alias("week"),
    )
    last_active_week = F.date_add("week", span_days - 7)
    week_pair_counts = (
        weekly_customer_sales.withColumn(
            "previous",
            F.lag("week").over(Window.partitionBy("customer_id").orderBy("week")),
        )
        .filter((F.col("week") <= schedule.last) & (last_active_week >= schedule.first))
        .groupBy("week", "previous")
        .agg(F.count("*").alias("buyers"), F.sum("row_count").alias("sales"))
    )
    active_run_dates = weekly_date_sequence(
        F.greatest("week", F.lit(schedule.first)),
        F.least(last_active_week, F.lit(schedule.last)),
    )
    is_first_week = F.col("previous").isNull()
    is_purchase_week = F.col("run_date") == F.col("week")
    conditions = {
        "new_buyers": is_purchase_week & is_first_week,
        "returning_buyers": is_purchase_week & ~is_first_week,
        "active_buyers": is_first_week
        | (F.datediff("run_date", "previous") >= span_days),
    }
    counts = (
        week_pair_counts.withColumn("run_date", F.explode(active_run_dates))
        .groupBy("run_date")
        .agg(
            *(
                F.sum(F.when(condition, F.col("buyers"))).alias(name)
                for name, condition in conditions.items()
            ),
            F.sum("sales").alias("sales"),
        )
    )
    return (
        schedule.calendar(sales.sparkSession)
        .join(counts, "run_date", "left")
        .fillna(0, list(conditions))
        .select(
            "run_date",
            *conditions,
            safe_divide("sales", "active_buyers").alias("sales_per_active_buyer"),
        )
    )


def detect_daily_volume_anomalies(
    sales: DataFrame, period: Period, history_weeks: int = 8, factor: int = 2
) -> DataFrame:
    """Flag days when a region's sale count deviates from the trailing same-weekday median by a ratio above ``factor``.

    The first ``history_weeks`` of the period only provide the baseline and are excluded from the output.
    """
    daily_counts = value_counts(
        sales.filter(F.col("region").isin(*shop.REGIONS) & period.holds("sale_time")),
        "region",
        F.to_date("sale_time").alias("sale_day"),
    )
    days = F.sequence(F.lit(period.start), F.date_sub(F.lit(period.end), 1))
    regions = create_inline_table(
        sales.sparkSession, [(region,) for region in shop.REGIONS], "region string"
    )
    weekday_window = Window.partitionBy("region", F.weekday("sale_day")).orderBy(
        "sale_day"
    )
    history = F.sort_array(
        F.collect_list("sale_count").over(
            weekday_window.rowsBetween(-history_weeks, -1)
        )
    )
    median = (
        F.get("history", (history_weeks - 1) // 2)
        + F.get("history", history_weeks // 2)
    ) / 2
    status = (
        F.when(F.col("sale_count") * factor < median, "low")
        .when(F.col("sale_count") > median * factor, "high")
        .otherwise("normal")
    )
    return (
        regions.withColumn("sale_day", F.explode(days))
        .join(daily_counts, ["region", "sale_day"], "left")
        .withColumn("sale_count", count_or_zero("row_count"))
        .withColumn("history", history)
        .filter(F.size("history") == history_weeks)
        .select(
            "region",
            "sale_day",
            "sale_count",
            median.alias("usual_count"),
            status.alias("status"),
        )
    )
