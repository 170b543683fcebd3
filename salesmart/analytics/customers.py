"""Customer analytics: lifetime sales, tiers, RFM scores and cohort retention.

Sales are always aggregated per customer before the join to the customer table, so a shared
account with a large share of all sales does not skew the join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.analytics.sales import filter_complete_sales
from salesmart.functions.calendar import month_start, timestamp_ntz_literal
from salesmart.functions.customers import has_known_tier, sales_cap, tier_of
from salesmart.functions.measures import money_or_zero, money_sum, safe_divide
from salesmart.operators.quantiles import with_quantile_scores
from salesmart.operators.rows import drop_incomplete
from salesmart.scratch import (
    create_inline_table,
    materialize_to_parquet,
    materialize_inline,
)


def with_lifetime_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return customers keyed by ``customer_id`` with ``orders_count`` and ``sale_amount``, both 0 without sales."""
    totals = sales.groupBy("customer_id").agg(
        F.count("*").alias("orders_count"), money_sum().alias("sale_amount")
    )
    return (
        customers.withColumnRenamed("id", "customer_id")
        .join(totals, "customer_id", "left")
        .fillna(0, ["orders_count", "sale_amount"])
    )


def get_customer_activity(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each customer's province, category and lifetime order count."""
    return with_lifetime_sales(customers, sales).select(
        "customer_id", "region", "category", "orders_count"
    )


def get_customers_under_quota(
    customers: DataFrame, sales: DataFrame, sales_per_tier: int = shop.SALES_PER_TIER
) -> DataFrame:
    """Return customers below their tier's lifetime cap, with the number of sales ``remaining``."""
    activity = get_customer_activity(customers, sales)
    return activity.withColumn(
        "remaining", sales_cap(sales_per_tier) - F.col("orders_count")
    ).filter(F.col("remaining") > 0)


def assign_tiers_by_revenue(
    customers: DataFrame,
    sales: DataFrame,
    bounds: Sequence[int] = shop.TIER_SCORE_BOUNDS,
) -> DataFrame:
    """Score customers from 0 to 100 by the rank of their ``revenue`` and bucket the scores into tiers."""
    revenue = with_lifetime_sales(customers, sales).select(
        "customer_id", F.col("sale_amount").alias("revenue")
    )
    scored = with_quantile_scores(
        materialize_to_parquet(revenue),
        {"score": F.col("revenue")},
        levels=shop.MAX_TIER_SCORE + 1,
    )
    return scored.withColumn("tier", tier_of(F.col("score"), bounds))


def tier_profile(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare each tier's observed customer share and order counts with its declared share and range."""
    schema = "category int, declared_share double, low int, high int"
    declared = create_inline_table(customers.sparkSession, shop.TIERS, schema)
    orders_count = F.col("orders_count")
    count_exprs = {
        "customers": F.count("*"),
        "below_range": F.count_if(orders_count < F.col("low")),
        "in_range": F.count_if(orders_count.between(F.col("low"), F.col("high"))),
        "above_range": F.count_if(orders_count > F.col("high")),
    }
    observed = materialize_inline(
        with_lifetime_sales(customers.filter(has_known_tier()), sales)
        .join(F.broadcast(declared), "category")
        .groupBy("category")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            money_sum().alias("sale_amount")
        )
    )
    total_customers = sum(row.customers for row in observed.collect())
    share = safe_divide("customers", F.lit(total_customers)).alias("share")
    profile = declared.join(observed, "category", "left").fillna(0)
    return profile.select(
        "category",
        "customers",
        share,
        "declared_share",
        "below_range",
        "in_range",
        "above_range",
        "sale_amount",
    )


def compute_rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency in days, frequency and monetary value from sales before ``as_of``."""
    return (
        sales.filter(
            F.col("customer_id").isNotNull()
            & (F.col("sale_time") < timestamp_ntz_literal(as_of))
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.to_date(F.max("sale_time"))).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            money_sum().alias("monetary"),
        )
    )


def compute_rfm_scores(sales: DataFrame, as_of: date, levels: int = 5) -> DataFrame:
    """Score every buyer from 1 (worst) to ``levels`` on recency, frequency and monetary value."""
    ranking_exprs: dict[str, Column] = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    rfm_metrics = materialize_to_parquet(
        compute_rfm_metrics(filter_complete_sales(sales), as_of)
    )
    return with_quantile_scores(rfm_metrics, ranking_exprs, levels).withColumns(
        {name: F.col(name) + 1 for name in ranking_exprs}
    )


def compute_cohort_retention(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute monthly retention (share of customers who buy) and revenue for each registration-month cohort."""
    customer_cohorts = drop_incomplete(customers, "registered_at").select(
        F.col("id").alias("customer_id"), month_start("registered_at").alias("cohort")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort").agg(
        F.count("*").alias("cohort_size")
    )
    monthly_customer_sales = (
        drop_incomplete(sales, "customer_id", "sale_time")
        .groupBy("customer_id", month_start("sale_time").alias("month"))
        .agg(money_sum().alias("sale_amount"))
    )
    return (
        monthly_customer_sales.join(customer_cohorts, "customer_id")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", "month")
        .agg(
            F.count("*").alias("buyers"),
            money_or_zero(money_sum()).alias("sale_amount"),
        )
        .join(cohort_sizes, "cohort")
        .select(
            "cohort",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
            "cohort_size",
            "buyers",
            safe_divide("buyers", "cohort_size").alias("retention"),
            "sale_amount",
        )
    )
