"""Product analytics: best sellers, ABC classification, co-purchases and purchase transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.analytics.sales import compute_regional_product_totals
from salesmart.functions.measures import MONEY_TYPE, money_sum, safe_divide
from salesmart.operators.cooccurrence import get_top_cooccurring_items
from salesmart.operators.lookup import Lookup
from salesmart.operators.ordering import RunningTotal, with_lag, with_running_totals
from salesmart.operators.random_walk import compute_pagerank
from salesmart.operators.rows import drop_incomplete, value_counts
from salesmart.scratch import materialize, materialize_to_parquet

# A product qualifies for a class if higher-ranked products account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def get_top_products(weekly_sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue for each run date and region in the weekly aggregates."""
    rank_window = Window.partitionBy("run_date", "region").orderBy(
        F.desc("sale_amount"), "product_id"
    )
    position = F.row_number().over(rank_window).alias("position")
    ranked = weekly_sales.select(
        "run_date", "region", position, "product_id", "quantity", "sale_amount"
    )
    return ranked.filter(F.col("position") <= top_n)


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Classify each region's products with positive revenue as A, B or C by cumulative revenue share."""
    products = materialize(
        compute_regional_product_totals(sales)
        .filter(F.col("sale_amount") > 0)
        .drop("sale_count")
    )
    running_totals = [
        RunningTotal("position", F.lit(1)),
        RunningTotal("up_to", F.col("sale_amount")),
    ]
    ranked = with_running_totals(
        products, running_totals, [-F.col("sale_amount"), "product_id"], ["region"]
    )
    region_totals = Lookup(
        products.groupBy("region").agg(money_sum().alias("total")), "region"
    )
    preceding_revenue = (F.col("up_to") - F.col("sale_amount")).cast(MONEY_TYPE)
    abc_class = (
        F.when(preceding_revenue * 100 < F.col("total") * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < F.col("total") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return region_totals.attach(ranked).select(
        *products.columns,
        "position",
        safe_divide("up_to", "total").alias("cumulative_share"),
        abc_class.alias("abc_class")
    )


def find_co_purchased_products(
    sales: DataFrame, top_n: int = 5, min_shared: int = 2
) -> DataFrame:
    """For each product, return the ``top_n`` other products with the most buyers in common.

    ``lift`` is the ratio of observed shared buyers to the number expected by chance.
    """
    purchases = materialize_to_parquet(
        drop_incomplete(sales.select("customer_id", "product_id")).distinct()
    )
    total_buyers = purchases.select("customer_id").distinct().count()
    buyer_counts = materialize(value_counts(purchases, "product_id"))
    product_pairs = get_top_cooccurring_items(
        purchases.toDF("basket", "item"), top_n, min_shared
    )
    product_pairs = materialize(
        product_pairs.toDF(
            "product_id", "position", "other_product_id", "shared_buyers"
        )
    )
    pairs_with_counts = Lookup(
        buyer_counts.toDF("product_id", "buyers"), "product_id"
    ).attach(product_pairs)
    pairs_with_counts = Lookup(
        buyer_counts.toDF("other_product_id", "other_buyers"), "other_product_id"
    ).attach(pairs_with_counts)
    lift = safe_divide(
        F.col("shared_buyers") * float(total_buyers),
        F.col("buyers").cast("double") * F.col("other_buyers"),
    )
    return pairs_with_counts.select(*product_pairs.columns, lift.alias("lift"))


def count_product_transitions(sales: DataFrame) -> DataFrame:
    """Count how often (``weight``) a customer's next purchase after ``source`` was a different product, ``target``."""
    purchases = drop_incomplete(
        sales.select("id", "customer_id", "product_id", "sale_time")
    )
    lagged = with_lag(
        purchases, "source", "product_id", ["sale_time", "id"], ["customer_id"]
    )
    transitions = lagged.filter(F.col("source") != F.col("product_id"))
    return value_counts(transitions, "source", "product_id").toDF(
        "source", "target", "weight"
    )


def compute_product_centrality(sales: DataFrame) -> DataFrame:
    """Score products by PageRank on the purchase transition graph."""
    return compute_pagerank(count_product_transitions(sales)).toDF(
        "product_id", "moves_in", "moves_out", "score"
    )
