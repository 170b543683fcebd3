"""Recommend popular products from the product groups that a customer buys from.

Products are clustered by label propagation. Each best seller seeds a group, and every product is then assigned
to the group most overrepresented in its buyers' other purchases. No product pairs are generated.

A product's score is its popularity times the customer's affinity for its group. Within a group, scores
follow popularity, so a few candidates per group yield the exact top-N over all products.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import timestamp_ntz_literal
from salesmart.functions.measures import count_or_zero, integer_divide
from salesmart.operators.lookup import Lookup
from salesmart.operators.ordering import RunningTotal, with_running_totals
from salesmart.operators.rows import drop_incomplete, union_all, value_counts
from salesmart.operators.sampling import repeat_rows
from salesmart.scratch import create_inline_table, materialize_to_parquet

# Smooth each customer's group affinity with this many pseudo-purchases, following the global distribution.
PRIOR_PURCHASES = 4

# Down-weight customers with more products than this, so that a shared account cannot distort the groups.
FULL_WEIGHT_PRODUCTS = 8

# Scale votes to integers so that their sums, and the resulting groups, do not depend on summation order.
VOTE_SCALE = 1000

NO_GROUP = -1


def recommend_products(
    sales: DataFrame, cutoff: date, top_n: int = 5, groups: int = 32, sweeps: int = 3
) -> DataFrame:
    """For each buyer before the cutoff, recommend ``top_n`` unpurchased products, or all of them if fewer remain."""
    train_df = drop_incomplete(sales, "customer_id", "product_id").filter(
        F.col("sale_time") < timestamp_ntz_literal(cutoff)
    )
    purchases = materialize_to_parquet(
        train_df.select("customer_id", "product_id").distinct()
    )
    buyer_counts = materialize_to_parquet(
        value_counts(purchases, "product_id").toDF("product_id", "buyers")
    )
    assignments = cluster_products(purchases, buyer_counts, groups, sweeps)
    products = materialize_to_parquet(
        buyer_counts.join(assignments, "product_id", "left").fillna(NO_GROUP)
    )
    ranks = [
        RunningTotal("place", F.lit(1)),
        RunningTotal("place_in_group", F.lit(1), ("group",)),
    ]
    catalogue = materialize_to_parquet(
        with_running_totals(products, ranks, [-F.col("buyers"), "product_id"])
    )
    counts = materialize_to_parquet(
        value_counts(
            Lookup(products, "product_id").attach(purchases), "customer_id", "group"
        )
    )

    # Take the customer's purchase count plus ``top_n`` candidates, so enough remain after excluding past purchases.
    max_rank = F.col("row_count") + top_n
    group_ranks = repeat_rows(counts, max_rank, "place_in_group").withColumnRenamed(
        "row_count", "owned_in_group"
    )
    global_ranks = repeat_rows(
        counts.groupBy("customer_id").agg(F.sum("row_count").alias("row_count")),
        max_rank,
        "place",
    )
    shares = products.groupBy("group").agg(
        (F.sum("buyers") / purchases.count()).alias("share")
    )
    candidates = union_all(
        Lookup(catalogue, "group", "place_in_group").attach_matching(group_ranks),
        Lookup(catalogue, "place")
        .attach_matching(global_ranks)
        .drop("row_count")
        .withColumn("owned_in_group", F.lit(0)),
    ).join(F.broadcast(shares), "group")
    score = F.col("buyers") * (
        F.col("owned_in_group") / F.col("share") + PRIOR_PURCHASES
    )
    unpurchased = (
        candidates.select("customer_id", "product_id", score.alias("score"))
        .unionByName(
            purchases.withColumn("is_owned", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter(F.col("is_owned").isNull())
    )
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    return unpurchased.select(
        "customer_id", rank.alias("position"), "product_id"
    ).filter(F.col("position") <= top_n)


def cluster_products(
    purchases: DataFrame, buyer_counts: DataFrame, groups: int, sweeps: int
) -> DataFrame:
    """Assign a ``group`` to each ``product_id`` by label propagation, omitting products that receive no votes."""
    best_sellers = (
        buyer_counts.orderBy(F.desc("buyers"), "product_id").limit(groups).collect()
    )
    seed_labels = enumerate(product.product_id for product in best_sellers)
    assignments = create_inline_table(
        purchases.sparkSession, seed_labels, "group int, product_id string"
    )
    for _ in range(sweeps):
        votes = materialize_to_parquet(
            _compute_group_votes(Lookup(assignments, "product_id").attach(purchases))
        )
        total_votes = votes.agg(F.sum("votes")).scalar()
        shares = (
            votes.groupBy("group")
            .sum("votes")
            .select("group", (F.col("sum(votes)") / total_votes).alias("share"))
        )
        product_window = Window.partitionBy("product_id")
        expected = F.sum("votes").over(product_window) * F.col("share")
        pearson_residual = (F.col("votes") - expected) / F.sqrt(expected)
        scored = votes.join(F.broadcast(shares), "group").withColumn(
            "excess", pearson_residual
        )
        best_group = F.max_by("group", F.struct("excess", "group")).alias("group")
        assignments = materialize_to_parquet(
            scored.groupBy("product_id").agg(best_group)
        )
    return assignments


def _compute_group_votes(purchases: DataFrame) -> DataFrame:
    """For each product and group, compute the weighted count of its buyers' other purchases in that group."""
    baskets = (
        value_counts(purchases, "customer_id", "group")
        .groupBy("customer_id")
        .agg(
            F.collect_list(F.struct(F.col("group").alias("voted"), "row_count")).alias(
                "tally"
            ),
            F.greatest(F.sum("row_count"), F.lit(FULL_WEIGHT_PRODUCTS)).alias(
                "products"
            ),
        )
    )
    exploded = (
        Lookup(materialize_to_parquet(baskets), "customer_id")
        .attach(purchases)
        .select("*", F.inline("tally"))
    )
    other_purchases = F.col("row_count") - count_or_zero(
        (F.col("voted") == F.col("group")).cast("int")
    )
    votes = F.sum(
        integer_divide(other_purchases * VOTE_SCALE, F.col("products"))
    ).alias("votes")
    totals = (
        exploded.filter(F.col("voted").isNotNull())
        .groupBy("product_id", F.col("voted").alias("group"))
        .agg(votes)
    )
    return totals.filter(F.col("votes") > 0)
