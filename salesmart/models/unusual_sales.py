"""Rank complete sales by anomaly score.

The model is one histogram per feature (Goldstein and Dengel, "Histogram-based Outlier Score", 2012).
It is unsupervised, fits in a single pass, and identifies the feature that made a sale an outlier.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.analytics.sales import filter_complete_sales
from salesmart.enrichment.prices import list_amount, build_price_lookup
from salesmart.functions.customers import sales_region
from salesmart.functions.measures import safe_divide
from salesmart.operators.lookup import Lookup
from salesmart.operators.ordering import with_row_number
from salesmart.scratch import materialize_to_parquet, materialize_inline

# A sale is suspicious if any feature value is at least this many times rarer than that feature's mode.
SUSPICIOUS_RARITY_THRESHOLD = 100

# A sale of an unknown product is always invalid, so its rarity is floored at the threshold.
UNKNOWN_PRODUCT = "unknown product"


def score_unusual_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return complete sales with an anomaly ``score``, a ``rank`` (most anomalous first) and a ``suspicious`` flag.

    The score is the sum of per-feature log rarities. For suspicious sales, ``reason`` is the top-scoring feature value.
    """
    buyers = customers.select(
        F.col("id").alias("customer_id"),
        "registered_at",
        sales_region("region").alias("home"),
    )
    enriched = Lookup(buyers, "customer_id").attach(
        build_price_lookup(products).attach(filter_complete_sales(sales))
    )
    product_lookup = Lookup(
        products.select("product_id", F.lit(True).alias("is_listed")).distinct(),
        "product_id",
    )
    enriched = product_lookup.attach(enriched)
    features = _build_feature_columns()
    scored = materialize_to_parquet(
        enriched.select(
            *sales.columns, *(expr.alias(name) for name, expr in features.items())
        )
    )

    # Features have low cardinality: amounts and ratios are binned on a log2 scale.
    counts = (
        scored.select(*features)
        .unpivot([], None, "trait", "value")
        .groupBy("trait", "value")
        .count()
    )
    log_rarity = F.log(
        F.max("count").over(Window.partitionBy("trait")) / F.col("count")
    )
    log_rarity = F.greatest(
        log_rarity,
        F.when(
            F.col("value") == UNKNOWN_PRODUCT, math.log(SUSPICIOUS_RARITY_THRESHOLD)
        ),
    )
    histograms = materialize_inline(
        counts.select("trait", "value", log_rarity.alias("surprise"))
    )
    for name in features:
        histogram = (
            histograms.filter(F.col("trait") == name)
            .drop("trait")
            .toDF(name, f"{name}_surprise")
        )
        scored = scored.join(F.broadcast(histogram), name)

    scores = (
        F.struct(
            F.col(f"{name}_surprise").alias("surprise"), F.col(name).alias("value")
        )
        for name in features
    )
    top_feature = F.greatest(*scores)
    is_suspicious = top_feature["surprise"] >= math.log(SUSPICIOUS_RARITY_THRESHOLD)
    scored = scored.select(
        *sales.columns,
        sum(F.col(f"{name}_surprise") for name in features).alias("score"),
        is_suspicious.alias("suspicious"),
        F.when(is_suspicious, top_feature["value"]).alias("reason"),
    )
    return with_row_number(scored, "rank", [-F.col("score"), "id"])


def _build_feature_columns() -> dict[str, Column]:
    """Build categorical features whose values are short labels that can be reported as the ``reason``."""
    quantity = F.col("quantity")
    ratio = safe_divide("sale_amount", list_amount())
    return {
        "size": F.when(quantity < 0, "negative quantity")
        .when(quantity == 0, "no units")
        .otherwise(
            F.concat(
                F.lit("at least "),
                F.pow(2, F.floor(F.log2(quantity))).cast("bigint"),
                F.lit(" units"),
            )
        ),
        "pricing": F.when(F.col("is_listed").isNull(), UNKNOWN_PRODUCT)
        .when(F.col("list_price").isNull(), "no list price")
        .when(F.col("sale_amount") == list_amount(), "at list price")
        .when(
            ratio > 0,
            F.format_string(
                "about %.2g times the list amount",
                F.pow(2, F.rint(F.log2(ratio) * 2) / 2),
            ),
        )
        .otherwise("amount unrelated to the list amount"),
        "buyer": F.when(F.col("home").isNull(), "unknown customer")
        .when(F.col("sale_time") < F.col("registered_at"), "sold before registration")
        .otherwise("registered customer"),
        "place": F.when(~F.col("region").isin(*shop.REGIONS), "unknown region")
        .when(F.col("region") != F.col("home"), "outside the customer's region")
        .otherwise("usual region"),
        "timing": F.concat(F.lit("sold in hour "), F.hour("sale_time")),
    }
