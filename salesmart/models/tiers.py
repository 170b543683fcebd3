"""Customer tier prediction from purchase history."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.functions.customers import has_known_tier
from salesmart.models.features import repartition_deterministically, with_features
from salesmart.scratch import materialize

# Hold out one in this many labelled customers for model evaluation.
HOLDOUT_MODULUS = 5


def predict_tiers(customers: DataFrame, sales: DataFrame, seed: int = 0) -> DataFrame:
    """Return each customer's ``predicted_category`` and ``role``: train, test (held out) or unlabelled.

    The main signals are a customer's order count relative to their tenure and whether their orders
    stopped at a cap. Both are threshold effects, which a decision tree learns in a few passes.
    If there is no training data, predictions fall back to the tier with the largest configured share.
    """
    history = sales.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.min("sale_time").alias("first_sale"),
        F.max("sale_time").alias("last_sale"),
    )
    registered, first, last = (
        F.unix_date(F.to_date(column))
        for column in ("registered_at", "first_sale", "last_sale")
    )
    features = {
        "orders": F.col("orders"),
        "registered": registered,
        "first_sale": first,
        "last_sale": last,
        "days_to_first_sale": first - registered,
        "days_buying": last - first,
        "days_between_sales": F.try_divide(last - first, F.col("orders") - 1),
    }
    is_holdout = F.col("customer_id") % HOLDOUT_MODULUS == 0
    role = F.when(
        has_known_tier(), F.when(is_holdout, "test").otherwise("train")
    ).otherwise("unlabelled")
    dataset = customers.withColumnRenamed("id", "customer_id").join(
        history, "customer_id", "left"
    )
    dataset = with_features(dataset, features, missing=-1)
    dataset = materialize(
        dataset.select("customer_id", role.alias("role"), "category", "features")
    )

    train_df = dataset.filter(F.col("role") == "train")
    if n_rows := train_df.count():
        tree = DecisionTreeClassifier(
            labelCol="category",
            maxDepth=7,
            maxBins=64,
            minInstancesPerNode=25,
            seed=seed,
        )
        predictions = tree.fit(
            repartition_deterministically(train_df, "customer_id", n_rows)
        ).transform(dataset)
    else:
        predictions = dataset.withColumn(
            "prediction", F.lit(max(shop.TIERS, key=lambda tier: tier.share).category)
        )
    return predictions.select(
        "customer_id",
        "role",
        F.col("prediction").cast("int").alias("predicted_category"),
    )
