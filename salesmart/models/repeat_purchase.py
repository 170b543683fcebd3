"""Repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import Period, timestamp_ntz_literal
from salesmart.functions.customers import sales_cap
from salesmart.models.features import repartition_deterministically, with_features
from salesmart.operators.rows import drop_incomplete
from salesmart.scratch import materialize


def predict_repeat_purchase(
    customers: DataFrame,
    sales: DataFrame,
    cutoff: date,
    horizon: timedelta = timedelta(weeks=8),
) -> DataFrame:
    """Return each prior buyer's purchase ``probability`` within ``horizon`` of the cutoff, and the ``bought`` outcome.

    A logistic regression is trained on a snapshot from one horizon earlier, whose labels are
    known by the cutoff. This prevents later sales from leaking into the model.
    """
    snapshot = materialize(
        _build_buyer_features(customers, sales, cutoff - horizon, horizon)
    )
    n_rows, n_positive = snapshot.agg(F.count("*"), F.count_if("bought")).first()
    buyers = _build_buyer_features(customers, sales, cutoff, horizon)
    if n_positive in (0, n_rows):
        return buyers.select(
            "customer_id",
            F.lit((n_positive + 1) / (n_rows + 2)).alias("probability"),
            "bought",
        )
    train_df = repartition_deterministically(
        snapshot.withColumn("label", F.col("bought").cast("double")),
        "customer_id",
        n_rows,
    )
    model = LogisticRegression(regParam=0.001, maxIter=40, tol=1e-5).fit(train_df)
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(buyers).select("customer_id", probability, "bought")


def _build_buyer_features(
    customers: DataFrame, sales: DataFrame, as_of: date, horizon: timedelta
) -> DataFrame:
    """Build point-in-time ``features`` for buyers before ``as_of``, with a ``bought`` label for the next horizon."""
    days_ago = F.when(
        F.col("sale_time") < timestamp_ntz_literal(as_of),
        F.datediff(F.lit(as_of), F.to_date("sale_time")),
    )
    history = (
        drop_incomplete(sales, "customer_id")
        .filter(F.col("sale_time") < timestamp_ntz_literal(as_of + horizon))
        .groupBy("customer_id")
        .agg(
            F.count(days_ago).alias("orders"),
            F.count_if(days_ago <= horizon.days).alias("recent_orders"),
            F.min(days_ago).alias("days_since_last"),
            F.max(days_ago).alias("days_since_first"),
            F.max(Period(as_of, as_of + horizon).holds("sale_time")).alias("bought"),
        )
        .filter(F.col("orders") > 0)
    )
    remaining_orders = sales_cap() - F.col("orders")
    features = {
        "orders": F.log1p("orders"),
        "recent_orders": F.log1p("recent_orders"),
        "since_last": F.log1p("days_since_last"),
        "since_first": F.log1p("days_since_first"),
        "since_registration": F.log1p(
            F.greatest(F.datediff(F.lit(as_of), F.to_date("registered_at")), F.lit(0))
        ),
        "missed_orders": F.log1p(
            F.col("orders") * F.col("days_since_last") / F.col("days_since_first")
        ),
        "idle_horizons": F.least(F.col("days_since_last") / horizon.days, F.lit(10.0)),
        "room": F.log1p(F.greatest(remaining_orders, F.lit(0))),
        "at_cap": remaining_orders == 0,
        "over_cap": remaining_orders < 0,
        "no_cap": remaining_orders.isNull(),
    }
    buyers = history.join(
        customers.withColumnRenamed("id", "customer_id"), "customer_id", "left"
    )
    return with_features(buyers, features).select("customer_id", "features", "bought")
