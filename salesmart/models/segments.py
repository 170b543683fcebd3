"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.analytics.customers import compute_rfm_metrics
from salesmart.models.features import repartition_deterministically, with_features
from salesmart.scratch import materialize

FEATURE_COLUMNS = ("recency_days", "frequency", "monetary")


def segment_customers(
    sales: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each buyer a ``segment`` using k-means, with segments numbered in ascending order of spend.

    The features are long-tailed and on different scales, so they are log-transformed and standardized first.
    Refunds and zero-amount sales are excluded.
    """
    rfm = materialize(
        compute_rfm_metrics(sales.filter(F.col("sale_amount") > 0), as_of)
    )
    log_features = {name: F.log1p(name) for name in FEATURE_COLUMNS}
    moments = (
        F.struct(F.avg(expr), F.stddev_pop(expr)).alias(name)
        for name, expr in log_features.items()
    )
    n_rows, stats = rfm.agg(F.count("*"), F.struct(*moments)).first()
    if not n_rows:
        return rfm.withColumn("segment", F.lit(0))
    scaled = {
        name: (log_features[name] - mean) / (stddev or 1.0)
        for name, (mean, stddev) in stats.asDict().items()
    }
    features_df = with_features(rfm, scaled)
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    k_means = KMeans(k=num_segments, maxIter=100, tol=0.005, seed=seed, solver="row")
    model = k_means.fit(
        repartition_deterministically(features_df, "customer_id", n_rows)
    )
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)),
        key=lambda i: centroids[i][FEATURE_COLUMNS.index("monetary")],
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *rfm.columns, segment.cast("int").alias("segment")
    )
