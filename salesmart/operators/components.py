"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations grows logarithmically with component size, so long chains cost little more than short ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lookup import Lookup
from salesmart.scratch import materialize, materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component.

    ``edges`` holds undirected edges as two id columns. Root nodes get no output row of their own.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    oriented_edges = materialize(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(oriented_edges):
        # Parquet resets the size estimate. A checkpoint inherits it, and each self-join squares it until planning stalls.
        oriented_edges = materialize_to_parquet(
            _small_star(materialize(_large_star(oriented_edges)))
        )
    return oriented_edges.select(
        F.col("high").alias("node"), F.col("low").alias("root")
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest id among the node and its neighbours."""
    min_neighbours = Lookup(
        _get_min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return (
        min_neighbours.attach(edges)
        .select("high", F.coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    with_min_neighbour = Lookup(_get_min_neighbours(edges), "high").attach(edges)
    return with_min_neighbour.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()
