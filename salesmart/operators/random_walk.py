"""Weighted PageRank: the stationary distribution of a random walk with teleportation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import safe_divide
from salesmart.operators.lookup import Lookup
from salesmart.scratch import cached, materialize

MAX_ITERATIONS = 500


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute weighted PageRank, returning ``node``, ``weight_in``, ``weight_out`` and ``score``.

    ``edges`` must have ``source``, ``target`` and ``weight`` columns. With probability ``damping``, the walk
    follows an edge chosen by weight; otherwise, or at a dangling node, it teleports to a random node.
    Every node therefore scores at least ``(1 - damping) / node_count``. Once no score changes by more than
    ``tolerance`` times that minimum, each is within a relative ``tolerance`` of its limit.
    """
    with cached(materialize(edges)) as cached_edges:
        return _iterate_until_converged(cached_edges, damping, tolerance)


def _iterate_until_converged(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    nodes = materialize(_compute_weighted_degrees(edges))
    node_count, total_weight = nodes.agg(
        F.greatest(F.count("*"), F.lit(1)), F.sum("weight_in")
    ).first()
    source_lookup = Lookup(
        nodes.select(F.col("node").alias("source"), "weight_out"), "source"
    )
    initial_score = (
        safe_divide("weight_in", F.lit(total_weight)) * damping
        + (1 - damping) / node_count
    )
    scores = nodes.withColumns({"score": initial_score, "change": F.lit(1.0)})
    iteration_metrics = [
        F.max("change"),
        F.sum(F.when(F.col("weight_out") > 0, F.col("score"))) * damping,
    ]
    source_columns = [
        F.col("node").alias("source"),
        safe_divide("score", "weight_out").alias("per_weight"),
    ]
    for _ in range(MAX_ITERATIONS):
        max_delta, propagated_mass = scores.agg(*iteration_metrics).first()
        if max_delta is None or max_delta <= tolerance * (1 - damping) / node_count:
            return scores.drop("change")
        scored_edges = source_lookup.with_rows(
            scores.select(source_columns)
        ).attach_matching(edges)
        scores = materialize(
            _propagate_scores(
                scores, scored_edges, damping, jump=(1 - propagated_mass) / node_count
            )
        )
    raise RuntimeError(f"the walk did not settle in {MAX_ITERATIONS} steps")


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        "weight", F.posexplode(F.array("source", "target")).alias("is_target", "node")
    )
    weight_in = F.sum(F.col("weight") * F.col("is_target"))
    return endpoints.groupBy("node").agg(
        weight_in.alias("weight_in"), (F.sum("weight") - weight_in).alias("weight_out")
    )


def _propagate_scores(
    scores: DataFrame, scored_edges: DataFrame, damping: float, jump: float
) -> DataFrame:
    """Update each node's score from its incoming contributions. Previous scores are unioned in to avoid a join."""
    contributions = scored_edges.select(
        F.col("target").alias("node"),
        (F.col("weight") * F.col("per_weight")).alias("inflow"),
    )
    new_score = F.coalesce(F.sum("inflow"), F.lit(0.0)) * damping + jump
    return (
        contributions.unionByName(scores, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("weight_in").alias("weight_in"),
            F.max("weight_out").alias("weight_out"),
            new_score.alias("score"),
            F.abs(new_score - F.max("score")).alias("change"),
        )
    )
