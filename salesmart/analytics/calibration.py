"""Calibrate customer weights to city populations and the declared tier shares."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import shop
from salesmart.functions.customers import has_known_tier
from salesmart.functions.measures import safe_divide
from salesmart.operators.lookup import Lookup
from salesmart.scratch import materialize
from salesmart.sources.sheets import get_populated_cities

PLACE_COLUMNS = ("region", "city")


def calibrate_weights(
    customers: DataFrame, cities: DataFrame, iterations: int = 50
) -> DataFrame:
    """Compute a ``weight`` for each customer with a listed city and a known tier; weights sum to the row count.

    Uses iterative proportional fitting (raking): each iteration rescales by city, then by tier. A weight is
    always a city factor times a tier factor, so the iterations need only customer counts per city and tier.
    The customer table is scanned twice: once to count and once to assign the weights.
    """
    eligible_customers = customers.filter(has_known_tier()).select(
        F.col("id").alias("customer_id"), *PLACE_COLUMNS, "category"
    )
    place_lookup = Lookup(
        materialize(_get_place_targets(eligible_customers, cities)), *PLACE_COLUMNS
    )
    tier_counts = _sum_by_tier(place_lookup.rows, F.lit(1.0))
    shares = np.array([tier.share for tier in shop.TIERS]) * (tier_counts > 0)
    tier_targets = tier_counts.sum() * shares / (shares.sum() or 1.0)

    factors = previous_factors = np.ones(len(shop.TIERS))
    for _ in range(iterations):
        sums = factors * _sum_by_tier(place_lookup.rows, _place_factor(factors))
        previous_factors = factors
        factors = factors * np.divide(
            tier_targets, sums, out=np.zeros_like(sums), where=sums > 0
        )

    tier_factors = F.map_from_arrays(
        F.lit(list(shop.CATEGORIES)), F.lit(factors.tolist())
    )
    weight = _place_factor(previous_factors) * tier_factors[F.col("category")]
    return place_lookup.attach_matching(eligible_customers).select(
        "customer_id", weight.alias("weight")
    )


def _get_place_targets(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each listed city's customer counts (``per_tier``) and a ``target`` count proportional to its population."""
    per_tier = F.array(
        *(F.count_if(F.col("category") == category) for category in shop.CATEGORIES)
    )
    counts = customers.groupBy(*PLACE_COLUMNS).agg(
        per_tier.alias("per_tier"), F.count("*").alias("customers")
    )
    populations = (
        get_populated_cities(cities)
        .groupBy(*PLACE_COLUMNS)
        .agg(F.min_by("population", "sheet_row").alias("population"))
    )
    places = materialize(counts.join(populations, list(PLACE_COLUMNS)))
    customers_per_capita = places.agg(
        safe_divide(F.sum("customers"), F.sum("population"))
    ).scalar()
    return places.select(
        *PLACE_COLUMNS,
        "per_tier",
        (F.col("population") * customers_per_capita).alias("target"),
    )


def _place_factor(tier_factors: np.ndarray) -> Column:
    """Build the city scaling factor. Using one array instead of five scalars lets iterations reuse generated code."""
    factors_sql = ", ".join(f"{factor!r}D" for factor in tier_factors.tolist())
    weighted_counts_sql = f"zip_with(per_tier, array({factors_sql}), (customers, factor) -> customers * factor)"
    return F.expr(
        f"target / aggregate({weighted_counts_sql}, 0D, (total, part) -> total + part)"
    )


def _sum_by_tier(places: DataFrame, place_factor: Column) -> np.ndarray:
    sum_exprs = (
        f"coalesce(sum(per_tier[{tier}] * factor), 0)"
        for tier in range(len(shop.TIERS))
    )
    return np.array(
        places.withColumn("factor", place_factor).selectExpr(*sum_exprs).first()
    )
