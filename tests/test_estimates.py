"""Tests that compare sketch estimates and calibrated weights with exact computations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from salesmart import shop
from salesmart.queries.customers import (
    approx_distinct_buyers,
    approx_heavy_buyers,
    calibrate_customer_weights,
)
from salesmart.queries.sales import approx_amount_quantiles
from salesmart.sources.dataset import Dataset
from salesmart.sources.sheets import get_populated_cities
from tests.helpers import rows_of, collect_column


@pytest.fixture(params=["large_dir", "awkward_dir"])
def sketched_dir(request):
    """Provide a dataset large enough to make sketches inexact, then the edge-case dataset."""
    return request.getfixturevalue(request.param)


def group_by_week_and_region(spark, data_dir, column):
    groups = defaultdict(list)
    for value, time, region in rows_of(
        Dataset(spark, data_dir).sales.select(column, "sale_time", "region").dropna()
    ):
        groups[time.date() + timedelta(days=8 - time.weekday()), region].append(value)
    return groups


def test_approx_distinct_buyers_are_within_five_percent(spark, sketched_dir):
    exact_buyers = defaultdict(set)
    for (week, region), buyers in group_by_week_and_region(
        spark, sketched_dir, "customer_id"
    ).items():
        exact_buyers["week_region", week, region].update(buyers)
        exact_buyers["week", week, None].update(buyers)
        exact_buyers["region", None, region].update(buyers)
        exact_buyers["all", None, None].update(buyers)
    estimates = {
        row[:3]: row[3] for row in rows_of(approx_distinct_buyers(spark, sketched_dir))
    }
    assert estimates == pytest.approx(
        {group: len(buyers) for group, buyers in exact_buyers.items()}, rel=0.05, abs=2
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, sketched_dir):
    groups = group_by_week_and_region(spark, sketched_dir, "sale_amount")
    rows = rows_of(approx_amount_quantiles(spark, sketched_dir))
    assert {row[:2]: row[2] for row in rows} == {
        group: len(amounts) for group, amounts in groups.items()
    }
    for week, region, count, *estimates in rows:
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            min_rank = bisect_left(groups[week, region], estimate) + 1
            max_rank = bisect_right(groups[week, region], estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.002 * count + 1)
                <= quantile * count
                <= max_rank + (0.002 * count + 1)
            )


def test_approx_heavy_buyers_finds_heavy_hitters_within_error_bound(
    spark, sketched_dir
):
    exact_counts = Counter(
        collect_column(
            Dataset(spark, sketched_dir).sales.dropna(subset="customer_id"),
            "customer_id",
        )
    )
    error_bound = 0.0001 * exact_counts.total()
    rows = rows_of(approx_heavy_buyers(spark, sketched_dir))
    assert {
        customer for customer, count in exact_counts.items() if count >= 2 * error_bound
    } <= {row[0] for row in rows}
    for customer, estimate, total in rows:
        assert total == exact_counts.total()
        assert exact_counts[customer] >= error_bound
        assert abs(estimate - exact_counts[customer]) <= error_bound


def test_calibrated_weights_match_per_customer_raking(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    populations = {
        city[1:3]: city[3]
        for city in reversed(rows_of(get_populated_cities(dataset.table("cities"))))
    }
    tier_shares = {tier.category: tier.share for tier in shop.TIERS}
    groups = {
        id: ((region, city), category)
        for id, region, city, category in rows_of(
            dataset.customers, "id", "region", "city", "category"
        )
        if (region, city) in populations and category in tier_shares
    }
    weights = dict.fromkeys(groups, 1.0)
    for axis, targets in [(0, populations), (1, tier_shares)] * 50:
        marginals = Counter()
        for id, weight in weights.items():
            marginals[groups[id][axis]] += weight
        scale = len(weights) / sum(targets[group] for group in marginals)
        weights = {
            id: weights[id] * targets[group[axis]] * scale / marginals[group[axis]]
            for id, group in groups.items()
        }
    assert dict(rows_of(calibrate_customer_weights(spark, data_dir))) == pytest.approx(
        weights, rel=1e-9
    )
