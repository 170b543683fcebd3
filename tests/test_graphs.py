"""Tests that compare connected components, PageRank and item co-occurrence with brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from salesmart.analytics.identity import MATCH_FIELDS
from salesmart.operators import cooccurrence
from salesmart.operators.components import connected_components
from salesmart.operators.random_walk import compute_pagerank
from salesmart.queries.customers import customer_identity_clusters
from salesmart.queries.sales import product_flow_rank
from salesmart.scratch import create_inline_table
from salesmart.sources.dataset import Dataset
from tests.helpers import rows_of, collect_column


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_visit_shares(edge_weights):
    nodes = sorted({node for edge in edge_weights for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edge_weights.items():
        weights[node_index[target], node_index[source]] = weight
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0).clip(1),
        np.ones(len(nodes)),
    )
    return nodes, weights, scores / scores.sum()


def assert_visit_shares(result, edge_weights):
    nodes, weights, expected_scores = reference_visit_shares(edge_weights)
    rows = rows_of(result)
    assert [row[:3] for row in rows] == list(
        zip(nodes, weights.sum(axis=1), weights.sum(axis=0), strict=True)
    )
    np.testing.assert_allclose([row[3] for row in rows], expected_scores, rtol=1e-4)
    assert sum(row[3] for row in rows) == pytest.approx(1)


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(-50, 250), 300)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 801),
        (801, 802),
        (802, 800),
        (5, 5),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        create_inline_table(spark, edges, "one bigint, other bigint")
    )
    assert rows_of(result) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_identity_clusters_match_all_pairs_comparison(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    accounts = {
        id: {
            (index, text)
            for index, value in enumerate(fields)
            if (text := str(value or "").strip(" ").lower())
        }
        for id, *fields in rows_of(dataset.customers, "id", *MATCH_FIELDS)
    }
    edges = [
        (left, right)
        for left, right in combinations(accounts, 2)
        if len(accounts[left] & accounts[right]) >= 4
    ]
    roots = reference_connected_components(accounts, edges)
    cluster_sizes = Counter(roots.values())
    order_counts = Counter(map(roots.get, collect_column(dataset.sales, "customer_id")))
    assert edges
    assert rows_of(customer_identity_clusters(spark, data_dir)) == [
        (id, root, cluster_sizes[root], order_counts[root])
        for id, root in roots.items()
    ]


def test_pagerank_handles_dangling_and_unreachable_nodes(spark):
    edge_weights = {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 1, ("d", "a"): 2}
    rows = [(*edge, weight) for edge, weight in edge_weights.items()]
    edges = create_inline_table(
        spark, rows, "source string, target string, weight bigint"
    )
    assert_visit_shares(compute_pagerank(edges), edge_weights)


def test_product_flow_rank_matches_exact_pagerank(spark, data_dir):
    sales = (
        Dataset(spark, data_dir)
        .sales.select("customer_id", "sale_time", "id", "product_id")
        .dropna()
    )
    transitions = [
        (prev[3], curr[3])
        for prev, curr in pairwise(rows_of(sales))
        if prev[0] == curr[0]
    ]
    edge_weights = Counter(
        (source, target) for source, target in transitions if source != target
    )
    assert_visit_shares(product_flow_rank(spark, data_dir), edge_weights)


@pytest.mark.parametrize(
    ("mask_bits", "min_shared", "more_wide"),
    [(63, 2, 0), (3, 1, 0), (4, 3, 0), (130, 2, 140)],
)
def test_top_cooccurring_items_are_exact_with_bitmasks_and_tiling(
    spark, monkeypatch, mask_bits, min_shared, more_wide
):
    monkeypatch.setattr(cooccurrence, "TILE_ITEMS", 6)
    monkeypatch.setattr(cooccurrence, "MASK_BITS", mask_bits)
    monkeypatch.setattr(cooccurrence, "MASKS_PER_TILE", 9)
    rng = random.Random(mask_bits)
    basket_sizes = [58, 50, 30, 20, 13, 12, 7, 6, *[1, 2, 3] * 10, *[9] * more_wide]
    baskets = [rng.sample(range(60), size) for size in basket_sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected_by_item = defaultdict(list)
    for (item, other_item), count in sorted(
        pair_counts.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if count >= min_shared and len(expected_by_item[item]) < 4:
            expected_by_item[item].append(
                (item, len(expected_by_item[item]) + 1, other_item, count)
            )

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = cooccurrence.get_top_cooccurring_items(
        create_inline_table(spark, basket_items, "basket int, item int"), 4, min_shared
    )
    assert rows_of(result) == sorted(
        row for rows in expected_by_item.values() for row in rows
    )
