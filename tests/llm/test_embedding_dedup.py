"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import embedding_dedup, proximity_graph
from salesmart.llm.embedding_dedup import audit_recall, find_near_duplicate_vectors
from salesmart.llm.queries import embedding_duplicates
from tests.helpers import rows_of
from tests.llm.corpus import sort_rows, get_min_component_ids, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(sizes, noise=0.11):
    """Return clusters of unit vectors of the given sizes. At the default noise, in-cluster cosines straddle 0.98."""
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(len(sizes), 32)), sizes, axis=0) + rng.normal(
        0, noise, (sum(sizes), 32)
    )
    return rng.permutation(points / np.linalg.norm(points, axis=1, keepdims=True))


def test_high_recall_without_extra_links_when_cluster_spans_shards(
    spark, without_broadcasts
):
    points = generate_clustered_vectors([500, 40, *[2] * 250, *[1] * 400])
    points = np.vstack([points, points[:60]])
    labels = np.arange(len(points)) % 2
    is_similar = (points @ points.T >= 0.98) & (labels[:, None] == labels)
    vectors = table(
        spark,
        zip(range(len(points)), points.tolist(), labels.tolist(), strict=True),
        VECTOR_SCHEMA,
    )
    result = find_near_duplicate_vectors(vectors, 0.98, cell_size=150, shard_size=120)
    ids, n_links, components, is_kept = np.array(rows_of(result)).T
    n_true_links = is_similar.sum(axis=1) - 1
    assert (
        n_links <= n_true_links
    ).all() and n_links.sum() >= 0.98 * n_true_links.sum()
    assert (
        np.mean(components == get_min_component_ids(list(ids), np.argwhere(is_similar)))
        >= 0.99
    )
    assert (is_kept == (ids == components)).all()
    recall = np.mean(n_links[n_true_links > 0] / n_true_links[n_true_links > 0])
    assert (
        audit_recall(vectors, result, 0.98, audited=len(points))
        == pytest.approx(recall)
        and recall >= 0.95
    )
    assert audit_recall(vectors, vectors.withColumn("n_links", F.lit(0)), 0.98) == 0


@pytest.mark.parametrize(("noise", "is_tight"), [(0.02, True), (0.08, False)])
def test_high_recall_when_one_cluster_holds_a_third_of_rows(
    spark, monkeypatch, noise, is_tight
):
    points = generate_clustered_vectors([800, *[2] * 100, *[1] * 1400], noise)
    points = np.vstack([points, points[:30]])
    is_similar = points @ points.T >= 0.98
    n_true_links = is_similar.sum(axis=1) - 1
    search_inputs = []
    build_search_input = embedding_dedup._meetings

    def capture_search_input(members):
        search_inputs.append(build_search_input(members))
        return search_inputs[-1]

    monkeypatch.setattr(embedding_dedup, "_meetings", capture_search_input)
    vectors = table(
        spark,
        [(id, point, 0) for id, point in enumerate(points.tolist())],
        VECTOR_SCHEMA,
    )
    result = find_near_duplicate_vectors(vectors, 0.98, cell_size=100, shard_size=200)
    ids, n_links, components, _ = np.array(rows_of(result)).T
    assert (
        n_links <= n_true_links
    ).all() and n_links.sum() >= 0.995 * n_true_links.sum()
    assert (
        np.mean(
            components
            == get_min_component_ids(
                list(ids), np.argwhere(np.tril(is_similar)).tolist()
            )
        )
        >= 0.99
    )
    if is_tight:
        searched_points = np.array(
            search_inputs[0].select("embedding").toArrow()["embedding"].to_pylist()
        )
        assert (n_links == n_true_links)[n_true_links >= 799].all()
        assert not (searched_points @ points[n_true_links.argmax()] >= 0.98).any()


def test_finds_isolated_pairs_across_many_cells(spark):
    rng = np.random.default_rng(0)
    points, offsets = rng.normal(2, 1, (1500, 64)), rng.normal(size=(1500, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    offsets -= points * np.sum(points * offsets, axis=1, keepdims=True)
    offsets /= np.linalg.norm(offsets, axis=1, keepdims=True)
    points = np.vstack([points, 0.981 * points + np.sqrt(1 - 0.981**2) * offsets])
    vectors = table(
        spark,
        [(id, point, 0) for id, point in enumerate(points.tolist())],
        VECTOR_SCHEMA,
    )
    result = rows_of(find_near_duplicate_vectors(vectors, 0.98, cell_size=40))
    assert sum(n_links for _, n_links, *_ in result) == len(points)
    assert result == [(id, 1, id % 1500, id < 1500) for id in range(len(points))]


def test_exhaustive_search_counts_each_link_once_across_cells_and_shards(spark):
    points = np.random.default_rng(0).normal(2.5, 1, (700, 6))
    points = np.vstack([points, points[:40]])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    is_similar = points @ points.T >= 0.98
    vectors = table(
        spark,
        [(id, point, 0) for id, point in enumerate(points.tolist())],
        VECTOR_SCHEMA,
    )
    result = find_near_duplicate_vectors(
        vectors, 0.98, cell_size=30, shard_size=15, exhaustive=True
    )
    ids, n_links, components, _ = np.array(rows_of(result)).T
    assert (n_links == is_similar.sum(axis=1) - 1).all()
    assert (
        components == get_min_component_ids(list(ids), np.argwhere(is_similar))
    ).all()


def test_falls_back_to_exhaustive_search_when_recall_audit_fails(
    spark, monkeypatch, tmp_path
):
    points = generate_clustered_vectors([2] * 100)
    original_search = embedding_dedup._search

    def drop_approximate_results(members, threshold, exhaustive):
        return original_search(members, threshold, exhaustive).filter(F.lit(exhaustive))

    monkeypatch.setattr(embedding_dedup, "_search", drop_approximate_results)
    vectors = table(
        spark,
        [(id, point, 0) for id, point in enumerate(points.tolist())],
        VECTOR_SCHEMA,
    )
    vectors.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = rows_of(
        embedding_duplicates(spark, str(tmp_path)),
        "vec_id",
        "n_links",
        "audited_recall",
    )
    assert actual == [
        (id, n_matches - 1, 1)
        for id, n_matches in enumerate((points @ points.T >= 0.98).sum(axis=1))
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singletons = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 10)]
    singletons += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0, 1.0, 0.0], 1),
    ]
    duplicates = [
        (3, [1.0, 1.0], 1),
        (3, [1.0, 1.0], 1),
        (2, [1e300, 1.1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    expected = [(id, 0, id, True) for id, *_ in singletons] + [
        (id, 3, 2, id == 2) for id, *_ in duplicates
    ]
    assert rows_of(
        find_near_duplicate_vectors(
            table(spark, singletons + duplicates, VECTOR_SCHEMA), 0.98
        )
    ) == sort_rows(expected)


def test_empty_table_has_no_duplicates_and_full_recall(spark):
    result = find_near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA), 0.98)
    assert (
        result.isEmpty()
        and audit_recall(table(spark, [], VECTOR_SCHEMA), result, 0.98) == 1
    )


def test_range_search_from_medoid_finds_neighbours_of_unseen_queries():
    points = generate_clustered_vectors([1] * 1500).astype(np.float32)
    queries = points + np.random.default_rng(1).normal(0, 0.01, points.shape).astype(
        np.float32
    )
    graph = proximity_graph.build_graph(points)
    n_hits = sum(
        np.sum(rows == nodes)
        for rows, nodes in proximity_graph.range_search(points, graph, queries, 0.9)
    )
    assert graph.shape[1] == proximity_graph.MAX_DEGREE and n_hits >= 0.9 * len(points)


def test_robust_prune_drops_occluded_candidate():
    angles = np.array([0, 0.1, 0.2, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = proximity_graph.robust_prune(
        points, np.array([0]), np.array([[2, -1, 3, 1]])
    )
    assert neighbours[neighbours >= 0].tolist() == [1, 3]
