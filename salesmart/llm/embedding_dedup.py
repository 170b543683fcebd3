"""Near-duplicate vector detection by cosine similarity, using proximity graphs over overlapping clusters.

1. Deduplicate identical vectors and keep their counts.
2. Assign each vector to the cells of its ``CELLS_PER_VECTOR`` nearest centroids, and split large cells into shards.
3. Build a graph per shard, and merge each vector's adjacency lists across its shards.
4. Search the shards of each vector's cells, and verify the candidates in double precision.
5. Probe each vector's other nearby cells to find links between vectors that share no cell.
6. Return per-vector link counts and a spanning forest from each task, never the pairs themselves.

A vector's primary cell (``home``) is that of its nearest centroid. If two linked vectors have different primary cells,
one lies within half the threshold distance of the hyperplane between those centroids. It probes the other's primary
cell, so partitioning loses no links, regardless of the number of cells. A pair that shares several cells is counted
only in the lowest-numbered one. ``audit_recall`` measures what the graph search misses.

A large cluster of near duplicates gets a single centroid, since splitting it across cells would cut its links. Vectors
within half the threshold angle of a centroid form the cell's core. By the triangle inequality they are all linked, so
their links are counted without a search, and only fringe vectors, which may be within range, search the core's shards.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import proximity_graph
from salesmart.llm.arrays import (
    group_values_by_row,
    union_sets,
    lookup_indices,
    concat_ranges,
)
from salesmart.llm.batches import Columns, map_groups, map_partitions
from salesmart.llm.documents import materialize_with_row_ids
from salesmart.llm.proximity_graph import (
    MAX_BLOCK_ELEMENTS,
    dot_products,
    to_padded_rows,
)
from salesmart.operators.components import connected_components
from salesmart.operators.lookup import Lookup
from salesmart.scratch import materialize_to_parquet

CELLS_PER_VECTOR = 2
SHARD_SIZE = 4096
CELL_SIZE = 1024
MAX_SAMPLE_ELEMENTS = 4_000_000
SAMPLES_PER_CENTROID = 64
KMEANS_ITERATIONS = 5
AUDIT_SAMPLE_SIZE = 1000
MIN_RECALL = 0.9

# Margin below the threshold within which a search keeps expanding, so that it can traverse a cluster's fringe.
SEARCH_SLACK = 0.005

# The zones of a cell, ordered from the centroid outwards. Rounding errors may only move a vector into the fringe.
_CORE, _FRINGE, _OUTER = range(3)
_ROUNDING_TOLERANCE = 1e-9

_Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def find_near_duplicates_with_audit(vectors: DataFrame, threshold: float) -> DataFrame:
    """Run ``find_near_duplicate_vectors`` and add ``audited_recall``. Rerun exhaustively if recall is below ``MIN_RECALL``."""
    for exhaustive in (False, True):
        result = materialize_to_parquet(
            find_near_duplicate_vectors(vectors, threshold, exhaustive=exhaustive)
        )
        recall = audit_recall(vectors, result, threshold)
        if recall >= MIN_RECALL:
            break
    return result.withColumn("audited_recall", F.lit(recall))


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    cell_size: int = CELL_SIZE,
    shard_size: int = SHARD_SIZE,
    exhaustive: bool = False,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``, ``label``) row.

    Vectors are linked if they have the same label and dimension and a cosine similarity of at least ``threshold``.
    A row has no links if its label is null, or its vector is null, empty or zero or has a null or non-finite element.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that id. Duplicate rows are
    linked to each other and each get an output row. A null id identifies a component only if it has no other id.

    Centroids are fitted on a sample of at most ``MAX_SAMPLE_ELEMENTS`` elements; every vector is indexed and searched.
    An ``exhaustive`` search compares all vectors in a cell instead of traversing its graphs, so it misses no links.
    """
    keyed_vectors = materialize_to_parquet(_with_group_and_key(vectors))
    valid_vectors = keyed_vectors.filter(F.col("key").isNotNull())
    dedup_aggs = F.count("*").alias("copies"), F.min("vec_id").alias("id")
    distinct_vectors = materialize_with_row_ids(
        valid_vectors.groupBy("key", "group", "embedding").agg(*dedup_aggs)
    )
    assignments = _with_cell_assignments(distinct_vectors, threshold, cell_size)
    members = _assign_shards(assignments, shard_size)
    intra_cell_links = _search(members, threshold, exhaustive).union(
        _build_core_links(members)
    )
    links = materialize_to_parquet(
        intra_cell_links.union(
            _find_cross_cell_links(assignments, threshold, shard_size)
        )
    )
    roots = connected_components(links.select("row", "root")).withColumnRenamed(
        "node", "row"
    )
    link_counts = links.groupBy("row").agg(F.sum("partners").alias("partners"))
    nodes = distinct_vectors.join(link_counts, "row", "left").join(roots, "row", "left")
    n_links = (F.zeroifnull("partners") + F.col("copies") - 1).alias("n_links")
    nodes = materialize_to_parquet(
        nodes.select("key", "id", n_links, F.coalesce("root", "row").alias("root"))
    )
    component_ids = materialize_to_parquet(
        nodes.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    duplicates = materialize_to_parquet(
        Lookup(component_ids, "root")
        .attach(nodes)
        .filter(F.col("n_links") > 0)
        .drop("root", "id")
    )
    component_id = F.coalesce("component_id", "vec_id")
    return (
        Lookup(duplicates, "key")
        .attach(keyed_vectors.select("vec_id", "key"))
        .select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def audit_recall(
    vectors: DataFrame,
    result: DataFrame,
    threshold: float,
    audited: int = AUDIT_SAMPLE_SIZE,
) -> float:
    """Return the mean link recall of ``result`` over the sampled vectors that have true links, or 1 if none do.

    The ground truth comes from sampling ``audited`` vectors by id hash and comparing them with all rows by brute force.
    """
    valid_vectors = (
        _with_group_and_key(vectors)
        .filter(F.col("key").isNotNull())
        .select("vec_id", "group", "embedding")
    )
    sampled_vectors = valid_vectors.orderBy(F.xxhash64("vec_id")).limit(audited)
    sample = sampled_vectors.join(
        result.groupBy("vec_id").agg(F.max("n_links").alias("found")), "vec_id"
    ).toArrow()
    broadcast_sample = vectors.sparkSession.sparkContext.broadcast(sample)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        groups = broadcast_sample.value["group"].to_numpy()
        matches = np.zeros(len(groups), np.int64)
        for batch in batches:
            for group in np.intersect1d(groups, batch["group"].to_numpy()):
                queries = _to_unit_vectors(
                    broadcast_sample.value["embedding"].filter(groups == group)
                )
                for block in _split_into_blocks(
                    _to_unit_vectors(
                        batch["embedding"].filter(pc.equal(batch["group"], group))
                    ),
                    len(queries),
                ):
                    matches[groups == group] += np.count_nonzero(
                        queries @ block.T >= threshold, axis=1
                    )
        yield [np.arange(len(groups)), matches]

    counts = (
        map_partitions(valid_vectors, count_matches, "query long, matches long")
        .groupBy("query")
        .sum("matches")
    )
    true_links = np.array([matches - 1 for _, matches in sorted(counts.collect())])
    recalls = np.minimum(
        sample["found"].to_numpy()[true_links > 0] / true_links[true_links > 0], 1
    )
    return float(recalls.mean()) if len(recalls) else 1.0


def _with_group_and_key(vectors: DataFrame) -> DataFrame:
    """Add the blocking key ``group`` and the content hash ``key``, which is null for vectors that cannot be linked."""
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    group = F.xxhash64("label", F.size(embedding))
    key = F.struct(
        F.xxhash64(group, embedding).alias("one"),
        F.xxhash64(embedding, group).alias("other"),
    )
    return vectors.select(
        "vec_id", "embedding", group.alias("group"), F.when(is_valid, key).alias("key")
    )


def _to_unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Return the embeddings as matrix rows, L2-normalized and then truncated or zero-padded to ``width``."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), width or 0)))
    indices = np.repeat(np.arange(len(lengths)), lengths), concat_ranges(
        np.zeros_like(lengths), lengths
    )
    matrix[indices] = pc.list_flatten(embeddings).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


def _split_into_blocks(rows: np.ndarray, comparisons_per_row: int) -> list[np.ndarray]:
    return np.array_split(
        rows, 1 + len(rows) * comparisons_per_row // MAX_BLOCK_ELEMENTS
    )


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    count = min(count, len(centroids))
    blocks = _split_into_blocks(unit_vectors, len(centroids))
    return np.vstack(
        [
            np.argpartition(-block @ centroids.T, count - 1, axis=1)[:, :count]
            for block in blocks
        ]
    )


def _fit_centroids(
    distinct_vectors: DataFrame, threshold: float, cell_size: int
) -> np.ndarray:
    """Fit spherical k-means with enough centroids for the largest group, dropping near-duplicate centroids."""
    group_stats = distinct_vectors.groupBy("group").agg(
        F.count("*").alias("size"), F.max(F.size("embedding")).alias("width")
    )
    max_group_size, width = group_stats.agg(F.max("size"), F.max("width")).first()
    if (max_group_size or 0) <= cell_size:
        return np.ones((1, 1))
    num_centroids = math.ceil(CELLS_PER_VECTOR * max_group_size / cell_size)
    sample_size = max(
        1, min(num_centroids * SAMPLES_PER_CENTROID, MAX_SAMPLE_ELEMENTS // width)
    )
    sample = _to_unit_vectors(
        distinct_vectors.orderBy("key")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    centroids = sample[:num_centroids].copy()
    for _ in range(KMEANS_ITERATIONS):
        np.add.at(
            centroids, _find_nearest_centroids(sample, centroids, 1)[:, 0], sample
        )
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        centroids = _deduplicate_centroids(centroids, threshold)
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    indices = np.arange(len(centroids))
    blocks = _split_into_blocks(indices, len(centroids))
    duplicate_masks = [
        (
            (centroids[block] @ centroids.T >= threshold) & (indices < block[:, None])
        ).any(1)
        for block in blocks
    ]
    return centroids[~np.concatenate(duplicate_masks)]


def _assign_cells_and_zones(
    unit_vectors: np.ndarray, centroids: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's cells and its zone in each. A core vector lists the same cell ``CELLS_PER_VECTOR`` times."""
    cells = _find_nearest_centroids(unit_vectors, centroids, CELLS_PER_VECTOR)
    angle = math.acos(np.clip(threshold, -1, 1))
    cosines = np.einsum("ij,ikj->ik", unit_vectors, centroids[cells])
    zones = np.where(
        cosines >= math.cos(min(1.5 * angle, math.pi)) - _ROUNDING_TOLERANCE,
        _FRINGE,
        _OUTER,
    )
    core_indices = np.flatnonzero(
        cosines.max(axis=1) >= math.cos(angle / 2) + _ROUNDING_TOLERANCE
    )
    cells[core_indices], zones[core_indices] = (
        cells[core_indices, cosines[core_indices].argmax(axis=1), None],
        _CORE,
    )
    return cells, zones


def _assign_primary_and_probe_cells(
    unit_vectors: np.ndarray, cells: np.ndarray, centroids: np.ndarray, threshold: float
) -> tuple[np.ndarray, pa.Array]:
    """Return each vector's primary cell and probe cells.

    A vector probes a cell it is not assigned to if it lies within half the threshold distance of the boundary
    between that cell and its primary cell.
    """
    cosines = unit_vectors @ centroids.T
    row_indices = np.arange(len(unit_vectors))
    primary_cells = cells[
        row_indices, cosines[row_indices[:, None], cells].argmax(axis=1)
    ]
    # The distance to a boundary is the difference of the two cosines divided by the distance between the two centroids.
    margins = np.sqrt(
        np.maximum((1 - threshold) * (1 - centroids[primary_cells] @ centroids.T), 0)
    )
    is_probed = (
        cosines[row_indices, primary_cells, None] - cosines
        <= margins + _ROUNDING_TOLERANCE
    )
    is_probed[row_indices[:, None], cells] = False
    probe_rows, probe_cells = np.nonzero(is_probed)
    return primary_cells, group_values_by_row(
        probe_cells.astype(np.int32), probe_rows, len(unit_vectors)
    )


def _with_cell_assignments(
    distinct_vectors: DataFrame, threshold: float, cell_size: int
) -> DataFrame:
    """Add each vector's ``cells``, its ``zones`` in them, its primary cell (``home``) and its probe cells (``probes``)."""
    broadcast_centroids = distinct_vectors.sparkSession.sparkContext.broadcast(
        _fit_centroids(distinct_vectors, threshold, cell_size)
    )
    vectors = distinct_vectors.select(
        "row", "group", "copies", "embedding", F.col("key.one").alias("draw")
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        centroids = broadcast_centroids.value
        chunk_size = max(1, MAX_BLOCK_ELEMENTS // len(centroids))
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            unit_vectors = _to_unit_vectors(chunk["embedding"], centroids.shape[1])
            cells, zones = _assign_cells_and_zones(unit_vectors, centroids, threshold)
            primary_cells, probe_cells = _assign_primary_and_probe_cells(
                unit_vectors, cells, centroids, threshold
            )
            yield [
                *chunk.columns,
                cells.tolist(),
                zones.tolist(),
                probe_cells,
                primary_cells,
            ]

    array_columns = dict.fromkeys(
        ["cells", "zones", "probes"], F.lit(None).cast("array<int>")
    )
    return materialize_to_parquet(
        map_partitions(
            vectors,
            assign_cells,
            vectors.withColumns(
                array_columns | {"home": F.lit(None).cast("int")}
            ).schema,
        )
    )


def _assign_shards(assignments: DataFrame, shard_size: int) -> DataFrame:
    """Return one row per vector and ``cell``, with its ``zone``, its ``shard`` and the core's size and minimum row id.

    A cell's shards are numbered zone by zone. ``firsts`` holds each zone's start offset, followed by the end offset.
    """
    members = assignments.drop("probes", "home")
    members = members.select(
        "*",
        F.inline(F.array_distinct(F.arrays_zip("cells", "zones"))).alias(
            "cell", "zone"
        ),
    )
    zone = F.col("zone")
    shard_counts = (
        F.ceil(F.count_if(zone == zone_id) / shard_size)
        for zone_id in (_CORE, _FRINGE, _OUTER)
    )
    cell_stats = members.groupBy("group", "cell").agg(
        F.array(F.lit(0), *accumulate(shard_counts)).alias("firsts"),
        F.sum(F.when(zone == _CORE, F.col("copies"))).alias("core_copies"),
        F.min(F.when(zone == _CORE, F.col("row"))).alias("core_row"),
    )
    start_shard = F.get("firsts", zone)
    end_shard = F.get("firsts", zone + 1)
    members_with_stats = Lookup(
        materialize_to_parquet(cell_stats), "group", "cell"
    ).attach(members.drop("zones"))
    return members_with_stats.withColumn(
        "shard", start_shard + F.pmod("draw", end_shard - start_shard)
    )


def _build_core_links(members: DataFrame) -> DataFrame:
    """Build the links within each core without searching, since all vectors in a core are linked to each other."""
    link_count = (F.col("core_copies") - F.col("copies")).alias("partners")
    return members.filter(F.col("zone") == _CORE).select(
        "row", F.col("core_row").alias("root"), link_count
    )


def _meetings(members: DataFrame) -> DataFrame:
    """Replicate each member for every shard paired with its own. Core shards pair only with their cell's fringe shards."""
    zone = F.col("zone")
    start_shard = F.get("firsts", F.when(zone == _FRINGE, _CORE).otherwise(_FRINGE))
    end_shard = F.get("firsts", F.when(zone == _CORE, _FRINGE).otherwise(_OUTER) + 1)
    paired = members.withColumn(
        "other",
        F.explode(
            F.when(start_shard < end_shard, F.sequence(start_shard, end_shard - 1))
        ),
    )
    return paired.withColumns(
        {
            "searched": F.least("shard", "other"),
            "searching": F.greatest("shard", "other"),
        }
    )


def _search(members: DataFrame, threshold: float, exhaustive: bool) -> DataFrame:
    """Find links within cells, one task per shard pair. Each shard is queried by paired shards with an equal or higher id."""
    adjacency_lists = map_groups(
        members,
        ["group", "cell", "shard"],
        _build_shard_graph,
        "row long, neighbours array<long>",
    )
    merged_adjacency = adjacency_lists.groupBy("row").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )
    tasks = _meetings(members if exhaustive else members.join(merged_adjacency, "row"))
    search = partial(_search_shard, threshold=threshold, exhaustive=exhaustive)
    return map_groups(
        tasks,
        ["group", "cell", "searched", "searching"],
        search,
        "row long, root long, partners long",
    )


def _find_cross_cell_links(
    assignments: DataFrame, threshold: float, shard_size: int
) -> DataFrame:
    """Find links between vectors that share no cell by pairing each of a cell's probe shards with each of its primary shards."""
    is_probe = F.col("probing")
    primary_members = assignments.withColumns(
        {"cell": F.col("home"), "probing": F.lit(False)}
    )
    probe_members = (
        assignments.withColumn("cell", F.explode("probes"))
        .withColumn("probing", F.lit(True))
        .drop("probes")
    )
    members = primary_members.unionByName(probe_members, allowMissingColumns=True).drop(
        "zones"
    )
    shard_counts = F.array(
        *(F.ceil(F.count_if(side) / shard_size) for side in (~is_probe, is_probe))
    ).alias("shards")
    members_with_counts = Lookup(
        materialize_to_parquet(members.groupBy("group", "cell").agg(shard_counts)),
        "group",
        "cell",
    ).attach(members)
    shard_id = F.pmod("draw", F.get("shards", is_probe.cast("int")))
    num_other_shards = F.get("shards", (~is_probe).cast("int"))
    paired = members_with_counts.withColumn(
        "other",
        F.explode(
            F.when(num_other_shards > 0, F.sequence(F.lit(0), num_other_shards - 1))
        ),
    )
    target_shard, query_shard = (
        F.when(side, shard_id).otherwise(F.col("other"))
        for side in (~is_probe, is_probe)
    )
    tasks = paired.withColumns(
        {"searched": target_shard, "searching": query_shard}
    ).drop("draw", "shards", "other")
    probe = partial(_probe_shard, threshold=threshold)
    return map_groups(
        tasks,
        ["group", "cell", "searched", "searching"],
        probe,
        "row long, root long, partners long",
    )


def _probe_shard(task: pa.Table, threshold: float) -> Columns:
    """Link probe vectors to a primary shard. Vectors that probe each other's primary cells count only in the lower cell."""
    task = task.sort_by("probing")
    size = len(task) - pc.sum(task["probing"]).as_py()
    primary_cells = task["home"].to_numpy()
    cells = pc.list_flatten(task["cells"]).to_numpy().reshape(len(task), -1)
    probe_cells = task["probes"].combine_chunks()
    probe_keys = (
        pc.list_parent_indices(probe_cells).to_numpy() << 32
        | pc.list_flatten(probe_cells).to_numpy()
    )

    def should_count_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        has_shared_cell = (cells[left, :, None] == cells[right, None, :]).any(
            axis=(1, 2)
        )
        return ~has_shared_cell & ~(
            (primary_cells[left] < primary_cells[right])
            & np.isin(right << 32 | primary_cells[left], probe_keys)
        )

    return _aggregate_links(
        task,
        _find_pairs_brute_force(
            _to_unit_vectors(task["embedding"]), size, size, threshold
        ),
        should_count_pair,
    )


def _build_shard_graph(shard: pa.Table) -> Columns:
    shard = shard.sort_by("draw")
    graph = proximity_graph.build_graph(
        _to_unit_vectors(shard["embedding"]).astype(np.float32)
    )
    neighbours = shard["row"].to_numpy()[graph[graph >= 0]]
    return [
        shard["row"],
        group_values_by_row(neighbours, np.nonzero(graph >= 0)[0], len(graph)),
    ]


def _search_shard(task: pa.Table, threshold: float, exhaustive: bool) -> Columns:
    task = task.sort_by([("shard", "ascending"), ("draw", "ascending")])
    cells = pc.list_flatten(task["cells"]).to_numpy().reshape(len(task), -1)

    def should_count_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_shared_cell = (cells[left, :, None] == cells[right, None, :]).any(axis=2)
        return ~(is_shared_cell & (cells[left] < task["cell"][0].as_py())).any(axis=1)

    return _aggregate_links(
        task, _find_verified_pairs(task, threshold, exhaustive), should_count_pair
    )


def _aggregate_links(
    task: pa.Table,
    pairs: _Pairs,
    should_count_pair: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Columns:
    """Return each linked vector's row id, union-find root and link count within this task."""
    row_ids = task["row"].to_numpy()
    copies = task["copies"].to_numpy()
    roots = np.arange(len(row_ids))
    link_counts = np.zeros(len(row_ids), np.int64)
    for left, right in pairs:
        mask = should_count_pair(left, right)
        left, right = left[mask], right[mask]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_sets(roots, left, right)
    return [
        row_ids[link_counts > 0],
        row_ids[roots[link_counts > 0]],
        link_counts[link_counts > 0],
    ]


def _find_pairs_brute_force(
    unit_vectors: np.ndarray, size: int, query_start: int, threshold: float
) -> _Pairs:
    """Yield all links from indices at or after ``query_start`` to earlier indices below ``size``, in bounded blocks."""
    for block in _split_into_blocks(np.arange(query_start, len(unit_vectors)), size):
        queries, nodes = np.nonzero(
            unit_vectors[block] @ unit_vectors[:size].T >= threshold
        )
        is_earlier = nodes < block[queries]
        yield block[queries[is_earlier]], nodes[is_earlier]


def _find_verified_pairs(task: pa.Table, threshold: float, exhaustive: bool) -> _Pairs:
    """Yield each linked index pair once, in bounded blocks. The target shard's rows must come first in ``task``."""
    size = pc.sum(pc.equal(task["shard"], task["searched"])).as_py()
    if not size:
        return
    is_self_join = task["searched"][0] == task["searching"][0]
    unit_vectors = _to_unit_vectors(task["embedding"])
    query_start = 0 if is_self_join else size
    if exhaustive:
        yield from _find_pairs_brute_force(unit_vectors, size, query_start, threshold)
        return
    points = unit_vectors.astype(np.float32)
    graph = _build_local_graph(task.slice(0, size))
    min_similarity = threshold - SEARCH_SLACK
    is_linked = np.zeros((len(unit_vectors) - query_start, size), bool)
    for queries, nodes in proximity_graph.range_search(
        points[:size], graph, points[query_start:], min_similarity, is_self_join
    ):
        is_linked[queries, nodes] = (
            dot_products(unit_vectors, queries + query_start, unit_vectors, nodes)
            >= threshold
        )
    if is_self_join:
        is_linked = np.tril(is_linked | is_linked.T, -1)
    for block in _split_into_blocks(np.arange(len(is_linked)), size):
        queries, nodes = np.nonzero(is_linked[block])
        yield block[queries] + query_start, nodes


def _build_local_graph(shard: pa.Table) -> np.ndarray:
    """Return the merged adjacency lists, restricted to edges within the shard."""
    targets = lookup_indices(
        pc.list_flatten(shard["neighbours"]), shard["row"].combine_chunks()
    )
    sources = pc.list_parent_indices(shard["neighbours"]).to_numpy()
    return -np.sort(
        -to_padded_rows(sources[targets >= 0], targets[targets >= 0], len(shard))
    )
