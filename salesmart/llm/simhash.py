"""Near-duplicate detection using SimHash fingerprints and exact search over sharded BK-trees.

Identical fingerprints are deduplicated first. Two fingerprints within Hamming distance ``radius`` must match
on at least one of any ``radius + 1`` disjoint bit groups, so each is assigned to one bucket per group. Oversized
buckets are split recursively on the bits that vary within them. This bounds tree size without missing any pair.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesmart.llm import bk_trees
from salesmart.llm.arrays import union_sets
from salesmart.llm.batches import Columns, map_groups, map_partitions, map_column_slices
from salesmart.llm.bk_trees import FINGERPRINT_BITS, BKForest
from salesmart.llm.documents import (
    document_join_key,
    select_one_row_per_key,
    sanitized_text,
    wrap_documents,
)
from salesmart.operators.components import connected_components
from salesmart.operators.lookup import Lookup, broadcast_if_small
from salesmart.operators.rows import repartition_for_explode, union_all
from salesmart.scratch import materialize_to_parquet

HASH_SEED = 42
TREE_SIZE = 8192
SHARD_SIZE = 50_000
PROBE_BLOCKS = 4
SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingle hashes, after ASCII lowercasing."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return the ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id`` for each row of ``docs``.

    The component id is the smallest id reachable through fingerprints within Hamming distance ``radius``.
    A text shorter than a shingle is treated as a single shingle. Null texts and texts without words have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved, and ``component_id`` is null
    only if every id in the component is null.
    """
    if not 0 <= radius < FINGERPRINT_BITS or tree_size < 2**radius:
        raise ValueError(
            f"the radius must be below {FINGERPRINT_BITS}, and a tree must hold 2 ** radius fingerprints"
        )

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        return [
            [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
        ]

    doc_fingerprints = materialize_to_parquet(
        map_column_slices(
            docs.select("doc_id", sanitized_text()),
            compute_fingerprints,
            "fingerprint long",
        )
    )
    distinct_fingerprints = materialize_to_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_spanning_links(distinct_fingerprints, radius, tree_size)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = materialize_to_parquet(with_roots)
    component_ids = materialize_to_parquet(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    components = materialize_to_parquet(
        Lookup(component_ids, "root")
        .attach(with_roots)
        .select("fingerprint", "component_id")
    )
    return (
        Lookup(components, "fingerprint")
        .attach(doc_fingerprints)
        .select("doc_id", "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return the row with the smallest id (nulls first) from each near-duplicate group in ``docs``, unchanged."""
    join_key = document_join_key("text")
    groups = find_near_duplicate_groups(
        docs.withColumn("doc_id", join_key), shingle_words, radius
    )
    canonical_keys = (
        groups.filter(F.col("doc_id") == F.col("component_id"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
    )
    return select_one_row_per_key(
        wrap_documents(docs, join_key), materialize_to_parquet(canonical_keys)
    ).select("document.*")


def find_spanning_links(
    distinct_fingerprints: DataFrame, radius: int, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return ``fingerprint`` pairs that produce the same connected components as all pairs within ``radius``.

    Each shard's trees are built once and joined to the probe blocks that search them. The trees are broadcast if
    their total size is below the session's threshold; otherwise a shuffle join on the shard is used.
    """
    bucketed = _assign_buckets(distinct_fingerprints, radius, tree_size)
    num_shards = max(1, math.ceil(bucketed.count() / SHARD_SIZE))
    bucketed = bucketed.withColumn("shard", F.pmod("bucket", F.lit(num_shards)))
    forest_schema = ", ".join(f"{name} binary" for name in BKForest._fields)
    forests = materialize_to_parquet(
        map_groups(
            bucketed, ["shard"], _build_shard_forest, f"shard long, {forest_schema}"
        )
    )
    probes = repartition_for_explode(
        bucketed.withColumn(
            "block", F.pmod(F.hash("fingerprint"), F.lit(PROBE_BLOCKS))
        ),
        "shard",
        "block",
    )
    probe_blocks = probes.groupBy("shard", "block").agg(
        F.collect_list(F.struct("bucket", "fingerprint")).alias("probes")
    )
    search_inputs = probe_blocks.join(broadcast_if_small(forests), "shard")
    return materialize_to_parquet(
        map_partitions(
            search_inputs,
            partial(_search_blocks, radius=radius),
            "one long, other long",
        )
    )


def _assign_buckets(
    distinct_fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most ``tree_size`` rows so every pair within ``radius`` shares a bucket."""
    initial_masks = (
        distinct_fingerprints.sparkSession.range(1)
        .select(_split_bit_masks("-1L", radius))
        .first()[0]
    )
    pending = distinct_fingerprints.select(
        F.lit(0).alias("bucket"),
        "fingerprint",
        F.lit(initial_masks).alias("bit_groups"),
    )
    finalized = []
    while True:
        exploded = pending.select(
            "bucket", "fingerprint", F.explode("bit_groups").alias("bits")
        )
        bucket = F.xxhash64(
            "bucket", "bits", F.col("fingerprint").bitwiseAND(F.col("bits"))
        )
        bucketed = exploded.select(bucket.alias("bucket"), "fingerprint")
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = bucketed.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_buckets = materialize_to_parquet(
            bucket_stats.filter(F.col("size") > tree_size).select(
                "bucket", _split_bit_masks("varying", radius)
            )
        )
        if oversized_buckets.isEmpty():
            return union_all(*finalized, bucketed)
        with_masks = materialize_to_parquet(
            Lookup(oversized_buckets, "bucket").attach(bucketed)
        )
        finalized.append(
            with_masks.filter(F.col("bit_groups").isNull()).drop("bit_groups")
        )
        pending = with_masks.filter(F.col("bit_groups").isNotNull())


def _split_bit_masks(bits_sql: str, radius: int) -> Column:
    """Distribute the set bits of a SQL expression round-robin across ``radius + 1`` masks."""
    positions_sql = f"filter(sequence(0, {FINGERPRINT_BITS - 1}), place -> getbit({bits_sql}, place) = 1)"
    mask_positions_sql = (
        f"filter({positions_sql}, (place, turn) -> turn % {radius + 1} = hand)"
    )
    mask_sql = f"aggregate({mask_positions_sql}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    return F.expr(f"transform(sequence(0, {radius}), hand -> {mask_sql})").alias(
        "bit_groups"
    )


def _build_shard_forest(shard: pa.Table) -> Columns:
    forest = bk_trees.build_forest(
        shard["bucket"].to_numpy(), shard["fingerprint"].to_numpy()
    )
    return [shard["shard"][:1], *([array.tobytes()] for array in forest)]


def _search_blocks(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Columns]:
    """Search each block's trees, merging matches locally with union-find to emit at most one edge per node."""
    for batch in batches:
        for row in range(batch.num_rows):
            forest = BKForest(
                *(
                    np.frombuffer(batch[name][row].as_py(), np.int64)
                    for name in BKForest._fields
                )
            )
            buckets, probes = (
                column.to_numpy() for column in batch["probes"][row].values.flatten()
            )
            fingerprints, inverse_indices = np.unique(
                np.concatenate([probes, forest.fingerprints]), return_inverse=True
            )
            roots = np.arange(len(fingerprints))
            for probe_indices, node_indices in bk_trees.search(
                forest, buckets, probes, radius
            ):
                union_sets(
                    roots,
                    inverse_indices[probe_indices],
                    inverse_indices[len(probes) + node_indices],
                )
            is_non_root = roots != np.arange(len(fingerprints))
            yield [fingerprints[is_non_root], fingerprints[roots[is_non_root]]]
