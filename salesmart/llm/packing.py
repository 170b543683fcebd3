"""Pack tokenized documents into as few training sequences as possible, splitting only oversized documents.

Texts are tokenized once. Chunks that fill a whole sequence are never shuffled. The remaining chunk lengths are
hash-partitioned into shards of bounded size, each a representative sample, which ``bin_search`` then packs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from salesmart.llm.batches import Columns, map_groups, map_partitions, slice_batches
from salesmart.llm.bin_search import pack_best_fit_decreasing, improve_packing
from salesmart.llm.documents import materialize_with_row_ids, sanitized_text
from salesmart.llm.subwords import SubwordEncoder

PIECES_PER_SHARD = 20_000


def pack_documents(
    docs: DataFrame,
    encoder: SubwordEncoder,
    capacity: int,
    end_id: int,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.

    Each document is encoded as its subword ids followed by ``end_id``, so a null or empty text has length 1.
    Documents longer than ``capacity`` are split into full-length chunks, except that the first may be shorter.
    ``ids`` holds little-endian uint32 values. Every row is packed, so duplicate rows (e.g. from mixing) produce
    duplicate chunks. Null ids are preserved, and equal-length chunks are assigned in ``doc_id`` hash order.
    """
    chunks = materialize_with_row_ids(chunk_documents(docs, encoder, capacity, end_id))
    short_chunks = chunks.filter(F.col("length") < capacity)
    num_shards = max(1, math.ceil(short_chunks.count() / pieces_per_shard))
    # Shard by row id rather than doc_id so that heavily duplicated rows do not cause skew.
    shard_id = F.pmod(F.xxhash64("row"), F.lit(num_shards))
    sharded = short_chunks.select(
        "row", "length", F.xxhash64("doc_id").alias("draw"), shard_id.alias("shard")
    )
    pack_fn = partial(_pack_shard, capacity=capacity, shards=num_shards)
    assignments = map_groups(
        sharded, ["shard"], pack_fn, "row long, sequence_id long, offset long"
    )
    full_chunk_columns = {
        "sequence_id": 2 * F.col("row"),
        "offset": F.lit(0).cast("long"),
    }
    full_chunks = chunks.filter(F.col("length") == capacity).withColumns(
        full_chunk_columns
    )
    return full_chunks.unionByName(
        short_chunks.join(assignments.hint("shuffle_hash"), "row")
    ).drop("row")


def chunk_documents(
    docs: DataFrame, encoder: SubwordEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into the chunks that ``pack_documents`` assigns to sequences."""
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            rows = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            ends = (
                doc_lengths[rows] - (chunk_counts[rows] - 1 - chunk_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            terminated_ids = np.insert(ids, offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            packed_ids = to_binary_array(terminated_ids, lengths_to_offsets(lengths))
            yield [
                batch["doc_id"].take(rows),
                chunk_indices,
                ends - lengths,
                lengths,
                packed_ids,
            ]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return map_partitions(
        docs.select("doc_id", sanitized_text()), chunk_partition, schema
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    columns = (
        ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
    return (
        chunks.groupBy("sequence_id").agg(sorted_chunks).select("sequence_id", *columns)
    )


def _pack_shard(shard: pa.Table, capacity: int, shards: int) -> Columns:
    """Bin-pack the chunk lengths, then assign each slot to a chunk of that length. These sequences get odd ids."""
    shard = shard.sort_by(
        [("length", "ascending"), ("draw", "ascending"), ("row", "ascending")]
    )
    bins = improve_packing(
        pack_best_fit_decreasing(shard["length"].to_pylist(), capacity), capacity
    )
    counts = np.array([len(items) for items in bins])
    bin_indices = np.repeat(np.arange(len(bins)), counts)
    lengths = np.array([length for items in bins for length in items])
    starts = lengths_to_offsets(lengths)[:-1]
    offsets = starts - starts[lengths_to_offsets(counts)[bin_indices]]
    slots = np.argsort(lengths, kind="stable")
    return [
        shard["row"],
        2 * (bin_indices[slots] * shards + shard["shard"][0].as_py()) + 1,
        offsets[slots],
    ]
