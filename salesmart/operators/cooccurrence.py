"""Top co-occurring items for each item, ranked by the exact number of shared baskets.

Pair counting is quadratic in basket size. That is fine for a typical basket, but too expensive for a
shared account that contains most of the catalogue, so the widest baskets are never exploded into pairs.
Instead, each item has a bitmask of the wide baskets that contain it, and the number shared by two items
is the number of bits set in both masks. All other baskets are counted in tiles of bounded size, with
partial aggregation before the shuffle. The bitmask search only runs for items whose top N could still change.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import count_or_zero
from salesmart.operators.lookup import Lookup
from salesmart.operators.rows import repartition_for_explode, union_all, value_counts
from salesmart.scratch import materialize, materialize_to_parquet

# Baskets with more items than this are encoded in the bitmask, or split into tiles once the mask is full.
TILE_ITEMS = 100
MASK_BITS = 1024
WORD_BITS = 64
MASKS_PER_TILE = 1000


def get_top_cooccurring_items(
    basket_items: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Return each item's top ``count`` co-occurring items as ``item``, ``position``, ``other`` and ``shared``.

    Pairs must share at least ``min_shared`` baskets and are ranked by ``shared`` descending, then by ``other``.
    The input must contain distinct (``basket``, ``item``) rows and is scanned several times.
    """
    large_baskets = materialize(_find_large_baskets(basket_items))
    wide_basket_ids = [
        row.basket
        for row in large_baskets.orderBy(F.desc("row_count"), "basket")
        .limit(MASK_BITS)
        .collect()
    ]
    if not wide_basket_ids:
        return _select_top_candidates(
            _symmetrize_pairs(_count_cooccurrences(basket_items, large_baskets)),
            "item",
            count,
            min_shared,
        )

    is_wide = F.col("basket").isin(wide_basket_ids)
    num_words = math.ceil(len(wide_basket_ids) / WORD_BITS)
    masks = materialize(
        _build_basket_bitmasks(basket_items.filter(is_wide), wide_basket_ids, num_words)
    )
    pair_counts = _add_wide_basket_counts(
        _count_cooccurrences(basket_items.filter(~is_wide), large_baskets),
        masks,
        num_words,
    )
    initial_top_pairs = materialize_to_parquet(
        _select_top_candidates(
            _symmetrize_pairs(pair_counts), "item", count, min_shared
        )
    )
    cutoffs = masks.join(
        initial_top_pairs.filter(F.col("position") == count), "item", "left"
    )
    query_items = cutoffs.filter(
        _count_common_bits("mask", "mask", num_words)
        >= F.coalesce("shared", F.lit(min_shared))
    )
    bitmask_top_pairs = _get_top_pairs_by_bitmask(
        materialize(query_items.select(masks.columns)),
        masks,
        num_words,
        count,
        min_shared,
    )
    candidates = union_all(initial_top_pairs.drop("position"), bitmask_top_pairs)
    return _select_top_candidates(
        candidates.groupBy("item", "other").agg(F.max("shared").alias("shared")),
        "item",
        count,
        min_shared,
    )


def _build_basket_bitmasks(
    basket_items: DataFrame, basket_ids: list, num_words: int
) -> DataFrame:
    """Build each item's ``mask``: an array of words where bit ``i`` is set if ``basket_ids[i]`` contains the item."""
    indexed = basket_items.withColumn(
        "place", (F.array_position(F.lit(basket_ids), F.col("basket")) - 1).cast("int")
    )
    bit_expr = f"shiftleft(1L, place % {WORD_BITS})"
    word_exprs = (
        f"bit_or(if(place div {WORD_BITS} = {word}, {bit_expr}, 0))"
        for word in range(num_words)
    )
    return indexed.groupBy("item").agg(F.array(*map(F.expr, word_exprs)).alias("mask"))


def _add_wide_basket_counts(
    pair_counts: DataFrame, masks: DataFrame, num_words: int
) -> DataFrame:
    """Add the number of shared wide baskets to each pair already counted in the other baskets."""
    with_masks = Lookup(masks.toDF("other", "other_mask"), "other").attach(
        Lookup(masks, "item").attach(pair_counts)
    )
    shared = F.col("shared") + count_or_zero(
        _count_common_bits("mask", "other_mask", num_words)
    )
    return with_masks.select("item", "other", shared.alias("shared"))


def _get_top_pairs_by_bitmask(
    query_items: DataFrame,
    masks: DataFrame,
    num_words: int,
    count: int,
    min_shared: int,
) -> DataFrame:
    """Return the top pairs for ``query_items``, counting wide baskets only.

    This is the only source of pairs that share no other basket. Items with equal masks are interchangeable,
    so masks are compared instead of items, with one extra candidate kept to allow for the self-match.
    Masks are compared once regardless of how many baskets they share, and each tile is pruned before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("mask").orderBy("item"))
    representatives = masks.filter(
        _count_common_bits("mask", "mask", num_words) >= min_shared
    ).withColumn("place", row_number)
    representatives = (
        representatives.filter(F.col("place") <= count + 1)
        .select("item", "mask")
        .toDF("other", "other_mask")
    )
    query_masks = materialize(query_items.select("mask").distinct())
    candidate_masks = materialize(representatives)
    num_row_tiles, num_column_tiles = (
        max(1, math.ceil(df.count() / MASKS_PER_TILE))
        for df in (query_masks, candidate_masks)
    )
    tile_pairs = _replicate_across_tiles(
        query_masks, "row", num_row_tiles, "column", num_column_tiles
    ).join(
        _replicate_across_tiles(
            candidate_masks, "column", num_column_tiles, "row", num_row_tiles
        ).hint("shuffle_hash"),
        ["row", "column"],
    )
    candidates = tile_pairs.select(F.inline("in_row"), "in_column").select(
        "mask", F.inline("in_column")
    )
    candidates = candidates.withColumn(
        "shared", _count_common_bits("mask", "other_mask", num_words)
    )
    top_by_mask = Lookup(
        materialize(_select_top_candidates(candidates, "mask", count + 1, min_shared)),
        "mask",
    )
    return (
        top_by_mask.attach_matching(query_items)
        .filter(F.col("item") != F.col("other"))
        .select("item", "other", "shared")
    )


def _replicate_across_tiles(
    df: DataFrame, axis: str, num_tiles: int, other_axis: str, num_other_tiles: int
) -> DataFrame:
    """Hash rows into tiles along ``axis`` and replicate each tile across ``other_axis`` for a block cross join."""
    tile = F.pmod(F.hash(*df.columns), F.lit(num_tiles)).alias(axis)
    tiles = df.groupBy(tile).agg(
        F.collect_list(F.struct(*df.columns)).alias(f"in_{axis}")
    )
    other_tile = F.explode(F.sequence(F.lit(0), F.lit(num_other_tiles - 1)))
    return repartition_for_explode(
        tiles.withColumn(other_axis, other_tile), "row", "column"
    )


def _find_large_baskets(basket_items: DataFrame) -> DataFrame:
    return value_counts(basket_items, "basket").filter(F.col("row_count") > TILE_ITEMS)


def _count_cooccurrences(
    basket_items: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Count the ``shared`` baskets for each co-occurring pair, where ``item < other``."""
    tiles = materialize(
        Lookup(large_baskets, "basket")
        .attach(basket_items)
        .withColumn(
            "last_tile", count_or_zero(F.floor(F.col("row_count") / TILE_ITEMS))
        )
        .groupBy(
            "basket",
            "last_tile",
            F.pmod(F.xxhash64("item"), F.col("last_tile") + 1).alias("tile"),
        )
        .agg(F.collect_list("item").alias("items"))
    )
    same_tile_pairs = _explode_tile_pairs(
        repartition_for_explode(tiles, "basket", "tile").withColumn(
            "others", F.col("items")
        )
    )
    left_tiles = tiles.filter(F.col("tile") < F.col("last_tile")).select(
        "basket",
        "tile",
        "items",
        F.explode(F.sequence(F.col("tile") + 1, "last_tile")).alias("other_tile"),
    )
    right_tiles = tiles.filter(F.col("tile") > 0).withColumnsRenamed(
        {"tile": "other_tile", "items": "others"}
    )
    right_tiles = right_tiles.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("other_tile") - 1))
    )
    join_keys = ["basket", "tile", "other_tile"]
    cross_tile_pairs = _explode_tile_pairs(
        repartition_for_explode(left_tiles, *join_keys).join(
            repartition_for_explode(right_tiles, *join_keys).hint("shuffle_hash"),
            join_keys,
        )
    )
    pairs = union_all(
        same_tile_pairs.filter(F.col("item") < F.col("other")), cross_tile_pairs
    )
    return value_counts(
        pairs, F.least("item", "other"), F.greatest("item", "other")
    ).toDF("item", "other", "shared")


def _explode_tile_pairs(tile_pairs: DataFrame) -> DataFrame:
    items = tile_pairs.select(F.explode("items").alias("item"), "others")
    return items.select("item", F.explode("others").alias("other"))


def _symmetrize_pairs(pair_counts: DataFrame) -> DataFrame:
    reversed_pair = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    return pair_counts.select(
        F.inline(F.array(F.struct("item", "other"), reversed_pair)), "shared"
    )


def _count_common_bits(
    mask_column: str, other_mask_column: str, num_words: int
) -> Column:
    bit_counts = (
        F.bit_count(F.col(mask_column)[word].bitwiseAND(F.col(other_mask_column)[word]))
        for word in range(num_words)
    )
    return reduce(add, bit_counts).cast("bigint")


def _select_top_candidates(
    candidates: DataFrame, partition_column: str, count: int, min_shared: int
) -> DataFrame:
    position = F.row_number().over(
        Window.partitionBy(partition_column).orderBy(F.desc("shared"), "other")
    )
    ranked = candidates.filter(F.col("shared") >= min_shared).withColumn(
        "position", position
    )
    return ranked.filter(F.col("position") <= count).select(
        partition_column, "position", "other", "shared"
    )
