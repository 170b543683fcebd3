"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing.

The method is from Chen and Goodman, "An Empirical Study of Smoothing Techniques" (1998). Byte n-grams need no
vocabulary for any script, and repeat often enough that per-task count tables stay small. Spark aggregates
the counts and estimates the model. No group in those steps exceeds the 256 bytes that can extend an n-gram.

The model scores its own training corpus, so it must avoid memorizing low-quality text. Singleton n-grams
are fully discounted in favor of the lower-order context, and ``fit`` can exclude texts from training.
Each text is scored in ``NUM_SECTIONS`` equal sections to distinguish a single anomalous passage from a text
that is anomalous throughout.

Frequent n-grams are broadcast as sorted hash arrays of bounded size. The rest stay in a table and are
joined, so the scores of training texts do not depend on the broadcast limit.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.arrays import factorize, group_values_by_row, lengths_to_offsets
from salesmart.llm.batches import Columns, map_partitions, slice_batches, sum_by_key
from salesmart.llm.documents import sanitized_text
from salesmart.llm.frequent import find_count_threshold
from salesmart.operators.lookup import Lookup
from salesmart.scratch import materialize_to_parquet

NGRAM_ORDER = 5
NUM_SECTIONS = 16
MAX_BROADCAST_NGRAMS = 2_000_000
SLICE_BYTES = 2 << 20
SCORE_SCHEMA = "symbols long, sections array<double>, deferred array<struct<section int, gram long, estimate double>>"

# Start- and end-of-text markers, using bytes that never occur in UTF-8.
_START, _END = 0xFF, 0xFE
_UNIFORM_PROBABILITY = 1 / 255

RowFilter = Callable[[pa.RecordBatch], np.ndarray]


def language_key() -> Column:
    """Hash the ``lang`` column to a numeric key. Null is treated as a separate language."""
    return F.xxhash64("lang").alias("language")


class NgramArrays(NamedTuple):
    """Sorted n-gram hashes with discounted probabilities, and sorted context hashes with backoff weights.

    ``is_whole`` is true if the arrays contain every n-gram in the model.
    """

    order: int
    is_whole: bool
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    def chances(
        self, language: int, ngrams: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(last byte | context) for each n-gram, and a mask of the n-grams found in the arrays."""
        lower_order_probs = _UNIFORM_PROBABILITY
        if order > 1:
            suffixes, inverse = factorize(
                ngrams % 256 ** (order - 1) + 256 ** (order - 1)
            )
            lower_order_probs = self.chances(language, suffixes, order - 1)[0][inverse]
        discounted_probs = _look_up(
            self.grams, self.shares, _hash_ngrams(language, ngrams), np.nan
        )
        backoffs = _look_up(
            self.contexts, self.backoffs, _hash_ngrams(language, ngrams >> 8), 1.0
        )
        return np.nan_to_num(
            discounted_probs
        ) + backoffs * lower_order_probs, ~np.isnan(discounted_probs)

    def score(self, batch: pa.RecordBatch) -> Columns:
        """Compute ``SCORE_SCHEMA`` columns from ``language`` and ``text``, to be finalized by ``KneserNey.settle``."""
        symbol_counts = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
        totals = np.zeros((batch.num_rows, NUM_SECTIONS))
        deferred = [
            (
                np.empty(0, np.int64),
                np.empty(0, np.int32),
                np.empty(0, np.int64),
                np.empty(0),
            )
        ]
        for language, rows, ngrams in _extract_ngrams_by_language(batch, self.order):
            distinct, inverse = factorize(ngrams)
            probs, is_known = self.chances(language, distinct, self.order)
            is_scored = distinct % 256 != _START
            log_probs = np.log(probs) * is_scored
            bounds = (
                symbol_counts[rows, None] * np.arange(NUM_SECTIONS + 1) // NUM_SECTIONS
            )
            starts = (
                lengths_to_offsets(symbol_counts[rows] + self.order - 1)[:-1, None]
                + bounds[:, :-1]
            ).ravel()
            totals[rows] = np.add.reduceat(log_probs.take(inverse), starts).reshape(
                -1, NUM_SECTIONS
            ) * (np.diff(bounds) > 0)
            if not self.is_whole:
                missing = np.flatnonzero((is_scored & ~is_known).take(inverse))
                text_indices, sections = np.divmod(
                    np.searchsorted(starts, missing, "right") - 1, NUM_SECTIONS
                )
                deferred.append(
                    (
                        rows[text_indices],
                        sections.astype(np.int32),
                        ngrams[missing],
                        log_probs[inverse[missing]],
                    )
                )
        rows, *fields = map(np.concatenate, zip(*deferred))
        entries = pa.StructArray.from_arrays(fields, ["section", "gram", "estimate"])
        sections = group_values_by_row(
            totals.ravel(),
            np.repeat(np.arange(batch.num_rows), NUM_SECTIONS),
            batch.num_rows,
        )
        return [
            symbol_counts,
            sections,
            group_values_by_row(
                entries.take(np.argsort(rows, kind="stable")), rows, batch.num_rows
            ),
        ]


@dataclass(frozen=True)
class KneserNey:
    """A fitted model: the full n-gram table, plus the most frequent n-grams broadcast as ``NgramArrays``."""

    arrays: Broadcast
    entries: DataFrame
    max_broadcast: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = NGRAM_ORDER,
        max_broadcast: int = MAX_BROADCAST_NGRAMS,
        admit: RowFilter | None = None,
    ) -> "KneserNey":
        """Fit one model per ``lang`` on the ``text`` column of ``docs``, optionally filtering rows with ``admit``.

        Each n-gram is encoded as an integer: a leading 1 that marks its length, then its bytes, most recent last.
        """
        if not 1 <= order <= 7:
            raise ValueError("the order must be from 1 to 7")
        return cls._from_counts(_count_ngrams(docs, order, admit), order, max_broadcast)

    def without(self, docs: DataFrame) -> "KneserNey":
        """Return the model refitted without ``docs``, all of which must have been in its training data."""
        order = self.arrays.value.order
        counts = self.entries.filter(F.col("length") == order).select(
            "language", "gram", "count"
        )
        negated_counts = _count_ngrams(docs, order, None).withColumn(
            "count", -F.col("count")
        )
        return self._from_counts(
            counts.union(negated_counts), order, self.max_broadcast
        )

    @classmethod
    def _from_counts(
        cls, counts: DataFrame, order: int, max_broadcast: int
    ) -> "KneserNey":
        top_order_counts = (
            counts.groupBy("language", "gram")
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") > 0)
        )
        entries = materialize_to_parquet(
            _estimate_discounted_probabilities(
                materialize_to_parquet(_count_all_orders(top_order_counts, order))
            )
        )
        min_count = find_count_threshold(entries, max_broadcast)
        frequent = entries.filter(F.col("count") >= min_count)
        contexts = frequent.groupBy("language", F.shiftright("gram", 8)).agg(
            F.max("backoff")
        )
        tables = (
            *_sort_by_hash(frequent.select("language", "gram", "share")),
            *_sort_by_hash(contexts),
        )
        arrays = counts.sparkSession.sparkContext.broadcast(
            NgramArrays(order, min_count == 0, *tables)
        )
        return cls(arrays, entries, max_broadcast)

    def settle(self, scored: DataFrame) -> DataFrame:
        """Finalize materialized scores, which must have a unique ``row`` and a ``language``.

        Adds each text's log probability (``log_chance``) and the standard ``error`` of its per-symbol mean,
        estimated across sections.
        """
        symbol_count, zero = F.col("symbols"), F.lit(0.0)

        def squared_residual(total: Column, section: Column) -> Column:
            size = F.floor(symbol_count * (section + 1) / NUM_SECTIONS) - F.floor(
                symbol_count * section / NUM_SECTIONS
            )
            return (total - F.col("log_chance") * size / symbol_count) ** 2

        with_totals = self._corrected(scored).withColumn(
            "log_chance", F.aggregate("sections", zero, _add)
        )
        sum_squares = F.aggregate(F.transform("sections", squared_residual), zero, _add)
        return with_totals.withColumn(
            "error",
            F.sqrt(sum_squares * NUM_SECTIONS / (NUM_SECTIONS - 1)) / symbol_count,
        ).drop("sections")

    def _corrected(self, scored: DataFrame) -> DataFrame:
        """Correct the ``sections`` scores by looking up deferred n-grams in the full table."""
        if self.arrays.value.is_whole:
            return scored.drop("deferred")
        occurrences = scored.select("row", "language", F.inline("deferred"))
        probs = _interpolate_probabilities(
            occurrences.select("language", "gram").distinct(),
            self.entries,
            self.arrays.value.order,
        )
        matched = Lookup(
            materialize_to_parquet(probs), "language", "gram"
        ).attach_matching(occurrences)
        delta = F.log("chance") - F.col("estimate")
        deltas = F.array(
            *(
                F.sum(F.when(F.col("section") == section, delta))
                for section in range(NUM_SECTIONS)
            )
        )
        joined = scored.drop("deferred").join(
            matched.groupBy("row").agg(deltas.alias("changes")), "row", "left"
        )
        sections = F.zip_with(
            "sections", F.coalesce("changes", F.array(F.lit(0.0))), _add
        )
        return joined.withColumn("sections", sections).drop("changes")


def _add(total: Column, value: Column) -> Column:
    return total + F.zeroifnull(value)


def _extract_ngrams_by_language(
    batch: pa.RecordBatch, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(language, row indices, n-grams)`` per language. N-grams spanning two texts end in a start marker."""
    languages = batch["language"].to_numpy()
    start_padding = bytes([_START]) * (order - 1)
    end_marker = bytes([_END])
    for language in np.unique(languages):
        rows = np.flatnonzero(languages == language)
        texts = batch["text"].take(rows).cast(pa.binary()).to_pylist()
        data = (
            start_padding
            + (end_marker + start_padding).join(texts)
            + end_marker
            + bytes(8 - order)
        )
        ngrams = np.ndarray(len(data) - 7, ">u8", data, strides=1) >> 8 * (8 - order)
        ngrams |= 256**order
        yield language, rows, ngrams.view(np.int64)


def _count_ngrams(docs: DataFrame, order: int, admit: RowFilter | None) -> DataFrame:
    texts = docs.select(language_key(), sanitized_text())
    return map_partitions(
        texts,
        partial(_count_partition_ngrams, order=order, admit=admit),
        "language long, gram long, count long",
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, admit: RowFilter | None
) -> Iterator[Columns]:
    def iter_count_tables() -> Iterator[pa.Table]:
        for batch in slice_batches(batches, slice_bytes=SLICE_BYTES):
            for language, _, ngrams in _extract_ngrams_by_language(
                batch.filter(admit(batch)) if admit else batch, order
            ):
                distinct, counts = pc.value_counts(ngrams).flatten()
                table = pa.table(
                    {
                        "language": np.full(len(distinct), language),
                        "gram": distinct,
                        "count": counts,
                    }
                )
                yield table.filter(distinct.to_numpy() % 256 != _START)

    return sum_by_key(iter_count_tables(), keys=["language", "gram"])


def _suffix(length: Column) -> Column:
    length_marker = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * length)
    return F.col("gram") % length_marker + length_marker


def _count_all_orders(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Derive the ``count`` and ``adjusted`` count for n-grams of every ``length``.

    For lower orders, ``adjusted`` is the continuation count: the number of distinct bytes preceding the n-gram.
    """
    length = F.col("length")
    exploded = top_order_counts.withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.lit(order)))
    )
    extended = _suffix(F.least(length + 1, F.lit(order))).alias("gram")
    extensions = exploded.groupBy("language", "length", extended).agg(
        F.sum("count").alias("count")
    )
    adjusted = (
        F.when(length == order, F.sum("count"))
        .otherwise(F.count("*"))
        .alias("adjusted")
    )
    grouped = extensions.groupBy("language", "length", _suffix(length).alias("gram"))
    return grouped.agg(adjusted, F.sum("count").alias("count"))


def _estimate_discounted_probabilities(ngrams: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability (``share``) and the ``backoff`` weight of its context.

    Falls back to half the count when the counts of counts are too sparse to give a discount between 0 and the count.
    """
    count_of_counts = {k: F.count_if(F.col("adjusted") == k) for k in (1, 2, 3, 4)}
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    raw_discounts = {
        k: k
        - (k + 1) * scale * F.try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    }
    valid_discounts = (
        F.when((value > 0) & (value < k), value).otherwise(k / 2)
        for k, value in raw_discounts.items()
    )
    discounts = materialize_to_parquet(
        ngrams.groupBy("language", "length").agg(
            F.array(*valid_discounts).alias("discounts")
        )
    )
    discount_for_count = F.element_at(
        "discounts", F.least("adjusted", F.lit(3)).cast("int")
    )
    discount = F.when(F.col("count") == 1, 1.0).otherwise(discount_for_count)
    context_window = Window.partitionBy("language", F.shiftright("gram", 8))
    total = F.sum("adjusted").over(context_window)
    estimates = {
        "share": (F.col("adjusted") - discount) / total,
        "backoff": F.sum(discount).over(context_window) / total,
    }
    return (
        Lookup(discounts, "language", "length")
        .attach(ngrams)
        .withColumns(estimates)
        .drop("discounts", "adjusted")
    )


def _interpolate_probabilities(
    ngrams: DataFrame, entries: DataFrame, order: int
) -> DataFrame:
    """Interpolate the probability (``chance``) of top-order ``ngrams`` from unigrams up. Supports unseen n-grams."""
    requested = materialize_to_parquet(ngrams)
    probs = None
    for length in range(1, order + 1):
        order_entries = entries.filter(F.col("length") == length).withColumn(
            "context", F.shiftright("gram", 8)
        )
        backoffs = order_entries.groupBy("language", "context").agg(
            F.max("backoff").alias("backoff")
        )
        suffixes = requested.select(
            "language", _suffix(F.lit(length)).alias("gram")
        ).distinct()
        suffixes = suffixes.join(
            order_entries.select("language", "gram", "share"),
            ["language", "gram"],
            "left",
        )
        suffixes = suffixes.withColumn("context", F.shiftright("gram", 8)).join(
            backoffs, ["language", "context"], "left"
        )
        if probs is None:
            suffixes = suffixes.withColumn("chance", F.lit(_UNIFORM_PROBABILITY))
        else:
            lower_order_probs = probs.withColumnRenamed("gram", "suffix")
            suffixes = suffixes.withColumn("suffix", _suffix(F.lit(length - 1))).join(
                lower_order_probs, ["language", "suffix"]
            )
        prob = F.zeroifnull("share") + F.coalesce("backoff", F.lit(1.0)) * F.col(
            "chance"
        )
        probs = suffixes.select("language", "gram", prob.alias("chance"))
    return probs


def _hash_ngrams(languages: np.ndarray | int, ngrams: np.ndarray) -> np.ndarray:
    """XOR n-grams with their language keys, which are already hashes. Collision-free within a language."""
    return languages ^ ngrams


def _sort_by_hash(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    languages, ngrams, values = (column.to_numpy() for column in df.toArrow().columns)
    hashes = _hash_ngrams(languages, ngrams)
    order = np.argsort(hashes)
    return hashes[order], values[order]


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.searchsorted(keys, query_keys) % len(keys)
    return np.where(keys[indices] == query_keys, values[indices], default)
