"""A unigram model with add-one smoothing, used as a baseline for language model scores.

Counts for the most frequent words are broadcast, up to a limit, and only occurrences of the remaining
words are joined to the counts table. The limit does not affect scores.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import group_values_by_row, lookup_indices, split_words
from salesmart.llm.batches import Columns, map_partitions, slice_batches, sum_by_key
from salesmart.llm.documents import sanitized_text
from salesmart.llm.frequent import find_count_threshold
from salesmart.operators.lookup import Lookup
from salesmart.scratch import materialize_to_parquet

MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_WORD_BYTES = 64
SCORE_SCHEMA = "n_tokens long, n_known long, log_counts double, deferred array<string>"

# Words never contain spaces, so a space is a safe end-of-sequence (EOS) token.
_EOS_TOKEN = " "


class WordCounts:
    """Token counts for a corpus: ASCII-lowercased words, plus one EOS token per document."""

    def __init__(self, docs: DataFrame, max_broadcast: int = MAX_BROADCAST_WORDS):
        partial_counts = map_partitions(
            docs.select(sanitized_text()), _count_tokens, "word string, count long"
        )
        counts = materialize_to_parquet(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        eos_count = F.sum(F.when(F.col("word") == _EOS_TOKEN, F.col("count")))
        self.tokens, self.distinct, doc_count = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*"), eos_count
        ).first()
        words = counts.filter(F.col("word") != _EOS_TOKEN)
        is_short = F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES
        is_frequent = is_short & (
            F.col("count")
            >= find_count_threshold(words.filter(is_short), max_broadcast)
        )
        self.frequent = docs.sparkSession.sparkContext.broadcast(
            (words.filter(is_frequent).toArrow(), doc_count or 0)
        )
        self.rare = words.filter(~is_frequent)

    def settle(self, scores: DataFrame, deferred_words: DataFrame) -> DataFrame:
        """Look up each row's deferred words to finalize ``n_known`` and add ``train_tokens`` and ``base_score``."""
        occurrences = deferred_words.select("row", F.explode("deferred").alias("word"))
        matched = Lookup(self.rare, "word").attach_matching(occurrences)
        totals = matched.groupBy("row").agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("logs"),
        )
        log_counts = F.col("log_counts") + F.zeroifnull("logs")
        score_columns = {
            "n_known": F.col("n_known") + F.zeroifnull("known"),
            "train_tokens": F.lit(self.tokens).cast("long"),
            "base_score": log_counts
            - F.col("n_tokens") * F.log10(F.lit(self.tokens + self.distinct + 1)),
        }
        return (
            scores.join(totals, "row", "left")
            .withColumns(score_columns)
            .drop("known", "logs", "log_counts")
        )


def score_frequent(
    texts: pa.Array, frequent_words: pa.Table, eos_count: int
) -> Columns:
    """Compute partial ``SCORE_SCHEMA`` columns from the ``WordCounts.frequent`` value, for ``WordCounts.settle``."""
    words = split_words(pc.ascii_lower(texts))
    indices = lookup_indices(frequent_words["word"], words.distinct)
    counts = np.zeros(len(words.distinct))
    counts[indices[indices >= 0]] = frequent_words["count"].to_numpy()[indices >= 0]
    deferred_indices = np.flatnonzero((counts == 0).take(words.codes))
    doc_lengths = np.bincount(words.rows, minlength=len(texts))
    return [
        doc_lengths + 1,
        doc_lengths
        - np.bincount(words.rows[deferred_indices], minlength=len(texts))
        + (eos_count > 0),
        np.bincount(words.rows, np.log10(counts + 1).take(words.codes), len(texts))
        + np.log10(eos_count + 1),
        group_values_by_row(
            words.distinct.take(words.codes[deferred_indices]),
            words.rows[deferred_indices],
            len(texts),
        ),
    ]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def iter_batch_counts() -> Iterator[pa.Table]:
        for batch in slice_batches(batches):
            words = split_words(pc.ascii_lower(batch["text"]))
            yield pa.table(
                {
                    "word": words.distinct.cast(pa.string()),
                    "count": np.bincount(words.codes),
                }
            )
            yield pa.table({"word": [_EOS_TOKEN], "count": [batch.num_rows]})

    return sum_by_key(iter_batch_counts(), keys=["word"])
