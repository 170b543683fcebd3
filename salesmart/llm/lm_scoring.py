"""Score documents with a causal self-attention model trained on the corpus itself.

Texts are tokenized once. Training runs one epoch over all context windows, using local gradient descent
with model averaging. Texts are hash-split into phases; in each phase, every task starts from the shared
weights and trains on its own partition, then Spark averages the results. Early phases are short because
the weights are still changing quickly. Only model- or vocabulary-sized tables are collected or broadcast.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm import word_model
from salesmart.llm.arrays import to_binary_array, get_bytes_and_offsets
from salesmart.llm.attention import Adam, Network, Shape, Windows, build_context_windows
from salesmart.llm.batches import (
    Columns,
    map_partitions,
    map_column_slices,
    slice_batches,
)
from salesmart.llm.documents import materialize_with_row_ids, sanitized_text
from salesmart.llm.subwords import SubwordEncoder
from salesmart.llm.word_model import WordCounts, score_frequent

FEWEST_WINDOWS, MOST_WINDOWS = 64, 2048
BATCH_FRACTION = 0.02


class TrainingPhase(NamedTuple):
    """The percentage of training texts and the learning rate used in one phase."""

    percent: int
    rate: float


TRAINING_SCHEDULE = (
    TrainingPhase(3, 0.02),
    TrainingPhase(17, 0.02),
    TrainingPhase(80, 0.01),
)


class _Vocabulary(NamedTuple):
    """Each subword's class and its log probability within that class. The last id is the end-of-text token."""

    classes: np.ndarray
    log_shares: np.ndarray
    network: Network

    def read(self, packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray, Windows]:
        """Unpack binary token ids and return the ids, per-text offsets and context windows."""
        data, offsets = get_bytes_and_offsets(packed_ids)
        ids = data.view(np.min_scalar_type(len(self.classes) - 1))
        offsets = offsets // ids.itemsize
        return (
            ids,
            offsets,
            build_context_windows(self.classes.take(ids), offsets, self.network.shape),
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    encoder: SubwordEncoder,
    shape: Shape = Shape(),
    max_broadcast: int = word_model.MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Score each row of ``docs`` with models trained on the rows that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, the word model's ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``,
    and the attention model's ``score`` over ``n_subwords``. Both scores are log10 probabilities of the
    ASCII-lowercased text plus its end-of-text token. A null or empty text consists of that token only.
    Duplicate rows are trained on and scored once per occurrence, and null ids are preserved.
    Without training texts all subwords are equally likely.
    As with any data-parallel gradient descent, ``score`` depends slightly on the input partitioning.
    """
    texts = docs.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), sanitized_text()
    )
    word_counts = WordCounts(texts.filter(~F.col("held_out")), max_broadcast)
    frequent = word_counts.frequent
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_batch(part: pa.RecordBatch) -> Columns:
        ids, offsets = broadcast_encoder.value.encode(pc.ascii_lower(part["text"]))
        end_id = broadcast_encoder.value.size
        terminated_ids = np.insert(
            ids.astype(np.min_scalar_type(end_id)), offsets[1:], end_id
        )
        return [
            to_binary_array(terminated_ids, offsets + np.arange(len(offsets))),
            *score_frequent(part["text"], *frequent.value),
        ]

    tokenized = materialize_with_row_ids(
        map_column_slices(
            texts, tokenize_batch, f"ids binary, {word_model.SCORE_SCHEMA}"
        )
    )
    train_docs = tokenized.filter(~F.col("held_out"))
    vocabulary = _build_vocabulary(train_docs.select("ids"), encoder.size + 1, shape)
    score_fn = partial(
        _score_batch, vocabulary=vocabulary, weights=_train(train_docs, vocabulary)
    )
    scored = map_column_slices(
        tokenized.drop("deferred"),
        score_fn,
        "score double, n_subwords long",
        column="ids",
    )
    return word_counts.settle(scored, tokenized).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def _build_vocabulary(
    tokenized: DataFrame, vocab_size: int, shape: Shape
) -> _Vocabulary:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for part in slice_batches(batches, "ids"):
            counts += np.bincount(
                get_bytes_and_offsets(part["ids"])[0].view(
                    np.min_scalar_type(vocab_size - 1)
                ),
                minlength=vocab_size,
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    token_counts = (
        map_partitions(tokenized, count_tokens, "id int, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    smoothed = np.full(vocab_size, 0.01)
    smoothed[token_counts[0].to_numpy()] += token_counts[1].to_numpy()
    shape = shape.fitted(min(token_counts.num_rows + 1, vocab_size))
    classes = np.empty(vocab_size, np.int32)
    classes[np.argsort(-smoothed, kind="stable")] = np.minimum(
        np.arange(vocab_size), shape.classes - 1
    )
    frequencies = np.bincount(classes, smoothed)
    return _Vocabulary(
        classes, np.log(smoothed / frequencies[classes]), Network(shape, frequencies)
    )


def _train(train_docs: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    weights = vocabulary.network.initial()
    percent_done = 0
    prior_windows = 0
    for phase in TRAINING_SCHEDULE:
        phase_docs = train_docs.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(100)).between(
                percent_done, percent_done + phase.percent - 1
            )
        )
        train_fn = partial(
            _train_partition,
            vocabulary=vocabulary,
            start=weights,
            rate=phase.rate,
            experience=prior_windows,
        )
        local_weights = map_partitions(
            phase_docs.select("ids"), train_fn, "place int, weight float, windows long"
        )
        weighted_mean = F.sum(F.col("weight") * F.col("windows")) / F.sum("windows")
        averaged = (
            local_weights.groupBy("place")
            .agg(weighted_mean, F.max("windows"))
            .toArrow()
        )
        indices, means, window_counts = (
            column.to_numpy() for column in averaged.columns
        )
        weights = weights.copy()
        percent_done = percent_done + phase.percent
        prior_windows = prior_windows + window_counts.max(initial=0)
        weights[indices] = means
    return weights


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    vocabulary: _Vocabulary,
    start: np.ndarray,
    rate: float,
    experience: int,
) -> Iterator[Columns]:
    """Train on one partition from the ``start`` weights, and yield the updated weights and the window count.

    The minibatch size is a fraction of the windows seen so far, including ``experience`` windows from earlier phases.
    Small minibatches converge quickly but cost more per window; this bounds their number regardless of corpus size.
    """
    # An unpickled array has its own dtype instance, which sends np.add.at down a 30x slower code path.
    optimiser = Adam(start.astype(np.float32), rate)
    gradient = np.empty(len(start), np.float32)
    windows_seen = 0
    rng = np.random.default_rng(0)
    for part in slice_batches(batches, "ids"):
        *_, windows = vocabulary.read(part["ids"])
        remaining = rng.permutation(len(windows.rows))
        while len(remaining):
            batch_size = int(
                np.clip(
                    BATCH_FRACTION * (experience + windows_seen),
                    FEWEST_WINDOWS,
                    MOST_WINDOWS,
                )
            )
            batch_indices = remaining[:batch_size]
            remaining = remaining[batch_size:]
            vocabulary.network.log_chances(
                optimiser.vector, windows.take(batch_indices), gradient
            )
            optimiser.step(gradient)
            vocabulary.network.constrain(optimiser.vector)
            windows_seen += len(batch_indices)
    if windows_seen:
        yield [
            np.arange(len(start)),
            optimiser.vector,
            np.full(len(start), windows_seen),
        ]


def _score_batch(
    part: pa.RecordBatch, vocabulary: _Vocabulary, weights: np.ndarray
) -> Columns:
    ids, offsets, windows = vocabulary.read(part["ids"])
    log_probs = np.add.reduceat(vocabulary.log_shares.take(ids), offsets[:-1])
    for batch_start in range(0, len(windows.rows), MOST_WINDOWS):
        batch = windows.take(slice(batch_start, batch_start + MOST_WINDOWS))
        log_probs += np.bincount(
            batch.rows,
            vocabulary.network.log_chances(weights, batch).sum(axis=1),
            len(log_probs),
        )
    return [log_probs / math.log(10), np.diff(offsets)]
