"""Test the attention model against a per-token reference and finite differences, and the unigram model against counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm.attention import Network, Shape, build_context_windows
from salesmart.llm.lm_scoring import _build_vocabulary, score_documents
from salesmart.llm.subwords import SubwordEncoder
from tests.helpers import rows_of
from tests.llm.corpus import (
    ascii_lower,
    document,
    sort_rows,
    generate_edge_case_documents,
    table,
    split_words,
)

SHAPES = [
    Shape(width=4, window=7, stride=5, classes=12, groups=3),
    Shape(3, 9, 2, 5, 9),
    Shape(2, 3, 3, 4, 1),
]


def make_random_model(shape):
    rng = np.random.default_rng(0)
    network = Network(shape, np.arange(shape.classes, 0, -1.0))
    offsets = np.array([0, 1, 18, 23])
    return (
        network,
        rng.normal(0, 0.6, len(network.initial())),
        rng.integers(shape.classes, size=23),
        offsets,
    )


def log_softmax(logits):
    return logits - np.logaddexp.reduce(logits)


@pytest.mark.parametrize("shape", SHAPES)
def test_scores_each_token_once_from_its_causal_context_window(shape):
    network, params, classes, offsets = make_random_model(shape)
    weights, expected = network.views(params), []
    for tokens in np.split(classes, offsets[1:-1]):
        for position, target in enumerate(tokens):
            window_start = max(
                0,
                position // shape.stride * shape.stride - (shape.window - shape.stride),
            )
            context = weights.embedding[
                [shape.classes, *tokens][window_start : position + 1]
            ]
            biases = weights.distance_bias[: len(context)][::-1]
            attention = np.exp(
                log_softmax(context @ (context[-1] @ weights.query_key) + biases)
            )
            hidden = context[-1] + attention @ context @ weights.value_output
            group = network.group_of[target]
            group_slice = slice(*network.bounds[group : group + 2])
            class_log_probs = log_softmax(
                weights.class_output[group_slice] @ hidden
                + weights.class_bias[group_slice]
            )
            group_log_probs = log_softmax(
                weights.group_output @ hidden + weights.group_bias
            )
            expected.append(
                group_log_probs[group] + class_log_probs[target - group_slice.start]
            )
    windows = build_context_windows(classes, offsets, shape)
    np.testing.assert_allclose(
        network.log_chances(params, windows)[windows.targets >= 0], expected, atol=1e-12
    )


@pytest.mark.parametrize("shape", SHAPES)
def test_gradients_match_finite_differences(shape):
    network, params, classes, offsets = make_random_model(shape)
    windows = build_context_windows(classes, offsets, shape)
    gradient = np.full_like(params, np.nan)
    network.log_chances(params, windows, gradient)
    steps = 1e-6 * np.eye(len(params))
    loss_diffs = [
        network.log_chances(params - step, windows)
        - network.log_chances(params + step, windows)
        for step in steps
    ]
    np.testing.assert_allclose(
        gradient, np.sum(loss_diffs, axis=(1, 2)) / 2e-6, atol=1e-6
    )


def test_constraining_large_weights_yields_valid_distribution():
    network, params, classes, _ = make_random_model(SHAPES[0])
    params = params.astype(np.float32)
    for tensor in network.views(params):
        tensor *= 1000 if tensor.ndim == 2 else 1
    network.constrain(params)
    sequences = np.concatenate([[*classes[:9], last_token] for last_token in range(12)])
    log_probs = network.log_chances(
        params, build_context_windows(sequences, np.arange(0, 121, 10), SHAPES[0])
    )
    assert np.isfinite(log_probs).all() and np.exp(
        log_probs[1::2, -1]
    ).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize(("held_out_from", "max_broadcast"), [(30, 20), (-1, 1000)])
def test_unigram_scores_match_reference_for_any_broadcast_limit(
    spark, without_broadcasts, held_out_from, max_broadcast
):
    rows = [
        row
        for row in [*generate_edge_case_documents(), document(5, "x" * 5000)]
        if held_out_from > 0 or row[0] is not None
    ]
    tokenized_docs = [
        (id, (id or 0) >= held_out_from, [*split_words(ascii_lower(text)), None])
        for id, text, *_ in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    expected = [
        (
            id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(log_probs),
        )
        for id, held_out, tokens in tokenized_docs
        for log_probs in [
            (
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokens
            )
        ]
    ]
    held_out = F.col("doc_id") >= held_out_from
    actual = rows_of(
        score_documents(
            table(spark, rows), held_out, SubwordEncoder(), max_broadcast=max_broadcast
        )
    )
    assert [row[:6] for row in actual] == [
        (*row[:5], pytest.approx(row[5], rel=1e-10)) for row in sort_rows(expected)
    ]
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_model_learns_word_order(spark):
    phrase = " one two three four five six"
    rows = [document(n, phrase * (300 + n)) for n in range(100)]
    rows += [document(-2, phrase * 5), document(-1, " one three five two six four" * 5)]
    scored = score_documents(table(spark, rows), F.col("doc_id") < 0, SubwordEncoder())
    (_, ordered_base, ordered_score), (_, shuffled_base, shuffled_score) = rows_of(
        scored.filter("held_out"), "doc_id", "base_score", "score"
    )
    assert (
        ordered_base == pytest.approx(shuffled_base)
        and shuffled_score < ordered_base < ordered_score
    )


def test_every_observed_subword_has_its_own_class(spark):
    id_bytes = np.arange(40_000, dtype=np.uint16).tobytes()
    vocabulary = _build_vocabulary(
        table(spark, [(id_bytes,)], "ids binary"), 50_258, Shape()
    )
    *_, windows = vocabulary.read(pa.array([id_bytes]))
    assert windows.targets[windows.targets >= 0].tolist() == list(range(40_000))
    log_probs = vocabulary.network.log_chances(vocabulary.network.initial(), windows)
    np.testing.assert_allclose(
        log_probs[windows.targets >= 0], -math.log(40_000), atol=0.01
    )


def test_empty_corpus_returns_no_scores(spark):
    assert score_documents(table(spark, []), F.lit(False), SubwordEncoder()).isEmpty()
