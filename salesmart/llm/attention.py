"""A small causal self-attention language model in NumPy, with its gradients and optimiser.

A single attention-only block processes overlapping windows of subword classes. Each window predicts only its
last ``stride`` positions and uses the earlier ones as context, so every token is scored once. With a single
head, the query and key matrices are fused, as are the value and output matrices. Positions are encoded by a
learned relative position bias. The output is a hierarchical softmax: over groups, then over a group's classes.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from salesmart.llm.arrays import lengths_to_offsets, concat_ranges

# Limits on the L2 norm of embedding and output rows, and on the spectral norm of the two attention matrices.
# They keep every logit within 40 of zero, so softmax needs no max subtraction and long training runs cannot diverge.
MAX_ROW_NORM = 4.0
MAX_QUERY_KEY_GAIN = 2.5
MAX_VALUE_OUTPUT_GAIN = 1.5


@dataclass(frozen=True)
class Shape:
    """Model dimensions. The ``classes - 1`` most frequent subwords have their own class, and the rest share one.

    If ``classes`` is unset, every subword in the training texts gets its own class.
    """

    width: int = 16
    window: int = 16
    stride: int = 12
    classes: int | None = None
    groups: int = 16

    def fitted(self, num_classes: int) -> "Shape":
        """Return this shape with ``classes`` defaulting to ``num_classes``, adding groups to keep each softmax small."""
        return (
            self
            if self.classes
            else replace(
                self,
                classes=num_classes,
                groups=max(self.groups, math.isqrt(num_classes) // 2),
            )
        )


class Windows(NamedTuple):
    """A batch of context windows, each with ``window`` classes in ``inputs`` and ``stride`` in ``targets`` (-1 pads).

    ``blanks`` counts each window's masked positions before the start of its text, and ``rows`` holds the text's index.
    """

    inputs: np.ndarray
    targets: np.ndarray
    blanks: np.ndarray
    rows: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Windows":
        return Windows(*(array[indices] for array in self))


class Weights(NamedTuple):
    """Named views into the flat parameter vector used for averaging and optimisation."""

    embedding: np.ndarray
    query_key: np.ndarray
    value_output: np.ndarray
    distance_bias: np.ndarray
    group_output: np.ndarray
    group_bias: np.ndarray
    class_output: np.ndarray
    class_bias: np.ndarray


class _AttentionCache(NamedTuple):
    """Attention activations saved for the backward pass. ``current`` and ``mixed`` have one row per target."""

    inputs: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray


def build_context_windows(
    classes: np.ndarray, offsets: np.ndarray, shape: Shape
) -> Windows:
    """Build windows from token classes split into texts by ``offsets``. Each text's first input is a start token."""
    lengths = np.diff(offsets)
    context_size = shape.window - shape.stride
    window_counts = -(-lengths // shape.stride)
    window_offsets = lengths_to_offsets(window_counts)
    stream = np.full(context_size + 1 + window_offsets[-1] * shape.stride, -1, np.int32)
    stream[
        concat_ranges(context_size + 1 + window_offsets[:-1] * shape.stride, lengths)
    ] = classes
    inputs = sliding_window_view(stream[:-1], shape.window)[:: shape.stride].copy()
    window_starts = (
        concat_ranges(np.zeros_like(window_counts), window_counts) * shape.stride
        - context_size
    )
    inputs[window_starts[:, None] + np.arange(shape.window) <= 0] = shape.classes
    rows = np.repeat(np.arange(len(lengths)), window_counts)
    return Windows(
        inputs,
        stream[context_size + 1 :].reshape(-1, shape.stride),
        np.maximum(-window_starts, 0),
        rows,
    )


class Network:
    """Forward and backward passes for a model with the given class ``frequencies``, in descending order."""

    def __init__(self, shape: Shape, frequencies: np.ndarray):
        if not 0 < shape.stride <= shape.window or not shape.classes:
            raise ValueError(
                "the stride must fit into the window, and there must be classes"
            )
        self.shape, self.frequencies = shape, frequencies
        # Balancing the sum of sqrt(frequency) across groups minimises the expected size of the second softmax.
        cumulative_mass = lengths_to_offsets(
            np.ceil(np.sqrt(frequencies)).astype(np.int64)
        )
        self.bounds = np.unique(
            np.searchsorted(
                cumulative_mass, np.linspace(0, cumulative_mass[-1], shape.groups + 1)
            )
        )
        self.groups = len(self.bounds) - 1
        self.group_of = np.append(
            np.repeat(np.arange(self.groups), np.diff(self.bounds)), self.groups
        ).astype(np.int16)
        self.distances = np.arange(shape.window - shape.stride, shape.window)[
            :, None
        ] - np.arange(shape.window)
        width, num_classes = shape.width, shape.classes
        self._shapes = (
            *(
                (num_classes + 1, width),
                (width, width),
                (width, width),
                (shape.window,),
            ),
            *(
                (self.groups, width),
                (self.groups,),
                (num_classes, width),
                (num_classes,),
            ),
        )
        self._offsets = lengths_to_offsets([np.prod(dims) for dims in self._shapes])

    def views(self, vector: np.ndarray) -> Weights:
        segments = (vector[start:end] for start, end in pairwise(self._offsets))
        return Weights(
            *(
                segment.reshape(dims)
                for segment, dims in zip(segments, self._shapes, strict=True)
            )
        )

    def initial(self, seed: int = 0) -> np.ndarray:
        """Return initial weights that predict each class in proportion to its frequency."""
        vector = np.zeros(self._offsets[-1], np.float32)
        weights = self.views(vector)
        rng = np.random.default_rng(seed)
        for matrix, scale in (
            (weights.embedding, 0.5),
            (weights.query_key, 0.05),
            (weights.value_output, 0.1),
        ):
            matrix[:] = rng.normal(0, scale, matrix.shape)
        weights.distance_bias[:] = -np.log1p(np.arange(self.shape.window))
        group_frequencies = np.add.reduceat(self.frequencies, self.bounds[:-1])
        weights.group_bias[:] = np.log(group_frequencies / group_frequencies.sum())
        weights.class_bias[:] = np.log(
            self.frequencies / group_frequencies[self.group_of[:-1]]
        )
        return vector

    def constrain(self, vector: np.ndarray) -> None:
        """Clip row norms and singular values in place after an optimiser step."""
        weights = self.views(vector)
        for rows in (weights.embedding, weights.group_output, weights.class_output):
            rows /= np.maximum(
                np.sqrt(np.einsum("ij,ij->i", rows, rows)) / MAX_ROW_NORM, 1
            )[:, None]
        spectral_limits = (weights.query_key, MAX_QUERY_KEY_GAIN), (
            weights.value_output,
            MAX_VALUE_OUTPUT_GAIN,
        )
        for matrix, limit in spectral_limits:
            u, singular_values, vh = np.linalg.svd(matrix)
            matrix[:] = u * np.minimum(singular_values, limit) @ vh

    def log_chances(
        self, vector: np.ndarray, windows: Windows, gradient: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each target's natural log probability, or 0 for padding.

        If ``gradient`` is given, fill it with the gradient of the total negative log-likelihood.
        """
        weights = self.views(vector)
        grads = None if gradient is None else self.views(gradient)
        cache = self._attend(weights, windows)
        hidden = cache.mixed @ weights.value_output
        hidden += cache.current
        log_probs, d_hidden = self._output(
            weights, hidden, windows.targets.ravel(), grads
        )
        if grads:
            d_inputs = self._attention_slopes(weights, cache, d_hidden, grads)
            flat_indices = (
                np.arange(grads.embedding.size)
                .reshape(grads.embedding.shape)
                .take(windows.inputs, axis=0)
            )
            grads.embedding[:] = 0
            np.add.at(grads.embedding.ravel(), flat_indices.ravel(), d_inputs.ravel())
        return log_probs.reshape(windows.targets.shape)

    def _attend(self, weights: Weights, windows: Windows) -> _AttentionCache:
        """Compute attention for all windows, masking future positions and those before the start of the text."""
        stride = self.shape.stride
        width = self.shape.width
        inputs = weights.embedding.take(windows.inputs, axis=0)
        queries = (weights.embedding @ weights.query_key).take(
            windows.inputs[:, -stride:], axis=0
        )
        attention = _exp(queries @ inputs.transpose(0, 2, 1))
        attention *= np.exp(weights.distance_bias[self.distances]) * (
            self.distances >= 0
        )
        left_padded = np.flatnonzero(windows.blanks)
        attention[left_padded] *= (
            np.arange(self.shape.window) >= windows.blanks[left_padded, None, None]
        )
        attention /= _row_sums(attention, self.shape.window)
        current = inputs[:, -stride:].reshape(-1, width)
        mixed = (attention @ inputs).reshape(-1, width)
        return _AttentionCache(inputs, current, queries, attention, mixed)

    def _attention_slopes(
        self,
        weights: Weights,
        cache: _AttentionCache,
        d_hidden: np.ndarray,
        grads: Weights,
    ) -> np.ndarray:
        """Write the attention parameter gradients to ``grads`` and return the input gradients."""
        inputs, current, queries, attention, mixed = cache
        grads.value_output[:] = mixed.T @ d_hidden
        d_mixed = (d_hidden @ weights.value_output.T).reshape(queries.shape)
        d_scores = d_mixed @ inputs.transpose(0, 2, 1)
        d_scores -= _row_sums(d_mixed * mixed.reshape(queries.shape), self.shape.window)
        d_scores *= attention
        grads.distance_bias[:] = np.bincount(
            np.abs(self.distances).ravel(), d_scores.sum(axis=0).ravel()
        )
        d_queries = (d_scores @ inputs).reshape(current.shape)
        grads.query_key[:] = current.T @ d_queries
        d_inputs = np.hstack([attention, d_scores]).transpose(0, 2, 1) @ np.hstack(
            [d_mixed, queries]
        )
        d_inputs[:, -self.shape.stride :] += (
            d_queries @ weights.query_key.T + d_hidden
        ).reshape(queries.shape)
        return d_inputs

    def _output(
        self,
        weights: Weights,
        hidden: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return log probabilities and the gradient for ``hidden``. Tokens are sorted to allow one matmul per group."""
        groups = self.group_of.take(targets)
        order = np.argsort(groups, kind="stable")
        group_offsets = lengths_to_offsets(
            np.bincount(groups, minlength=self.groups + 1)
        )[:-1].tolist()
        valid_indices = order[: group_offsets[-1]]
        states = hidden.take(valid_indices, axis=0)
        targets = targets.take(valid_indices)
        group_grads = grads and (grads.group_output, grads.group_bias)
        log_probs, d_states = _softmax_layer(
            weights.group_output,
            weights.group_bias,
            states,
            groups.take(valid_indices),
            group_grads,
        )
        for tokens, classes in zip(
            pairwise(group_offsets), pairwise(self.bounds.tolist()), strict=True
        ):
            tokens, classes = slice(*tokens), slice(*classes)
            layer = weights.class_output[classes], weights.class_bias[classes]
            class_grads = grads and (
                grads.class_output[classes],
                grads.class_bias[classes],
            )
            class_log_probs, d_class_states = _softmax_layer(
                *layer, states[tokens], targets[tokens] - classes.start, class_grads
            )
            log_probs[tokens] += class_log_probs
            if grads:
                d_states[tokens] += d_class_states
        inverse_order = np.full(len(order), len(valid_indices))
        inverse_order[valid_indices] = np.arange(len(valid_indices))
        return np.append(log_probs, 0).take(inverse_order), grads and np.pad(
            d_states, ((0, 1), (0, 0))
        ).take(inverse_order, axis=0)


class Adam:
    """The Adam optimiser (Kingma and Ba). Updates ``vector`` in place."""

    def __init__(self, vector: np.ndarray, rate: float):
        self.vector = vector
        self.rate = rate
        self.steps = 0
        self._mean = np.zeros_like(vector)
        self._square = np.zeros_like(vector)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.vector -= step_size * self._mean / (np.sqrt(self._square) + 1e-2)


def _softmax_layer(
    output_weights: np.ndarray,
    biases: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    grads: tuple | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the target log probabilities and, if ``grads`` is given, the gradient for ``states``.

    ``grads`` receives the weight and bias gradients. Biases are applied by scaling the small matmul operands,
    and the large matrix of exponentiated logits is normalised only during training.
    """
    exp_logits = _exp(output_weights @ states.T)
    priors = np.exp(biases)
    totals = priors @ exp_logits
    target_indices = targets * np.intp(len(states)) + np.arange(len(states))
    scaled_totals = totals / priors.take(targets)
    log_probs = np.log(exp_logits.take(target_indices) / scaled_totals)
    if not grads:
        return log_probs, None
    exp_logits.ravel()[target_indices] -= scaled_totals
    exp_logits *= 1 / totals
    grads[0][:], grads[1][:] = (
        exp_logits @ states * priors[:, None],
        exp_logits.sum(axis=1) * priors,
    )
    return log_probs, exp_logits.T @ (output_weights * priors[:, None])


def _exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits, out=logits)


def _row_sums(values: np.ndarray, repeats: int) -> np.ndarray:
    """Sum along the last axis, repeating each sum. For short rows a matmul is much faster than a reduction."""
    ones = np.ones((values.shape[-1], repeats), values.dtype)
    return (values.reshape(-1, values.shape[-1]) @ ones).reshape(
        *values.shape[:-1], repeats
    )
