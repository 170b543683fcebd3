"""Toxicity scoring for texts whose obfuscated words have been restored by ``deobfuscation``.

A few words are enough to make a text toxic, so the model is a noisy-OR: each occurrence of a feature (a word
or stem) has an independent probability of making the text toxic. The probabilities are learned from labelled
documents by expectation maximisation, in which predictive features explain away words that merely co-occur
with them. A text's total evidence and length are then calibrated into a probability.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    TokenizedWords,
    group_values_by_row,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    split_words,
)
from salesmart.llm.batches import (
    Columns,
    map_partitions,
    map_column_slices,
    slice_batches,
    sum_by_key,
)
from salesmart.llm.calibration import calibrate, predict_probability
from salesmart.llm.deobfuscation import SLICE_BYTES, Deobfuscator, deobfuscate_text
from salesmart.llm.documents import sample_labelled_examples, sanitized_text
from salesmart.scratch import materialize_to_parquet

EXAMPLES_PER_LABEL = 4000
STEM_LENGTHS = (4, 5, 6, 7, 8)
MAX_FEATURES = 10_000
MAX_TERM_FREQUENCY = 3
MIN_EXAMPLES = 2
MIN_ODDS_RATIO = 3
WILSON_Z_SCORE = 2
PRIOR_COUNT = 3
EM_STEPS = 30


class _FeatureCounts(NamedTuple):
    """Sparse document-term matrix: ``times[i]`` is the count of feature ``cues[codes[i]]`` in text ``rows[i]``."""

    cues: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    times: np.ndarray

    def measures(self, feature_probs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's log-scaled evidence and length."""
        return np.log1p(
            np.column_stack([self.evidence(feature_probs, len(lengths)), lengths])
        )

    def evidence(self, feature_probs: np.ndarray, row_count: int) -> np.ndarray:
        """Return, for each text, the negative log probability that none of its features makes it toxic."""
        return -np.bincount(
            self.rows, self.times * np.log1p(-feature_probs[self.codes]), row_count
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """Noisy-OR classifier where ``chances[i]`` is the probability that an occurrence of ``cues[i]`` makes a text toxic."""

    deobfuscator: Broadcast
    cues: pa.Array
    chances: np.ndarray
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_per_label: int = EXAMPLES_PER_LABEL
    ) -> "ToxicityClassifier":
        """Fit the deobfuscator on all ``docs`` and the classifier on up to ``max_per_label`` examples per ``label``.

        Label 1 is toxic. ``sample_labelled_examples`` selects the examples, and only their counts for at most
        ``MAX_FEATURES`` features are collected to the driver. If either class has no examples, no features are
        selected and scores depend only on the class priors.
        """
        broadcast_deobfuscator = docs.sparkSession.sparkContext.broadcast(
            Deobfuscator.fit(docs)
        )
        examples = materialize_to_parquet(
            deobfuscate_text(
                sample_labelled_examples(docs, labels, max_per_label),
                broadcast_deobfuscator,
            )
        )
        vocabulary = _select_candidate_features(examples)

        def extract_features(batch: pa.RecordBatch) -> Columns:
            feature_counts = _count_features(split_words(batch["restored"]), vocabulary)
            list_columns = (
                group_values_by_row(column, feature_counts.rows, batch.num_rows)
                for column in (feature_counts.codes, feature_counts.times)
            )
            return [_count_words(batch["restored"]), *list_columns]

        featurized = map_column_slices(
            examples,
            extract_features,
            "length long, codes array<int>, times array<int>",
            "restored",
            SLICE_BYTES,
        )
        table = featurized.toArrow().sort_by("draw")
        codes, frequencies = (
            pc.list_flatten(table[name]).to_numpy() for name in ("codes", "times")
        )
        feature_counts = _FeatureCounts(
            vocabulary,
            pc.list_parent_indices(table["codes"]).to_numpy(),
            codes,
            frequencies,
        )
        targets = table["label"].to_numpy()
        feature_probs = _fit_noisy_or(feature_counts, targets)
        calibration_inputs = feature_counts.measures(
            feature_probs, table["length"].to_numpy()
        )
        return cls(
            broadcast_deobfuscator,
            vocabulary,
            feature_probs,
            calibrate(calibration_inputs, targets, labels),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` from 0 to 1, and matched features (``cues``), strongest first.

        Stems end in ``*``. Null or empty texts have no features. Duplicate rows and null ids are scored normally.
        """

        def score_batch(batch: pa.RecordBatch) -> Columns:
            spans = self.deobfuscator.value.decode(batch["text"])
            feature_counts = _count_features(spans, self.cues)
            word_counts = _count_words(spans.distinct)
            calibration_inputs = feature_counts.measures(
                self.chances,
                np.bincount(spans.rows, word_counts[spans.codes], batch.num_rows),
            )
            ranked_codes = feature_counts.codes[
                np.lexsort((-self.chances[feature_counts.codes], feature_counts.rows))
            ]
            matched_features = group_values_by_row(
                self.cues.take(ranked_codes), feature_counts.rows, batch.num_rows
            )
            return [
                predict_probability(calibration_inputs, self.calibration),
                matched_features,
            ]

        texts = docs.select("doc_id", sanitized_text())
        return map_column_slices(
            texts,
            score_batch,
            "score double, cues array<string>",
            slice_bytes=SLICE_BYTES,
        )


def _count_words(texts: pa.Array) -> np.ndarray:
    return pc.count_substring(texts, " ").to_numpy() + (
        pc.binary_length(texts).to_numpy() > 0
    )


def _count_features(
    spans: TokenizedWords, vocabulary: pa.Array | None = None
) -> _FeatureCounts:
    """Count the words and stems in each text's spans, restricted to ``vocabulary`` if given."""
    words = split_words(pc.replace_substring_regex(spans.distinct, r"\PL+", " "))
    stems = (
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.distinct, 0, n), "*", ""
        )
        for n in STEM_LENGTHS
    )
    terms = pa.concat_arrays([words.distinct, *stems])
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    meets_min_length = (
        pc.utf8_length(words.distinct).to_numpy()
        >= np.array([0, *STEM_LENGTHS])[:, None]
    )
    codes_by_word = np.where(
        meets_min_length,
        lookup_indices(terms, vocabulary).reshape(meets_min_length.shape),
        -1,
    ).T[words.codes]
    features_per_span = np.bincount(
        words.rows, np.sum(codes_by_word >= 0, axis=1), len(spans.distinct)
    ).astype(np.int64)
    codes = codes_by_word[codes_by_word >= 0][
        concat_ranges(
            lengths_to_offsets(features_per_span)[spans.codes],
            features_per_span[spans.codes],
        )
    ]
    packed_keys, frequencies = np.unique(
        np.repeat(spans.rows, features_per_span[spans.codes]) << 32 | codes,
        return_counts=True,
    )
    return _FeatureCounts(
        vocabulary, packed_keys >> 32, packed_keys & 0xFFFFFFFF, frequencies
    )


def _select_candidate_features(examples: DataFrame) -> pa.Array:
    """Select features whose fraction of occurrences in toxic texts (Wilson lower bound) is well above the base rate."""

    def compute_partial_counts(batch: pa.RecordBatch) -> pa.Table:
        feature_counts = _count_features(split_words(batch["restored"]))
        is_toxic = batch["label"].to_numpy()[feature_counts.rows]
        frequencies = np.minimum(feature_counts.times, MAX_TERM_FREQUENCY)
        sums = (
            np.bincount(feature_counts.codes, weights)
            for weights in (is_toxic, is_toxic * frequencies, frequencies)
        )
        return pa.table(
            [feature_counts.cues, *sums], names=["cue", "examples", "toxic", "uses"]
        )

    partial_counts = map_partitions(
        examples,
        lambda batches: sum_by_key(
            map(
                compute_partial_counts, slice_batches(batches, "restored", SLICE_BYTES)
            ),
            keys=["cue"],
        ),
        "cue string, examples long, toxic long, uses long",
    )
    counts = materialize_to_parquet(
        partial_counts.groupBy("cue").sum().toDF(*partial_counts.columns)
    )
    toxic_count, total_count = counts.agg(
        F.zeroifnull(F.sum("toxic")), F.zeroifnull(F.sum("uses"))
    ).first()
    min_odds = MIN_ODDS_RATIO * (toxic_count + 1) / (total_count - toxic_count + 1)
    margin = WILSON_Z_SCORE * F.sqrt(
        F.col("toxic") * (1 - F.col("toxic") / F.col("uses")) + WILSON_Z_SCORE**2 / 4
    )
    wilson_lower_bound = (F.col("toxic") + WILSON_Z_SCORE**2 / 2 - margin) / (
        F.col("uses") + WILSON_Z_SCORE**2
    )
    candidates = counts.filter(
        (F.col("examples") >= MIN_EXAMPLES)
        & (wilson_lower_bound > min_odds / (1 + min_odds))
    )
    top_features = (
        candidates.orderBy(wilson_lower_bound.desc(), "cue")
        .limit(MAX_FEATURES)
        .select("cue")
    )
    return pa.array(sorted(row.cue for row in top_features.collect()), pa.string())


def _fit_noisy_or(counts: _FeatureCounts, targets: np.ndarray) -> np.ndarray:
    """Estimate each feature's probability by expectation maximisation.

    Responsibility for a toxic example is shared among its features and a leak term that covers unknown features.
    """
    smoothed_totals = (
        np.bincount(counts.codes, counts.times, len(counts.cues)) + PRIOR_COUNT
    )
    feature_probs = (
        np.bincount(counts.codes, counts.times * targets[counts.rows], len(counts.cues))
        / smoothed_totals
    ) ** 2
    leak_prob = 0.01
    for _ in range(EM_STEPS):
        example_weights = targets / (
            1 - (1 - leak_prob) * np.exp(-counts.evidence(feature_probs, len(targets)))
        )
        feature_probs = (
            feature_probs
            * np.bincount(
                counts.codes,
                counts.times * example_weights[counts.rows],
                len(counts.cues),
            )
            / smoothed_totals
        )
        leak_prob = max(leak_prob * example_weights.sum() / (len(targets) + 1), 1e-6)
    return feature_probs
