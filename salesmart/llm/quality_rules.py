"""Filter out documents that are too short, repetitive, or perplexity outliers for their language.

Under a per-language model, junk has much higher perplexity than prose, and boilerplate much lower. Both bounds
are set relative to the language's median, so the filter does not reject a fixed fraction of documents. Texts
with many bytes outside their language's alphabet are still evaluated, but are excluded when fitting the model
and the bounds. Texts above their upper bound in the first scoring pass are also removed from the model, and
all texts are then rescored.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import kneser_ney
from salesmart.llm.alphabets import Alphabets
from salesmart.llm.arrays import TokenizedWords, factorize, split_words
from salesmart.llm.batches import Columns, map_column_slices
from salesmart.llm.documents import (
    MARKUP_SYMBOLS,
    WORD_PATTERN,
    document_join_key,
    materialize_with_row_ids,
    sanitized_text,
    wrap_documents,
)
from salesmart.llm.kneser_ney import KneserNey, language_key
from salesmart.operators.lookup import Lookup
from salesmart.scratch import materialize_to_parquet

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BINS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and language model size settings.

    A word counts as repeated if it is part of an n-gram of ``window`` words that occurs more than once in its text.
    Each perplexity bound is ``fence`` interquartile ranges of log perplexity from the median, and at least a factor
    of ``least_ratio`` away. For a language with n texts, the bounds widen by ``slack / sqrt(n)`` nats, because a
    model trained on little data gives noisy scores.

    A single unusual passage, such as a key or a licence line, should not get a text rejected. Its bounds are
    therefore at least ``fence`` of its own standard errors from the median, capped at a factor of ``uneven_ratio``.
    A text is excluded from training if its fraction of unusual bytes exceeds the median by both the outlier fence
    and ``least_unusual_percent``.
    """

    least_words: int = 20
    max_repeat_percent: int = 30
    window: int = 8
    fence: float = 3.0
    least_ratio: float = 1.1
    slack: float = 2.0
    order: int = kneser_ney.NGRAM_ORDER
    max_broadcast: int = kneser_ney.MAX_BROADCAST_NGRAMS
    uneven_ratio: float = 2.0
    least_unusual_percent: int = 5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each row of ``docs`` (``doc_id``, ``lang``, ``text``).

    Returns ``doc_id``, the ``METRIC_COLUMNS``, ``base_failed`` (too short or repetitive), ``kept``, the per-byte
    ``perplexity``, and its inclusive bounds ``lower_band`` and ``upper_band``. Null text is treated as empty and
    is therefore too short. A null language forms its own group. Duplicate rows and null ids are counted and
    evaluated like any other row.
    """
    texts = docs.select("doc_id", language_key(), sanitized_text())
    alphabets = Alphabets.fit(
        texts.drop("doc_id"), rules.fence, rules.least_unusual_percent
    )
    model = KneserNey.fit(docs, rules.order, rules.max_broadcast, alphabets.admit)
    content_hash = F.xxhash64("language", "text").alias("content")
    first_pass = _score_texts(
        texts.select("language", "text", content_hash),
        model,
        alphabets,
        rules,
        with_measures=False,
    )
    outliers = (
        first_pass.filter(
            F.col("admitted") & (F.col("perplexity") > F.col("upper_band"))
        )
        .select("content")
        .distinct()
    )
    hashed_docs = docs.select("lang", language_key(), sanitized_text()).select(
        "lang", "text", content_hash
    )
    model = model.without(
        Lookup(materialize_to_parquet(outliers), "content").attach_matching(hashed_docs)
    )
    scored = _score_texts(texts, model, alphabets, rules, with_measures=True)
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.least_words) | is_repetitive
    within_bounds = (
        F.col("perplexity")
        .between(F.col("lower_band"), F.col("upper_band"))
        .eqNullSafe(True)
    )
    flag_columns = base_failed.alias("base_failed"), (
        ~base_failed & within_bounds
    ).alias("kept")
    return scored.select(
        "doc_id",
        *METRIC_COLUMNS,
        *flag_columns,
        "perplexity",
        "lower_band",
        "upper_band",
    )


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    join_key = document_join_key("text", "lang")
    rejected_keys = materialize_to_parquet(
        evaluate_quality(docs.withColumn("doc_id", join_key), rules)
        .filter(~F.col("kept"))
        .select("doc_id")
        .distinct()
    )
    # The number of rejected keys grows with the corpus, so they are never broadcast.
    return (
        wrap_documents(docs, join_key)
        .join(rejected_keys.hint("shuffle_hash"), "doc_id", "anti")
        .select("document.*")
    )


def _score_texts(
    texts: DataFrame,
    model: KneserNey,
    alphabets: Alphabets,
    rules: QualityRules,
    with_measures: bool,
) -> DataFrame:
    """Replace ``text`` with its ``perplexity``, perplexity bounds and alphabet check result (``admitted``)."""
    broadcast_arrays = model.arrays

    def score_batch(batch: pa.RecordBatch) -> Columns:
        metrics = (
            _compute_text_metrics(batch["text"], rules.window) if with_measures else []
        )
        return [*metrics, alphabets.admit(batch), *broadcast_arrays.value.score(batch)]

    metric_names = METRIC_COLUMNS if with_measures else ()
    schema = ", ".join(
        [
            *(f"{name} long" for name in metric_names),
            "admitted boolean",
            kneser_ney.SCORE_SCHEMA,
        ]
    )
    texts = texts.withColumn("has_words", F.col("text").rlike(WORD_PATTERN))
    scored = model.settle(
        materialize_with_row_ids(
            map_column_slices(
                texts, score_batch, schema, slice_bytes=kneser_ney.SLICE_BYTES
            )
        )
    )
    scored = materialize_to_parquet(
        scored.withColumn("perplexity", F.exp(-F.col("log_chance") / F.col("symbols")))
    )
    with_band_stats = Lookup(
        materialize_to_parquet(_compute_perplexity_bands(scored, rules)), "language"
    ).attach(scored)
    error_margin = F.least(
        rules.fence * F.col("error"), F.lit(math.log(rules.uneven_ratio))
    )
    median = F.col("median")
    width = F.greatest("width", error_margin) + F.col("slack")
    return with_band_stats.withColumns(
        {"lower_band": F.exp(median - width), "upper_band": F.exp(median + width)}
    )


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the median log perplexity, band width and slack for each language.

    Quartiles come from a histogram of admitted texts that contain words, so each language's group stays small.
    """
    bin_index = F.round(F.log("perplexity") * BINS_PER_NAT).alias("step")
    histogram = (
        scored.filter(F.col("admitted") & F.col("has_words"))
        .groupBy("language", bin_index)
        .count()
    )
    q1, median, q3 = (
        F.percentile("step", quantile, F.col("count")) / BINS_PER_NAT
        for quantile in (0.25, 0.5, 0.75)
    )
    width = F.greatest(rules.fence * (q3 - q1), F.lit(math.log(rules.least_ratio)))
    slack = rules.slack / F.sqrt(F.sum("count"))
    return histogram.groupBy("language").agg(
        median.alias("median"), width.alias("width"), slack.alias("slack")
    )


def _compute_text_metrics(texts: pa.Array, ngram_size: int) -> Columns:
    words = split_words(texts)
    symbols = MARKUP_SYMBOLS.encode()
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    encoded_texts = texts.cast(pa.binary()).to_pylist()
    nonblank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded_texts
    )
    return [
        np.bincount(words.rows, minlength=len(texts)),
        np.bincount(words.rows, word_lengths, len(texts)).astype(np.int64),
        [len(text) - len(text.translate(None, symbols)) for text in encoded_texts],
        [len(lines) - len(set(lines)) for lines in nonblank_lines],
        np.bincount(words.rows[_is_repeated(words, ngram_size)], minlength=len(texts)),
    ]


def _is_repeated(words: TokenizedWords, ngram_size: int) -> np.ndarray:
    """Return a mask of the words that are part of an n-gram repeated within the same text.

    Prefix doubling assigns collision-free ids: each n-gram is identified by the ids of two shorter n-grams.
    """
    ngram_ids = factorize(words.rows << 32 | words.codes)[1]
    length = 1
    while length < ngram_size:
        step = min(length, ngram_size - length)
        ngram_ids = factorize(
            ngram_ids[:-step].astype(np.int64) << 32 | ngram_ids[step:]
        )[1]
        length = length + step
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(ngram_size):
        is_repeated[starts + offset] = True
    return is_repeated
