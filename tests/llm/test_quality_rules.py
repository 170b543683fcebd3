"""Test quality rules against reference counts and a dict-based Kneser-Ney model. The junk text is synthetic."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from salesmart.llm import queries
from salesmart.llm.documents import MARKUP_SYMBOLS
from salesmart.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityRules,
    drop_rejected,
    evaluate_quality,
)
from tests.helpers import rows_of
from tests.llm.corpus import (
    document,
    sort_rows,
    generate_edge_case_documents,
    generate_text,
    table,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, MARKUP_SYMBOLS))
    metrics = len(words), len("".join(words)), n_symbols, len(lines) - len(set(lines))
    return *metrics, n_repeated, len(words) < 20 or 100 * n_repeated > 30 * len(words)


def reference_outliers(texts):
    non_blank = [text.encode() for text in texts if split_words(text)]
    doc_freq = Counter(byte for text in non_blank for byte in set(text))
    rare_byte_rates = [
        1000 * sum(2 * doc_freq[byte] < len(non_blank) for byte in text) // len(text)
        for text in non_blank
    ]
    q1, median, q3 = np.percentile(rare_byte_rates, [25, 50, 75])
    return {
        text.decode()
        for text, rate in zip(non_blank, rare_byte_rates)
        if rate > median + max(3 * (q3 - q1), 50)
    }


def reference_surprisals(texts, order, excluded):
    padded = [b"\xff" * (order - 1) + (text or "").encode() + b"\xfe" for text in texts]
    ngrams_by_doc = [
        [text[start : start + order] for start in range(len(text) - order + 1)]
        for text in padded
    ]
    counts = Counter(
        ngram
        for text, ngrams in zip(texts, ngrams_by_doc)
        if text not in excluded
        for ngram in ngrams
    )
    occurrences = Counter(
        ngram[start:] for ngram in counts.elements() for start in range(order)
    )
    counts_by_context = defaultdict(dict)
    discounts = {}
    for length in range(order, 0, -1):
        count_of_counts = Counter(counts.values())
        for n in (1, 2, 3):
            scale = count_of_counts[1] / (
                count_of_counts[1] + 2 * count_of_counts[2] or 1
            )
            discount = (
                n - (n + 1) * scale * count_of_counts[n + 1] / count_of_counts[n]
                if count_of_counts[n]
                else 0
            )
            discounts[length, n] = discount if 0 < discount < n else n / 2
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram] = count
        counts = Counter(ngram[1:] for ngram in counts)

    @cache
    def get_probability(ngram):
        backoff_prob = get_probability(ngram[1:]) if len(ngram) > 1 else 1 / 255
        successors = counts_by_context[ngram[:-1]]
        applied_discounts = {
            other: discounts[len(ngram), min(count, 3)]
            for other, count in successors.items()
        }
        applied_discounts |= {
            other: 1 for other in successors if occurrences[other] == 1
        }
        discounted_count = successors.get(ngram, 0) - applied_discounts.get(ngram, 0)
        return (
            (discounted_count + sum(applied_discounts.values()) * backoff_prob)
            / sum(successors.values())
            if successors
            else backoff_prob
        )

    return [
        np.array([-math.log(get_probability(ngram)) for ngram in ngrams])
        for ngrams in ngrams_by_doc
    ]


def reference_perplexities_and_bands(texts, order):
    excluded = reference_outliers(texts)
    calibration_mask = np.array(
        [bool(split_words(text)) and text not in excluded for text in texts]
    )
    for _ in range(2):
        surprisals_by_doc, results = reference_surprisals(texts, order, excluded), []
        q1, median, q3 = np.percentile(
            np.round([surprisals.mean() for surprisals in surprisals_by_doc], 3)[
                calibration_mask
            ],
            [25, 50, 75],
        )
        for surprisals in surprisals_by_doc:
            batches = np.split(
                surprisals - surprisals.mean(), len(surprisals) * np.arange(1, 16) // 16
            )
            std_error = math.sqrt(
                sum(batch.sum() ** 2 for batch in batches) * 16 / 15
            ) / len(surprisals)
            margin = max(
                3 * (q3 - q1), math.log(1.1), min(3 * std_error, math.log(2))
            ) + 2 / math.sqrt(calibration_mask.sum())
            results.append(
                np.exp([surprisals.mean(), median - margin, median + margin]).tolist()
            )
        excluded |= {
            text
            for text, (perplexity, _, upper_band) in zip(texts, results)
            if perplexity > upper_band
        }
    return results


@pytest.mark.parametrize(
    "rules", [QualityRules(), QualityRules(order=3, max_broadcast=300)]
)
def test_metrics_and_perplexities_match_reference_for_any_broadcast_limit(spark, rules):
    at_repetition_limit = (
        f"{generate_text(1, 9)} {generate_text(2, 42)} {generate_text(1, 9)}"
    )
    rows = [
        *generate_edge_case_documents(),
        document(200, at_repetition_limit, "yy"),
        document(201, "a " * 9),
    ]
    expected = []
    for language in {row[2] for row in rows}:
        ids, texts = zip(*(row[:2] for row in rows if row[2] == language), strict=True)
        scored = zip(
            ids,
            texts,
            reference_perplexities_and_bands(texts, rules.order),
            strict=True,
        )
        expected += [
            (id, *reference_quality_metrics(text), *values)
            for id, text, values in scored
        ]
    evaluated = evaluate_quality(table(spark, rows), rules)
    actual = rows_of(
        evaluated,
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "perplexity",
        "lower_band",
        "upper_band",
    )
    assert actual == [
        (*row[:-3], *(pytest.approx(value, rel=1e-9) for value in row[-3:]))
        for row in sort_rows(expected)
    ]


def test_drops_documents_outside_either_band_and_preserves_prose(
    spark, without_broadcasts
):
    good = [document(n, generate_text(n)) for n in range(150)] + [
        document(None, generate_text(1)),
        document(1, generate_text(1)),
    ]
    foreign_text = " ".join(word[::-1].upper() for word in generate_text(2, 25).split())
    bad = [
        document(1, generate_text(3).replace(" ", " | ")),
        document(301, foreign_text),
        document(302, "too short"),
    ]
    bad.append(
        document(
            303, " ".join(f"{'ha' * 30}{word}" for word in generate_text(4, 40).split())
        )
    )
    good.append(document(304, foreign_text, lang="zz"))
    rules = QualityRules(least_ratio=1.5, slack=0.0)
    assert rows_of(drop_rejected(table(spark, good + bad), rules)) == rows_of(
        table(spark, good)
    )


def test_default_rules_reject_shuffled_words_and_frequent_symbol_noise(spark):
    texts = [
        " ".join(f"{generate_text(100 * n + m, 8).capitalize()}." for m in range(30))
        for n in range(463)
    ]
    # The key, shuffled words and symbol noise are synthetic test data.
    good = [*texts[:399], f"{texts[399][:300]} KEY_0X9Z7Q5W3J1 {texts[399][300:400]}"]
    shuffled = [
        " ".join(random.Random(0).sample(text.split(), 240)) for text in texts[400:403]
    ]
    symbol_noise = [
        text.replace(" ", (" ~ ", "^^^ ")[n % 2]) for n, text in enumerate(texts[403:])
    ]
    docs = table(
        spark,
        [document(n, text) for n, text in enumerate(good + shuffled + symbol_noise)],
    )
    assert rows_of(evaluate_quality(docs, QualityRules()), "doc_id", "kept") == [
        (n, n < len(good)) for n in range(len(texts))
    ]


def test_filter_decisions_agree_with_quality_labels(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    evaluated = (
        queries.perplexity_rules(spark, sample_dir)
        .join(labels, "doc_id")
        .where("NOT base_failed")
        .toPandas()
    )
    assert (
        evaluated.kept[evaluated.quality == 1].all()
        and evaluated.kept[evaluated.quality == 0].mean() < 0.2
    )


def test_empty_corpus_returns_no_rows(spark):
    assert evaluate_quality(table(spark, [])).isEmpty()
