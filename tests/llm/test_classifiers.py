"""Test the quality and toxicity classifiers on held-out labels and edge cases. Insults and junk text are synthetic."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesmart.llm import deobfuscation, queries
from salesmart.llm.compression_quality import CompressionClassifier
from salesmart.llm.deobfuscation import Deobfuscator
from salesmart.llm.documents import in_fold, sample_labelled_examples
from salesmart.llm.toxicity import ToxicityClassifier
from salesmart.scratch import create_inline_table
from tests.helpers import rows_of, collect_column
from tests.llm.corpus import (
    document,
    generate_edge_case_documents,
    generate_text,
    table,
)

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ("blockhead", "nitwit", "dullard")
OBFUSCATED_INSULTS = {
    "bl0ckh3@d": "blockhead",
    "N!TW1T!": "nitwit!",
    "d u l l a r d": "dullard",
    "n.i.t.w.i.t": "nitwit",
    "niiiiitwiiiit": "nitwit",
    "duuullllllard": "dullard",
    "b l 0 c k h 3 a d": "blockhead",
    "bloc khead": "blockhead",
    "kalo 555-0100 renis": "kalo 555-0100 renis",
}


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(n)} {' '.join(rng.choices(INSULTS, k=2 * (n % 4 == 0)))}"
        for n in range(200)
    ]
    labels = create_inline_table(
        spark, [(n, int(n % 4 == 0)) for n in range(200)], LABEL_SCHEMA
    )
    return ToxicityClassifier.fit(
        table(spark, itertools.starmap(document, enumerate(texts))), labels
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.compression_quality, "quality", 5, 0),
        (queries.deobfuscated_toxicity, "toxic", 4, 2),
    ],
)
def test_held_out_accuracy_is_high_for_both_classes(
    spark, large_dir, query, label, folds, fold
):
    result = query(spark, large_dir).toPandas()
    assert len(result) == queries.read_table(spark, large_dir, "documents").count()
    assert list(result.held_out) == [
        zlib.crc32(str(id).encode()) % folds == fold for id in result.doc_id
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.3)).all()
    )
    held_out = result[result.held_out].merge(
        queries.read_table(spark, large_dir, "labels").toPandas()
    )
    assert (held_out.predicted == held_out[label]).mean() >= 0.97
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() >= 0.85
    assert held_out.score.mean() == pytest.approx(held_out[label].mean(), abs=0.02)


def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_quality = F.when(in_fold(5, 0), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    constant_metadata_docs = docs.withColumns(
        {"lang": F.lit("xx"), "source": F.lit("any")}
    )
    constant_metadata_docs.repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = rows_of(queries.compression_quality(spark, sample_dir))
    assert rows_of(queries.compression_quality(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("classifier", [CompressionClassifier, ToxicityClassifier])
@pytest.mark.parametrize(
    "labels",
    [[(10, 1), (12, 1)], [*((n, n % 2) for n in range(110)), (None, 1), (13, None)]],
)
def test_scores_every_edge_case_document(spark, classifier, labels):
    docs = table(spark, generate_edge_case_documents())
    scores = rows_of(
        classifier.fit(docs, create_inline_table(spark, labels, LABEL_SCHEMA)).score(
            docs
        ),
        "doc_id",
        "score",
    )
    assert [id for id, _ in scores] == collect_column(docs, "doc_id")
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[100] == dict(scores)[101]


@pytest.mark.parametrize("classifier", [CompressionClassifier, ToxicityClassifier])
def test_classifier_fit_on_empty_corpus_returns_neutral_score(spark, classifier):
    model = classifier.fit(
        table(spark, []), create_inline_table(spark, [], LABEL_SCHEMA)
    )
    assert model.score(table(spark, [])).isEmpty()
    assert collect_column(
        model.score(table(spark, [document(1, generate_text(1))])), "score"
    ) == [0.5]


def test_sampling_caps_examples_and_drops_conflicting_labels(spark):
    labels = create_inline_table(
        spark,
        [(10, 0), (10, 1), (12, 0), (12, 0), (13, 7), *((n, 1) for n in range(20, 99))],
        LABEL_SCHEMA,
    )
    assert collect_column(
        sample_labelled_examples(
            table(spark, generate_edge_case_documents()), labels, 5
        ),
        "label",
    ) == [0, 1, 1, 1, 1, 1]


def test_deobfuscation_restores_insults_and_preserves_plain_text(spark, toxicity):
    expected = {**OBFUSCATED_INSULTS, generate_text(500): generate_text(500), "": ""}
    docs = table(spark, itertools.starmap(document, enumerate(expected)))
    restored = deobfuscation.deobfuscate_text(docs, toxicity.deobfuscator)
    assert rows_of(restored, "doc_id", "restored") == list(enumerate(expected.values()))


def test_obfuscated_and_plain_insults_score_equally(spark, toxicity):
    suffixes = ["kalo kalo", "nitwit dullard", "n1tw1t d u l l a r d"]
    docs = table(
        spark,
        [
            document(n, f"{generate_text(900)} {suffix}")
            for n, suffix in enumerate(suffixes)
        ],
    )
    (_, clean_score, _), (_, plain_score, cues), (_, obfuscated_score, _) = rows_of(
        toxicity.score(docs)
    )
    assert (
        clean_score < 0.1
        and plain_score > 0.9
        and obfuscated_score == pytest.approx(plain_score)
    )
    assert {"nitwit", "dullard"} <= set(cues)


def test_viterbi_finds_minimum_cost_path(toxicity):
    model: Deobfuscator = toxicity.deobfuscator.value
    rng = random.Random(1)
    spans = [
        "".join(rng.choices("nitwl1!0.7", k=rng.randint(1, 6))) for _ in range(150)
    ]
    decoded = model.decode(pa.array(spans))
    for span, restored in zip(
        spans, decoded.distinct.take(decoded.codes).to_pylist(), strict=True
    ):
        candidates, costs = model._lattice(
            np.array(list(map(ord, f"{span}\n")), np.int32)
        )
        choices = [
            [pair for pair in zip(*column) if np.isfinite(pair[1])]
            for column in zip(candidates.T, costs.T)
        ]
        min_costs = {}
        for path in itertools.product(*choices):
            code_points = [code_point for code_point, _ in path if code_point >= 0]
            ngrams = deobfuscation._encode_ngrams(
                deobfuscation._build_symbol_table()[code_points]
            )
            path_cost = sum(cost for _, cost in path) + model.costs[ngrams].sum()
            text = "".join(map(chr, code_points[:-1]))
            min_costs[text] = min(path_cost, min_costs.get(text, np.inf))
        assert min_costs[restored] == pytest.approx(min(min_costs.values()), abs=1e-3)
