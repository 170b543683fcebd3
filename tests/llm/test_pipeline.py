"""Test that each corpus pipeline stage's output feeds the next. The junk text and password are synthetic."""

from collections import Counter

import corpus_pipeline
from salesmart.scratch import materialize_to_parquet
from tests.helpers import rows_of, collect_column
from tests.llm.corpus import document, generate_text, table


def test_each_stage_consumes_previous_stage_output(spark):
    clean = [document(n, generate_text(n), source="ab"[n % 2]) for n in range(60)] + [
        document(60, generate_text(60), None, None)
    ]
    doc_with_secret = document(
        61, f"{generate_text(61, 200)} password=madeUpForTheTest", source="a"
    )
    duplicates = [clean[0], document(70, generate_text(1).replace(" ", "  ", 1))]
    low_quality = [
        document(80, None),
        document(81, "too short"),
        document(82, generate_text(82).replace(" ", "%%% ")),
    ]
    results = [
        docs := table(spark, [*clean, doc_with_secret, *duplicates, *low_quality])
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_to_parquet(stage(spark, results[-1], "")))
    _, filtered, deduplicated, masked, mixed, packed = results

    assert all(
        result.dtypes == docs.dtypes
        for result in (filtered, deduplicated, masked, mixed)
    )
    assert rows_of(filtered) == rows_of(
        table(spark, [*clean, doc_with_secret, *duplicates])
    )
    assert rows_of(deduplicated) == rows_of(table(spark, [*clean, doc_with_secret]))
    redacted_doc = document(
        61, f"{generate_text(61, 200)} password=[REDACTED]", source="a"
    )
    assert rows_of(masked) == rows_of(table(spark, [*clean, redacted_doc]))
    source_counts = Counter(collect_column(mixed, "source"))
    assert (
        set(rows_of(mixed)) <= set(rows_of(masked))
        and source_counts["a"] > 2 * source_counts["b"]
        and source_counts[None] == 3
    )
    assert collect_column(packed.filter("piece = 0"), "doc_id") == collect_column(
        mixed, "doc_id"
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and "sequence_id" in result.columns
