"""Test source mixing against a reference that iteratively caps targets and redistributes the excess."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm.mixing import MixConfig, mix_documents, plan_mix
from salesmart.llm.queries import MIX_CONFIG
from tests.helpers import get_physical_plan, rows_of
from tests.llm.corpus import (
    document,
    sort_rows,
    generate_edge_case_documents,
    generate_text,
    table,
    split_words,
)


def reference_mixture_targets(sizes, weights, budget_fraction, max_epochs):
    targets, remaining_budget = {}, budget_fraction * sum(sizes.values())
    while active_sources := [
        source for source in sizes if source not in targets and weights[source]
    ]:
        quotas = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, active_sources))
            for source in active_sources
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in quotas
            if quotas[source] > max_epochs * sizes[source]
        }
        targets |= capped or quotas
        remaining_budget -= sum(capped.values())
    return dict.fromkeys(sizes, 0) | targets


@pytest.mark.parametrize(
    "recipe",
    [MIX_CONFIG, MixConfig({"s0": 1, "s1": 3, None: 0.1}, share=0.1, max_epochs=5)],
)
def test_plan_approximates_source_targets_using_full_epochs_first(
    spark, without_broadcasts, recipe
):
    rows = [
        *generate_edge_case_documents(),
        *(document(200 + n, generate_text(n), source="😀￿Z"[n % 3]) for n in range(30)),
    ]
    rows.append(document(300, "", source="wordless"))
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    cycled_weights = {
        source: MIX_CONFIG.weights[index % 3]
        for index, source in enumerate(sorted_sources)
    }
    weights = cycled_weights if recipe is MIX_CONFIG else Counter(recipe.weights)
    plan = plan_mix(table(spark, rows), recipe).collect()
    assert sort_rows((row.doc_id, row.size) for row in plan) == sort_rows(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in reference_mixture_targets(
        sizes, weights, recipe.share, recipe.max_epochs
    ).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'a' AS source"
    )
    config = MixConfig([1], share=0.05)
    quality = 1 + 3 * (F.col("doc_id") % 2)
    plans = (plan_mix(df, config, quality) for df in (docs, docs.repartition(7)))
    sample, repartitioned_sample = (rows_of(plan.where("taken > 0")) for plan in plans)
    assert sample == repartitioned_sample and len(sample) == 1000
    assert sum(row[0] % 2 for row in sample) == pytest.approx(795, abs=50)


def test_mix_repeats_rows_unchanged_without_python_udfs(spark):
    docs = table(spark, generate_edge_case_documents())
    mixed = mix_documents(docs, MixConfig([1], share=9, max_epochs=2))
    assert rows_of(mixed) == sort_rows(
        row for row in rows_of(docs) * 2 if split_words(row[1])
    )
    assert not any(
        keyword in get_physical_plan(mixed)
        for keyword in ("Python", "Pandas", "InArrow")
    )


def test_empty_corpus_returns_empty_mix(spark):
    assert mix_documents(table(spark, []), MIX_CONFIG).isEmpty()
