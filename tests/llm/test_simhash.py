"""Test SimHash grouping against bitwise reference fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from salesmart.llm import bk_trees, queries, simhash
from salesmart.operators.components import connected_components
from salesmart.scratch import create_inline_table
from tests.helpers import rows_of
from tests.llm.corpus import (
    ascii_lower,
    document,
    sort_rows,
    generate_edge_case_documents,
    generate_text,
    get_min_component_ids,
    table,
    split_words,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_duplicate_groups_match_brute_force(spark, tmp_path):
    rows = [
        *generate_edge_case_documents(),
        *(
            document(900 - n, f"{generate_text(n % 3, 400)} {generate_text(n, n % 7)}")
            for n in range(90)
        ),
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    links = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in links)
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        get_min_component_ids(ids, links),
        strict=True,
    )
    assert rows_of(queries.simhash_duplicates(spark, str(tmp_path))) == sort_rows(
        expected
    )


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash.fingerprint(b"same " * 140_000, 3) % 2**64 == reference_simhash(
        "same same same"
    )


def test_splits_oversized_buckets_without_losing_links(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 500)
    rng = random.Random(2)
    values = sorted(
        {
            -1 ^ sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(3, 6)))
            for _ in range(700)
        }
    )
    links = [
        (a, b)
        for a, b in combinations(range(len(values)), 2)
        if (values[a] ^ values[b]).bit_count() <= 3
    ]
    fingerprints = create_inline_table(
        spark, [(value,) for value in values], "fingerprint long"
    )
    components = connected_components(
        simhash.find_spanning_links(fingerprints, radius=3, tree_size=100)
    )
    assert rows_of(components) == [
        pair
        for pair in zip(values, get_min_component_ids(values, links))
        if pair[0] != pair[1]
    ]


@settings(deadline=None)
@given(
    st.sets(st.tuples(st.integers(0, 2), st.integers(-200, 200))), st.integers(0, 64)
)
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(entries, radius):
    buckets, values = np.array(sorted(entries), np.int64).reshape(-1, 2).T.copy()
    forest = bk_trees.build_forest(buckets, values)
    results = bk_trees.search(forest, buckets, values, radius)
    hit_batches = (zip(probes, forest.fingerprints[nodes]) for probes, nodes in results)
    assert sorted(
        hit for batch in hit_batches for hit in batch if values[hit[0]] != hit[1]
    ) == [
        (probe, value)
        for probe, probe_entry in enumerate(sorted(entries))
        for bucket, value in sorted(entries)
        if bucket == probe_entry[0]
        and 0 < ((value ^ probe_entry[1]) % 2**64).bit_count() <= radius
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [
        document(None, generate_text(1)),
        document(2, generate_text(2)),
        document(2, generate_text(3)),
        document(4, None),
    ]
    rows = [
        *expected,
        *expected,
        document(1, generate_text(1).replace("k", "K")),
        document(5, ""),
    ]
    assert rows_of(simhash.drop_near_duplicates(table(spark, rows))) == rows_of(
        table(spark, expected)
    )


def test_empty_corpus_returns_no_groups_and_small_tree_size_raises(spark):
    assert simhash.find_near_duplicate_groups(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="tree"):
        simhash.find_near_duplicate_groups(table(spark, []), tree_size=4)
