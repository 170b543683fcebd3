"""Test subword IDs against the ``tokenizers`` library, and packed sequences against their source documents."""

import os
import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesmart.llm import queries
from salesmart.llm.bin_search import (
    pack_best_fit_decreasing,
    bin_count_lower_bound,
    improve_packing,
)
from salesmart.llm.packing import assemble_sequences, pack_documents
from salesmart.llm.subwords import DEFAULT_FILE, SubwordEncoder
from tests.helpers import rows_of
from tests.llm.corpus import (
    document,
    sort_rows,
    generate_edge_case_documents,
    generate_text,
    table,
)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "a",
    "É",
    "'s",
    "7",
    "—",
    "語",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return SubwordEncoder()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        chunks, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "xy" * 600, " " * 1200])).map("".join)
        | st.text()
    )
)
def test_token_ids_match_tokenizers_library(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(["sliced away", *texts])[1:])
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_encodes_added_token_literal_as_its_token_id(encoder):
    ids, offsets = encoder.encode(
        pa.array(["a", "a <|endoftext|> b", "<|endoftext|>", "", " b"])
    )
    assert ids.tolist() == [
        64,
        64,
        220,
        50256,
        275,
        50256,
        275,
    ] and offsets.tolist() == [0, 1, 5, 6, 6, 7]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        SubwordEncoder(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_only_first_chunk_of_a_document_may_be_below_capacity(spark, ids_of):
    rows = [
        *generate_edge_case_documents(),
        *(document(size, " a" * size) for size in (1022, 1023, 1024, 2047)),
    ]
    expected = []
    for id, text, *_ in rows:
        ids = np.array([*ids_of(text), 2], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                (
                    id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    chunks = queries.build_packed_chunks(table(spark, rows))
    assert rows_of(
        chunks, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    assert max(get_sequence_lengths(chunks)) == 1024


def test_sharded_packing_is_near_optimal_and_round_trips_documents(
    spark, encoder, ids_of
):
    texts = [generate_text(n, n % 13) for n in range(900)]
    docs = table(spark, [document(n, text) for n, text in enumerate(texts)])
    chunks = pack_documents(docs, encoder, capacity=64, end_id=0, pieces_per_shard=300)
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) <= 64 and len(lengths) <= sum(lengths) / 64 + 4
    for _, ids, doc_ids, offsets in rows_of(assemble_sequences(chunks)):
        segments = np.split(np.frombuffer(ids, "<u4"), offsets[1:])
        assert [segment.tolist() for segment in segments] == [
            [*ids_of(texts[id]), 0] for id in doc_ids
        ]


def test_empty_corpus_returns_no_chunks(spark):
    assert queries.build_packed_chunks(table(spark, [])).isEmpty()


def test_local_search_uses_fewer_bins_than_best_fit_decreasing():
    assert len(pack_best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert (
        list(
            map(
                sorted,
                improve_packing(pack_best_fit_decreasing([4, 4, 3, 3, 3, 3], 10), 10),
            )
        )
        == [[3, 3, 4]] * 2
    )
    lengths = random.Random(0).choices(range(200, 500), k=1500)
    initial_bins = pack_best_fit_decreasing(lengths, 1024)
    lower_bound = bin_count_lower_bound(np.array(lengths), 1024)
    assert len(improve_packing(initial_bins, 1024)) - lower_bound < 2 / 3 * (
        len(initial_bins) - lower_bound
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=40))
def test_local_search_preserves_items_and_reaches_local_optimum(lengths):
    bins = improve_packing([[length] for length in lengths], 30)
    lower_bound = bin_count_lower_bound(np.array(lengths, int), 30)
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert (
        all(sum(items) <= 30 for items in bins)
        and len(bins) >= lower_bound >= sum(lengths) / 30
    )
    for source, target in permutations(bins if len(bins) > lower_bound else [], 2):
        for n_out, n_in in ((1, 0), (1, 1), (2, 1), (1, 2)):
            deltas = {
                sum(outgoing) - sum(incoming)
                for outgoing in combinations(source, n_out)
                for incoming in combinations(target, n_in)
            }
            assert not any(
                0 < delta <= 30 - sum(target) and sum(target) + delta > sum(source)
                for delta in deltas
            )
