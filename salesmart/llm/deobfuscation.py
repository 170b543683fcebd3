"""Text deobfuscation using a noisy channel model and a character-level language model.

Each observed character has a few candidates: keep it, replace it with a letter it resembles, or delete it
if it is a repeat or a separator. Each candidate has a channel cost in nats. The Viterbi algorithm finds the
lowest-cost path through this lattice under the channel costs and a character 4-gram model fitted on the corpus.

The model resets its context at word boundaries, so a text can be split on spaces into spans that are decoded
independently. All distinct spans in a slice are decoded in one vectorized pass. A space stays inside a span, where
it may be deleted, if it lies between single characters or the model finds the two sides far more likely when joined.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.arrays import (
    TokenizedWords,
    group_values_by_row,
    concat_ranges,
    is_run_start,
    split_words,
)
from salesmart.llm.batches import (
    Columns,
    map_partitions,
    map_column_slices,
    slice_batches,
)
from salesmart.llm.documents import sanitized_text

# Characters commonly substituted for letters: leetspeak, then Cyrillic homoglyphs.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"},
    **{"а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x"},
}
SEPARATORS = " .-_*~\u00ad\u200b\u200c\u200d"

FIRST_SYMBOL_COST = 3.0
FURTHER_SYMBOL_COST = 0.25
HOMOGLYPH_COST = 2.5
DOUBLED_LETTER_COST = 5.0
ELONGATION_COST = 0.5
SPELT_OUT_COST = 1.0
SPLIT_WORD_COST = 9.0

NGRAM_ORDER = 4
# The word boundary (0), a to z, and shared buckets for all other letters.
ALPHABET_SIZE = 48
MAX_LATTICE_LENGTH = 128
SLICE_BYTES = 1 << 20

_NO_SYMBOL = -1
_SPACE, _SPAN_END = map(ord, " \n")


@dataclass(frozen=True)
class Deobfuscator:
    """Noisy channel decoder. ``costs[ngram]`` is the negative log probability of the last symbol given the first three."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit the n-gram model on ``text``. At most ``ALPHABET_SIZE ** NGRAM_ORDER`` counts are emitted per task or collected."""
        partial_counts = map_partitions(
            docs.select(sanitized_text()), _count_ngrams, "gram int, count long"
        )
        observed_counts = (
            partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.float32)
        counts[observed_counts["gram"].to_numpy()] = observed_counts["count"].to_numpy()
        costs = -np.log(
            np.maximum(
                _witten_bell(counts.reshape((ALPHABET_SIZE,) * NGRAM_ORDER)), 1e-9
            )
        ).ravel()
        costs[0] = 0
        return cls(costs)

    def decode(self, texts: pa.Array) -> TokenizedWords:
        """Return the deobfuscated spans of ``texts``. A span is usually one word and may include punctuation."""
        code_points = _to_code_points(texts).copy()
        space_indices = np.flatnonzero(code_points == _SPACE)
        code_points[space_indices[~self._may_vanish(code_points, space_indices)]] = (
            _SPAN_END
        )
        lines = pa.array(
            code_points.tobytes().decode("utf-32-le").split("\t")[:-1], pa.string()
        )
        spans = pc.split_pattern(lines, "\n")
        encoded = spans.flatten().dictionary_encode()
        restored = self._decode_spans(
            "\n".join([*encoded.dictionary.to_pylist(), ""])
        ).split("\n")[:-1]
        return TokenizedWords(
            pa.array(restored),
            encoded.indices.to_numpy(),
            pc.list_parent_indices(spans).to_numpy(),
        )

    def _may_vanish(
        self, code_points: np.ndarray, space_indices: np.ndarray
    ) -> np.ndarray:
        symbols = _build_symbol_table().take(code_points)
        context_windows = np.pad(symbols, NGRAM_ORDER - 1).take(
            space_indices + np.arange(2 * NGRAM_ORDER - 1)[:, None]
        )
        split_cost, joined_cost = (
            self.costs.take(_encode_ngrams(window)[NGRAM_ORDER - 1 :]).sum(axis=0)
            for window in (
                context_windows,
                np.delete(context_windows, NGRAM_ORDER - 1, axis=0),
            )
        )
        return (
            split_cost - joined_cost > SPLIT_WORD_COST
        ) | _is_between_single_letters(symbols > 0)[space_indices]

    def _decode_spans(self, spans: str) -> str:
        """Decode newline-terminated spans. Lattices with a single path are left unchanged."""
        code_points = np.frombuffer(spans.encode("utf-32-le"), np.int32).copy()
        candidates, costs = self._lattice(code_points)
        lengths = np.diff(np.flatnonzero(code_points == _SPAN_END), prepend=-1)
        starts = np.flatnonzero(
            concat_ranges(np.zeros_like(lengths), lengths) % MAX_LATTICE_LENGTH == 0
        )
        lengths = np.diff(starts, append=len(code_points))
        is_ambiguous = np.logical_or.reduceat(
            np.isfinite(costs[1:]).any(axis=0), starts
        )
        for positions, best_candidates in self._viterbi(
            candidates, costs, starts[is_ambiguous], lengths[is_ambiguous]
        ):
            code_points[positions] = best_candidates
        return code_points[code_points != _NO_SYMBOL].tobytes().decode("utf-32-le")

    def _lattice(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return four candidates per character (keep, delete, two substitutions) and their costs, infinite if invalid."""
        is_letter = _build_symbol_table().take(code_points) > 0
        candidates = np.full((4, len(code_points)), _NO_SYMBOL, np.int32)
        costs = np.full(candidates.shape, np.inf, np.float32)
        is_symbol = ~is_letter & (code_points > _SPACE)
        candidates[0] = code_points
        costs[0] = is_symbol * np.where(
            np.roll(is_symbol, 1), FURTHER_SYMBOL_COST, FIRST_SYMBOL_COST
        )
        is_interior = (np.roll(code_points, 1) != _SPAN_END) & (
            np.roll(code_points, -1) != _SPAN_END
        )
        is_separator = is_interior & np.isin(code_points, list(map(ord, SEPARATORS)))
        costs[1, is_separator] = np.where(
            _is_between_single_letters(is_letter)[is_separator],
            SPELT_OUT_COST,
            SPLIT_WORD_COST,
        )
        is_repeat = (code_points == np.roll(code_points, 1)) & (
            code_points != _SPAN_END
        )
        is_elongated = np.roll(is_repeat, 1) | np.roll(is_repeat, -1)
        costs[1, is_repeat] = np.where(
            is_elongated[is_repeat], ELONGATION_COST, DOUBLED_LETTER_COST
        )
        for character, letters in HOMOGLYPHS.items():
            positions = np.flatnonzero(code_points == ord(character))
            for candidate_index, letter in enumerate(letters, 2):
                (
                    candidates[candidate_index, positions],
                    costs[candidate_index, positions],
                ) = (ord(letter), HOMOGLYPH_COST)
        return candidates, costs

    def _viterbi(
        self,
        candidates: np.ndarray,
        costs: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions and code points along each lattice's best path. Paths with the same context are merged."""
        num_contexts = ALPHABET_SIZE ** (NGRAM_ORDER - 1)
        lattice = active_paths = np.arange(len(starts))
        context = np.zeros(len(starts), np.int64)
        path_cost = np.zeros(len(starts), np.float32)
        steps = []
        for step in range(lengths.max(initial=0)):
            path_index, candidate_index = np.nonzero(
                np.isfinite(costs[:, starts[lattice[active_paths]] + step].T)
            )
            backpointer = active_paths[path_index]
            lattice = lattice[backpointer]
            context = context[backpointer]
            position = starts[lattice] + step
            code_point = candidates[candidate_index, position]
            symbol = _build_symbol_table()[code_point]
            is_emitted = code_point != _NO_SYMBOL
            ngram = context * ALPHABET_SIZE + symbol
            path_cost = (
                path_cost[backpointer]
                + costs[candidate_index, position]
                + self.costs[ngram] * is_emitted
            )
            is_final = lengths[lattice] == step + 1
            context = (
                np.where(is_emitted, ngram % num_contexts * (symbol > 0), context)
                * ~is_final
            )
            state = lattice * num_contexts + context
            order = np.lexsort((path_cost, state))
            best = order[is_run_start(state[order])]
            lattice = lattice[best]
            context = context[best]
            path_cost = path_cost[best]
            active_paths = np.flatnonzero(~is_final[best])
            steps.append(
                (
                    backpointer[best],
                    position[best],
                    code_point[best],
                    np.flatnonzero(is_final[best]),
                )
            )
        best_paths = np.empty(0, np.int64)
        for backpointer, position, code_point, finished_paths in reversed(steps):
            best_paths = np.concatenate([best_paths, finished_paths])
            yield position[best_paths], code_point[best_paths]
            best_paths = backpointer[best_paths]


def deobfuscate_text(df: DataFrame, deobfuscator: Broadcast) -> DataFrame:
    """Replace ``text`` with a deobfuscated ``restored`` column, lowercased and single-spaced. Nulls become empty strings."""

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        spans = deobfuscator.value.decode(batch["text"])
        return [
            pc.binary_join(
                group_values_by_row(
                    spans.distinct.take(spans.codes), spans.rows, batch.num_rows
                ),
                " ",
            )
        ]

    texts = df.drop("restored").withColumn("text", sanitized_text())
    return map_column_slices(
        texts, decode_batch, "restored string", slice_bytes=SLICE_BYTES
    )


@cache
def _build_symbol_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to model symbol."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.int32)
    symbols = np.where(
        np.char.isalpha(code_points.view("U1")),
        27 + code_points % (ALPHABET_SIZE - 27),
        0,
    )
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return symbols.astype(np.uint8)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.int64)
    for batch in slice_batches(batches, slice_bytes=SLICE_BYTES):
        np.add.at(
            counts,
            _encode_ngrams(_build_symbol_table().take(_to_code_points(batch["text"]))),
            1,
        )
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    yield [observed_ngrams, counts[observed_ngrams]]


def _to_code_points(texts: pa.Array) -> np.ndarray:
    """Concatenate texts into one code point array, with each text lowercased, single-spaced and tab-terminated."""
    words = split_words(texts)
    lowercase_words = pc.utf8_lower(words.distinct).take(words.codes)
    normalized_texts = pc.binary_join(
        group_values_by_row(lowercase_words, words.rows, len(texts)), " "
    ).to_pylist()
    return np.frombuffer(
        "\t".join([*normalized_texts, ""]).encode("utf-32-le"), np.int32
    )


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Encode each symbol along the first axis, with its preceding context in the same word, as one integer."""
    ngrams = symbols.astype(np.int32)
    in_word = np.ones(symbols.shape, bool)
    for lag in range(1, NGRAM_ORDER):
        in_word[lag:] &= symbols[:-lag] > 0
        ngrams[lag:] += symbols[:-lag] * in_word[lag:] * np.int32(ALPHABET_SIZE**lag)
    return ngrams


def _is_between_single_letters(is_letter: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that have no letter two positions away on either side."""
    return ~np.roll(is_letter, 2) & ~np.roll(is_letter, -2)


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell probabilities along the last axis, weighting the lower order by the number of distinct continuations."""
    lower_order_probs = (
        _witten_bell(counts.sum(axis=0))
        if counts.ndim > 1
        else np.float32(1 / ALPHABET_SIZE)
    )
    num_continuations = np.maximum(
        np.count_nonzero(counts, axis=-1, keepdims=True), 1
    ).astype(np.float32)
    return (counts + num_continuations * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + num_continuations
    )
