"""Batch subword tokenization using a byte-level BPE file from the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from salesmart.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_FILE = "byte_bpe_50k.json"
LONG_WORD_BYTES = 1000

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class SubwordEncoder:
    """Batch encoder that produces the same token ids as ``tokenizers`` with ``add_special_tokens=False``.

    Subwords never cross the space before a word, so each distinct word in a slice is encoded only once.
    Words are encoded by ``tiktoken`` with the file's vocabulary, which is several times faster. Very long words,
    which can exceed the limits of its regex engine, fall back to ``tokenizers``, as do entire texts that contain
    an added token. ``path`` is read by the process that constructs the encoder, and defaults to ``DEFAULT_FILE``
    in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | None = None):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                "expected byte-level BPE without a normalizer or an added space"
            )
        self.size = (
            max(
                [
                    *config["model"]["vocab"].values(),
                    *(token["id"] for token in config["added_tokens"]),
                ]
            )
            + 1
        )
        self._added = [token["content"] for token in config["added_tokens"]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        has_added_token = np.zeros(len(texts), bool)
        for token in self._added:
            has_added_token |= (
                pc.match_substring(texts, token)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
        if not has_added_token.any():
            return self._encode_ordinary(texts)
        ids, offsets = self._encode_ordinary(pc.if_else(has_added_token, "", texts))
        fallback_ids = [
            self._general.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts.filter(has_added_token)
        ]
        lengths = np.diff(offsets)
        lengths[has_added_token] = list(map(len, fallback_ids))
        insert_positions = np.repeat(
            offsets[:-1][has_added_token], lengths[has_added_token]
        )
        return np.insert(
            ids, insert_positions, np.concatenate(fallback_ids)
        ), lengths_to_offsets(lengths)

    def _encode_ordinary(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: max(len(data) - 1, 0)] = _is_word_start(data[:-1], data[1:])
        is_boundary[text_offsets[text_offsets > 0] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, offsets = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = np.diff(offsets)[codes]
        return (
            ids[concat_ranges(offsets[codes], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each run of words in a single call, then recover word boundaries from the subword byte lengths."""
        data, offsets = get_bytes_and_offsets(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_long = lengths > LONG_WORD_BYTES
        can_extend_run = (
            (lengths > 1)
            & _is_word_start(data[starts], data.take(starts + 1, mode="clip"))
            & (starts > 0)
        )
        encoded_runs = [np.empty(0, np.uint32)]
        for run_start, run_end in pairwise(
            [
                *np.flatnonzero(~can_extend_run | is_long | np.roll(is_long, 1)),
                len(words),
            ]
        ):
            text = data[offsets[run_start] : offsets[run_end]].tobytes().decode()
            if is_long[run_start]:
                encoded_runs.append(
                    np.array(
                        self._general.encode(text, add_special_tokens=False).ids,
                        np.uint32,
                    )
                )
            else:
                encoded_runs.append(
                    self._fast.encode_to_numpy(text, disallowed_special=())
                )
        ids = np.concatenate(encoded_runs)
        return ids, np.searchsorted(
            lengths_to_offsets(self._subword_bytes[ids]), offsets
        )

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        """Mapping from subword bytes to BPE rank.

        The tokenizer file stores printable bytes as themselves and all others as characters starting at U+0100.
        """
        printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
        non_printable = [byte for byte in range(256) if byte not in printable]
        codepoint_to_byte = dict(enumerate(non_printable, 256))
        vocabulary = json.loads(self._definition)["model"]["vocab"]
        return {
            subword.translate(codepoint_to_byte).encode("latin-1"): rank
            for subword, rank in vocabulary.items()
        }

    @cached_property
    def _subword_bytes(self) -> np.ndarray:
        lengths = np.zeros(self.size, np.int32)
        lengths[list(self._ranks.values())] = list(map(len, self._ranks))
        return lengths

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        # Register a placeholder: with no special tokens, tiktoken's scan for them would match at every character.
        placeholder_tokens = {"<|unused|>": self.size}
        return tiktoken.Encoding(
            "subwords",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=placeholder_tokens,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _is_word_start(byte: np.ndarray, next_byte: np.ndarray) -> np.ndarray:
    return (byte == ord(" ")) & ~_MAY_BE_SPACE.take(next_byte)
