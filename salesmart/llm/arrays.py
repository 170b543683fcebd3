"""Utilities for ragged data stored as flat NumPy arrays with offsets, including conversion to and from Arrow."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in text order, with each word's index into ``distinct`` and its source row."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts into words on ASCII whitespace (U+0020 and U+0009 to U+000D)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    row_indices = pc.list_parent_indices(word_lists).to_numpy()
    non_empty = pc.binary_length(words).to_numpy() > 0
    if not non_empty.all():
        words = words.filter(non_empty)
        row_indices = row_indices[non_empty]
    encoded = words.dictionary_encode()
    return TokenizedWords(encoded.dictionary, encoded.indices.to_numpy(), row_indices)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each input value's index into them. Uses hashing rather than sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def group_values_by_row(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, row_count: int
) -> pa.Array:
    """Group values into one list per row. Values must already be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=row_count)), values
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``values`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find). On entry and exit, ``roots`` maps items to their set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
