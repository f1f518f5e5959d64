"""NumPy and Arrow helpers for processing record batches within a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that a task tokenizes at a time. The resulting per-word arrays use about 30x as much memory.
SLICE_BYTES = 4 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened in order, with each word's ``vocabulary`` index and source row."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def combine_hashes(*arrays: np.ndarray) -> np.ndarray:
    """Combine unsigned integer arrays element-wise into hashes whose high bits are well mixed."""
    combined = np.full(len(arrays[0]), len(arrays), np.uint64)
    for values in arrays:
        combined += values
        combined *= _ODD_MULTIPLIER
    return combined


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total cost exceeds the budget by at most that of their last item."""
    starts = run_starts((np.cumsum(costs) - costs) // budget)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    )


def slice_texts(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch of texts at row boundaries into slices of about ``size`` bytes."""
    return slice_by_budget(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def unflatten_lists(elements: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Rebuild a list array from the output of ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), elements
    )
