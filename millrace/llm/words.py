"""Utilities for splitting batches of texts into words and hashing them, using flat arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Maximum bytes of text that a task processes at once. A text above this limit is processed on its own.
SLICE_BYTES = 3 * 2**20

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` spans ``values[bounds[i] : bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        return string_hashes(encoded.dictionary)[encoded.indices.to_numpy()]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return Words(
        words.filter(is_nonempty),
        counts_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each string."""
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair."""
    mixed = first * _GOLDEN
    mixed += np.asarray(second).astype(np.uint64, copy=False)
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values in O(log width) passes. Hashes are not comparable across widths."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, with the total size as the last element."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand group sizes into the group index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``SLICE_BYTES`` of text, to bound per-task memory usage."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column."""
    for batch in batches:
        for text_slice in text_slices(batch["text"]):
            yield batch[text_slice]
