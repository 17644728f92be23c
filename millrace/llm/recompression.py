"""Recompression (Jeż, 2015): locally consistent parsing, so identical passages share symbols at any position.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the symbols into left
and right sets, and replaces each adjacent left-right pair with a new symbol. A symbol's ``name`` is a hash of what it
replaces, and its side is determined by that hash and the round. All tasks therefore assign consistent names, as a
corpus-wide dictionary would, without having to share one.

Identical passages are parsed identically except near their boundaries. To bound this exactly, each symbol tracks its
context: the range of words inspected to build it. The same context always produces the same symbol.
"""

from typing import NamedTuple

import numpy as np

from millrace.llm.words import combine_hashes

# Symbols of this many words rarely match by chance, so longer ones get no extra priority.
_DISTINCTIVE_WORDS = 6

# Bit field widths of a symbol's priority, least significant first. The length in words occupies the bits above them.
_SERIAL_BITS, _NAME_BITS, _REACH_BITS = 24, 20, 16

MAX_WINDOW = 2**_REACH_BITS - 1


class Symbols(NamedTuple):
    """Parallel arrays of symbol hashes (``name``), word spans ``[start, end)`` and context spans ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's hash and occurrence index for each sliding window of ``window`` word hashes.

    The anchor is the highest-priority symbol whose context lies inside the window, so identical windows have the same
    anchor hash at the same offset. A single word is its own context, so every window has an anchor. Symbols are ranked
    by length, then by the number of windows containing their context. Supports up to eight million words per call.
    """
    symbols = interior_symbols(words, window)
    n_windows = window - (symbols.high - symbols.low) + 1
    priority = (
        np.minimum(symbols.end - symbols.start, _DISTINCTIVE_WORDS).astype(np.int64)
        << _REACH_BITS
        | n_windows
    )
    priority = priority << _NAME_BITS | (symbols.name >> (64 - _NAME_BITS)).astype(
        np.int64
    )
    priority = priority << _SERIAL_BITS | np.arange(len(priority))
    # A symbol is a candidate for ``n_windows`` consecutive windows, the first of which ends where its context ends.
    max_priority_by_end = _max_over_covering_ranges(
        priority, symbols.high, n_windows, len(words) + window
    )
    anchor_idx = max_priority_by_end[window : len(words) + 1] & (2**_SERIAL_BITS - 1)
    return symbols.name[anchor_idx], anchor_idx


def interior_symbols(words: np.ndarray, window: int) -> Symbols:
    """Return all symbols whose context fits in a window, ordered by level and then from left to right."""
    positions = np.arange(len(words), dtype=np.int32)
    level = Symbols(words, positions, positions + 1, positions, positions + 1)
    candidates = [level]
    # Each round shortens the sequence by a quarter. Stop when a typical symbol spans half a window.
    for round_idx in range(int(np.ceil(np.log(max(window / 2, 1)) / np.log(4 / 3)))):
        level, runs = _compress_runs(level, words)
        level, pairs = _compress_pairs(level, round_idx, len(words))
        for symbols in (runs, pairs):
            fits_window = (
                (symbols.high - symbols.low <= window)
                & (symbols.low >= 0)
                & (symbols.high <= len(words))
            )
            candidates.append(symbols.take(np.flatnonzero(fits_window)))
    return Symbols(*map(np.concatenate, zip(*candidates)))


def _compress_runs(level: Symbols, words: np.ndarray) -> tuple[Symbols, Symbols]:
    """Merge runs of identical symbols. Return the next level and the newly created symbols."""
    # One differing word is usually enough to tell neighbours apart. Otherwise the whole neighbour is inspected.
    first_words = words[level.start]
    last_words = words[level.end - 1]
    inspect_left = np.append(True, last_words[1:] == last_words[:-1])
    inspect_right = np.append(first_words[1:] == first_words[:-1], True)
    low, high = _expand_contexts(level, inspect_left, inspect_right, len(words))
    level = level._replace(
        low=np.minimum(low, level.start - 1), high=np.maximum(high, level.end + 1)
    )

    merged, sizes = _merge_symbols(
        level, np.append(False, level.name[1:] == level.name[:-1])
    )
    run_idx = np.flatnonzero(sizes > 1)
    merged.name[run_idx] = combine_hashes(merged.name[run_idx], sizes[run_idx])
    return merged, merged.take(run_idx)


def _compress_pairs(
    level: Symbols, round_idx: int, word_count: int
) -> tuple[Symbols, Symbols]:
    """Merge left-right pairs, with sides set by hash bit ``round_idx``. Return the next level and the new symbols."""
    is_left = level.name & np.uint64(1 << round_idx) > 0
    low, high = _expand_contexts(level, ~is_left, is_left, word_count)
    is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])

    merged, sizes = _merge_symbols(level._replace(low=low, high=high), is_pair_end)
    pair_idx = np.flatnonzero(sizes > 1)
    merged.name[pair_idx] = combine_hashes(
        merged.name[pair_idx], level.name[np.flatnonzero(is_pair_end)]
    )
    return merged, merged.take(pair_idx)


def _expand_contexts(
    level: Symbols, inspect_left: np.ndarray, inspect_right: np.ndarray, word_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each context to cover those of its inspected neighbours. A missing neighbour counts as out of bounds."""
    lows = np.concatenate([[-1], level.low, [word_count]], dtype=np.int32)
    highs = np.concatenate([[0], level.high, [word_count + 1]], dtype=np.int32)
    left_extension = np.maximum(
        (level.low - lows[:-2]) * inspect_left, (level.low - lows[2:]) * inspect_right
    )
    right_extension = np.maximum(
        (highs[:-2] - level.high) * inspect_left,
        (highs[2:] - level.high) * inspect_right,
    )
    return level.low - np.maximum(left_extension, 0), level.high + np.maximum(
        right_extension, 0
    )


def _merge_symbols(
    level: Symbols, is_continuation: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Merge flagged symbols into their predecessors. Return the groups, each with its first hash, and their sizes."""
    heads = np.flatnonzero(~is_continuation)
    tails = np.flatnonzero(is_continuation)
    start = level.start[heads]
    merged = Symbols(
        level.name[heads],
        start,
        np.append(start[1:], level.end[-1]),
        level.low[heads],
        level.high[heads],
    )
    group_idx = tails - np.arange(1, len(tails) + 1)
    np.minimum.at(merged.low, group_idx, level.low[tails])
    np.maximum.at(merged.high, group_idx, level.high[tails])
    return merged, np.diff(heads, append=len(is_continuation))


def _max_over_covering_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """For each of ``size`` positions, return the maximum value among the ranges that cover it.

    Uses a reverse sparse table: each range updates two overlapping power-of-two blocks, then maxima are pushed down.
    """
    exponents = np.frexp(lengths.astype(np.float32))[1].astype(np.int64) - 1
    blocks = np.zeros((exponents.max() + 1, size), np.int64)
    for block_starts in (starts, starts + lengths - (1 << exponents)):
        np.maximum.at(blocks.reshape(-1), exponents * size + block_starts, values)
    for exponent in range(len(blocks) - 1, 0, -1):
        parent = blocks[exponent]
        child = blocks[exponent - 1]
        child_size = 1 << (exponent - 1)
        np.maximum(child, parent, out=child)
        np.maximum(child[child_size:], parent[:-child_size], out=child[child_size:])
    return blocks[0]
