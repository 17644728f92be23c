"""Exact substring deduplication: remove passages that occur earlier in the corpus, using recompression.

1. Rank distinct texts by their smallest id, so that a single global position (``place``) orders every word.
2. Use recompression to assign each window of words an anchor: a high-level symbol shared by all identical windows.
   Count anchors across the corpus. A window with a unique anchor is a first occurrence, which resolves most windows.
3. Compare windows that share an anchor by a 96-bit fingerprint of all their words, and keep the first occurrence.
4. All other windows are duplicates, so remove their words.

Steps 2 and 3 are plain aggregations that return only first occurrences. Anchors and fingerprints are never join keys,
which avoids skew: a passage found in a third of the corpus costs one row per task. The texts are shuffled once into
buckets, and the results of each step are joined to those buckets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    collect_list,
    count,
    flatten,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftright,
    spark_partition_id,
    unhex,
)

from millrace.llm.corpus import (
    map_batches,
    assign_global_positions,
    materialize,
    materialize_bucketed,
    select_texts,
)
from millrace.llm.recompression import MAX_WINDOW, window_anchors
from millrace.llm.words import (
    Words,
    counts_to_offsets,
    combine_hashes,
    ngram_hashes,
    list_array,
    counts_to_group_ids,
    slice_batches,
    split_words,
)

# Low bits of a global position that hold the word index within its text, leaving 35 bits for the text's rank.
_WORD_BITS = 28

# Compute anchors in blocks that fit in the CPU cache, regardless of text length.
_BLOCK_WINDOWS = 2**16

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed_spans array<struct<start: int, end: int>>"


def dedup_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts at an earlier position.

    Positions are ordered by document id, then by word offset. Words are split on ASCII whitespace and compared without
    normalization, and duplicates are detected on the original input. Returns one row per input row: ``doc_id``, the
    remaining words joined by spaces as ``text``, ``n_words``, ``n_removed`` and the half-open word ranges
    ``removed_spans``.

    No words are removed from null texts, texts shorter than a window or rows with a null id. Duplicate rows count as
    one document and get the same result. Different texts with the same id are ordered by text hash.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {MAX_WINDOW}")
    texts = materialize_bucketed(select_texts(docs), "texts", "identity")
    ranks = _rank_distinct_texts(texts)

    ranked = texts.join(ranks.hint("merge"), "identity").select("rank", "text")
    anchors = map_batches(
        ranked, partial(_extract_anchors, window), "name long, place long, windows int"
    )
    unique_ranges = materialize(
        ranks.join(_collect_ranges(_unique_anchor_windows(anchors)), "rank", "left"),
        "settled",
    )

    texts_to_verify = texts.join(unique_ranges.hint("merge"), "identity").select(
        "rank", "text", "starts", "ends"
    )
    fingerprints = map_batches(
        texts_to_verify,
        partial(_fingerprint_windows, window),
        "high long, low int, place long",
    )
    first_occurrences = fingerprints.groupBy("high", "low").agg(
        F.min("place").alias("place"), lit(1).alias("windows")
    )
    verified_ranges = _collect_ranges(first_occurrences).toDF(
        "rank", "more_starts", "more_ends"
    )

    first_occurrence_ranges = unique_ranges.join(
        verified_ranges, "rank", "left"
    ).select(
        "identity",
        *(
            flatten(array_compact(array(column, f"more_{column}"))).alias(column)
            for column in ("starts", "ends")
        ),
    )
    texts_with_ranges = texts.join(
        materialize(_merge_adjacent_ranges(first_occurrence_ranges), "originals").hint(
            "merge"
        ),
        "identity",
        "left",
    )
    return map_batches(
        texts_with_ranges.drop("identity"),
        partial(_remove_duplicate_spans, window),
        _RESULT_SCHEMA,
    )


def _rank_distinct_texts(texts: DataFrame) -> DataFrame:
    """Return ``identity, rank`` for the first row of each distinct text. Later copies are entirely duplicate."""
    grouped_by_hash = texts.filter(col("doc_id").isNotNull()).groupBy(
        unhex(sha2("text", 256))
    )
    first_copies = materialize(
        grouped_by_hash.agg(F.min("identity").alias("identity")).select("identity"),
        "first-copies",
    )
    local_positions = first_copies.orderBy("identity").select(
        "identity",
        spark_partition_id().alias("task"),
        (monotonically_increasing_id() % 2**33).alias("position"),
    )
    return assign_global_positions(
        materialize(local_positions, "ordered")
    ).withColumnRenamed("position", "rank")


def _unique_anchor_windows(anchors: DataFrame) -> DataFrame:
    """Return the start (``place``) and length (``windows``) of each run of windows with a globally unique anchor."""
    anchor_counts = anchors.groupBy("name").agg(
        count("*").alias("count"),
        F.min("place").alias("place"),
        F.min("windows").alias("windows"),
    )
    return anchor_counts.filter((col("count") == 1) & (col("windows") > 0))


def _collect_ranges(runs: DataFrame) -> DataFrame:
    """Aggregate ``place, windows`` runs into one ``rank, starts, ends`` row per text."""
    start = (col("place") % 2**_WORD_BITS).cast("int")
    decoded_runs = runs.select(
        shiftright("place", _WORD_BITS).alias("rank"), start.alias("start"), "windows"
    )
    # A text's runs are spread across all partitions, so map-side aggregation would not reduce the shuffle.
    grouped_by_text = decoded_runs.repartition("rank").groupBy("rank")
    ends = collect_list(col("start") + col("windows"))
    return _merge_adjacent_ranges(
        grouped_by_text.agg(collect_list("start").alias("starts"), ends.alias("ends"))
    )


def _merge_adjacent_ranges(df: DataFrame) -> DataFrame:
    """Merge adjacent, non-overlapping ranges by dropping boundaries that are both a start and an end."""
    return df.withColumns(
        {
            "starts": array_except("starts", "ends"),
            "ends": array_except("ends", "starts"),
        }
    )


def _extract_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct anchor in each block, with its window count, or 0 if it repeats within the block."""
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        hashes = words.hashes()
        positions = _global_word_positions(batch, words)
        is_start = _is_window_start(words, window)
        for block_start in range(0, len(hashes), _BLOCK_WINDOWS):
            starts = np.flatnonzero(
                is_start[block_start : block_start + _BLOCK_WINDOWS]
            )
            if not len(starts):
                continue
            anchors, occurrences = window_anchors(
                hashes[block_start : block_start + _BLOCK_WINDOWS + window - 1], window
            )
            run_offsets = np.flatnonzero(np.diff(occurrences[starts], prepend=-1))
            run_starts = starts[run_offsets]
            run_lengths = np.diff(run_offsets, append=len(starts))
            distinct_anchors, first_indices, counts = np.unique(
                anchors[run_starts], return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "name": distinct_anchors.view(np.int64),
                    "place": positions[block_start + run_starts[first_indices]],
                    "windows": (run_lengths[first_indices] * (counts == 1)).astype(
                        np.int32
                    ),
                }
            )


def _fingerprint_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprint and position of each window not already known to be a first occurrence."""
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        starts = np.flatnonzero(
            _is_window_start(words, window) & ~_in_ranges(batch, words)
        )
        hashes = words.hashes()
        yield pa.record_batch(
            {
                "high": ngram_hashes(hashes, window)[starts].view(np.int64),
                "low": ngram_hashes(combine_hashes(hashes, 1), window)[starts].astype(
                    np.int32
                ),
                "place": _global_word_positions(batch, words)[starts],
            }
        )


def _remove_duplicate_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        has_id = np.repeat(
            batch["doc_id"].is_valid().to_numpy(zero_copy_only=False), words.counts
        )
        duplicate_starts = np.flatnonzero(
            _is_window_start(words, window) & has_id & ~_in_ranges(batch, words)
        )
        is_removed = _coverage_mask(
            duplicate_starts, duplicate_starts + window, len(has_id)
        )
        retained_offsets = counts_to_offsets(~is_removed)[words.bounds]
        retained_words = list_array(
            words.values.filter(~is_removed).cast(pa.string()), retained_offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.binary_join(retained_words, " "),
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(retained_offsets),
                "removed_spans": _mask_to_spans(is_removed, words),
            }
        )


def _global_word_positions(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    ranks = batch["rank"].to_numpy()
    if words.counts.max() >= 2 ** _WORD_BITS or ranks.max() >= 2 ** (63 - _WORD_BITS):
        raise OverflowError(
            "The corpus has more texts, or a text has more words, than a place can number"
        )
    return np.repeat(
        (ranks << _WORD_BITS) - words.bounds[:-1], words.counts
    ) + np.arange(words.bounds[-1])


def _is_window_start(words: Words, window: int) -> np.ndarray:
    """Return a mask of the words that start a full window within their text."""
    return np.arange(words.bounds[-1]) + window <= np.repeat(
        words.bounds[1:], words.counts
    )


def _in_ranges(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Return a mask of the words that fall within one of their text's ``starts, ends`` ranges."""
    offsets = np.repeat(
        words.bounds[:-1], batch["starts"].value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        offsets + batch[column].flatten().to_numpy() for column in ("starts", "ends")
    )
    return _coverage_mask(starts, ends, words.bounds[-1])


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def _mask_to_spans(mask: np.ndarray, words: Words) -> pa.ListArray:
    """Convert a word mask into a list of maximal contiguous spans per text."""
    indices = np.flatnonzero(mask)
    text_ids = counts_to_group_ids(words.counts)[indices]
    # Adding the text index creates a gap between consecutive texts, so spans never cross a text boundary.
    run_offsets = np.flatnonzero(np.diff(indices + text_ids, prepend=-2) > 1)
    starts = (indices[run_offsets] - words.bounds[text_ids[run_offsets]]).astype(
        np.int32
    )
    ends = starts + np.diff(run_offsets, append=len(indices)).astype(np.int32)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return list_array(
        spans, np.searchsorted(text_ids[run_offsets], np.arange(len(words.bounds)))
    )
