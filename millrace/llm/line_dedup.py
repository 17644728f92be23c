"""Incremental cross-document line deduplication, backed by a :class:`LineIndex`.

Texts are split on line feeds; a null or empty text counts as one empty line. Lines are normalized by trimming ASCII
whitespace and lowercasing A-Z, then compared by 128-bit hash. Lines shorter than ``min_chars`` code points after
normalization are always kept, as are repeats of a line within the document where it first appeared. Rows that share
an id count as one document. Rows with a null id pass through unchanged and are not indexed.

The output has one row per input row: ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_dropped``.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    lit,
    percentile_approx,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from millrace.llm.corpus import (
    materialize_lookup,
    map_batches,
    materialize,
    select_texts,
)
from millrace.llm.line_index import LineIndex
from millrace.llm.words import slice_batches
from millrace.operators.execution import with_columns_once
from millrace.sources.workspace import run_folder

MIN_CHARS = 10

_LINES_SCHEMA = "doc_id long, version long, line int, hash binary"


def dedup_batch(
    docs: DataFrame, index: LineIndex, batch_id: str, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate and index one batch. Each line is kept in the smallest doc id of the first batch that contains it."""
    texts = select_texts(docs)
    return _rebuild_texts(
        texts, _find_duplicate_lines(_line_hashes(texts, min_chars), index, batch_id)
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, batches: int = 4
) -> DataFrame:
    """Deduplicate lines across a corpus, keeping each line only in the smallest doc id that contains it.

    The corpus is added to a new index in ``batches`` ascending id ranges. More batches make each shuffle smaller
    without changing the result. The texts are read twice regardless of the batch count.
    """
    texts = select_texts(docs)
    lines = _line_hashes(texts, min_chars)
    index = LineIndex(docs.sparkSession, run_folder(docs.sparkSession, "line-index"))
    duplicate_dfs = [
        _find_duplicate_lines(lines.filter(id_filter), index, str(i))
        for i, id_filter in enumerate(_id_ranges(lines, batches))
    ]
    return _rebuild_texts(texts, reduce(DataFrame.union, duplicate_dfs))


def _id_ranges(lines: DataFrame, num_ranges: int) -> list[Column]:
    """Return predicates that split the doc ids into ascending ranges with roughly equal line counts."""
    (quantiles,) = lines.agg(
        percentile_approx("doc_id", [(i + 1) / num_ranges for i in range(num_ranges)])
    ).first()
    bounds = sorted(set((quantiles or [])[:-1]))
    lower_filters = [lit(True), *(col("doc_id") > bound for bound in bounds)]
    upper_filters = [*(col("doc_id") <= bound for bound in bounds), lit(True)]
    return [lower & upper for lower, upper in zip(lower_filters, upper_filters)]


def _find_duplicate_lines(
    lines: DataFrame, index: LineIndex, batch_id: str
) -> DataFrame:
    """Index the lines and return those first seen in another document. The id in the join key prevents skew."""
    return lines.join(index.add(lines, batch_id), ["hash", "doc_id"], "left_anti")


def _line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    texts_with_id = texts.filter(col("doc_id").isNotNull()).select("identity.*", "text")
    return materialize(
        map_batches(texts_with_id, partial(_hash_lines, min_chars), _LINES_SCHEMA),
        "lines",
    )


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        doc_idx = lines.value_parent_indices().to_numpy()[eligible_idx]
        key_bytes = (
            keys.take(eligible_idx)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "version": batch["version"].take(doc_idx),
                "line": (eligible_idx - lines.offsets.to_numpy()[doc_idx]).astype(
                    np.int32
                ),
                "hash": pa.array(
                    list(map(xxhash.xxh3_128_digest, key_bytes)), pa.binary()
                ),
            }
        )


def _rebuild_texts(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    grouped = duplicates.groupBy(struct("doc_id", "version").alias("identity"))
    dropped_lines = materialize_lookup(
        grouped.agg(collect_set("line").alias("dropped")), "dropped-lines"
    )
    joined = with_columns_once(
        texts.join(dropped_lines, "identity", "left"), lines=split("text", "\n")
    )
    retained_idx = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = array_join(transform(retained_idx, lambda i: col("lines")[i]), "\n")
    return joined.select(
        "doc_id",
        when(col("dropped").isNull(), col("text"))
        .otherwise(deduped_text)
        .alias("text"),
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )
