"""Build training sequences by power-of-two decomposition (dataset decomposition, Pouransari et al., 2024).

Each document is split by the binary representation of its length: 2,500 tokens become chunks of 2048, 256, 128, 64
and 4. Each chunk is its own sequence, so sequences need no padding and never cross document boundaries. Sequences of
the same length form a bucket, from which batches with a fixed token count are drawn.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from millrace.llm.corpus import (
    map_batches,
    assign_global_positions,
    materialize,
    select_texts,
)
from millrace.llm.tokenizing import BatchTokenizer
from millrace.llm.words import counts_to_offsets, counts_to_group_ids, slice_batches
from millrace.sources.parquet import write_parquet

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, bucket int, task int, position long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 2**19,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return one row per sequence.

    ``doc_id, start, length, doc_tokens`` locate a sequence in its document, and ``ids`` holds its token ids as
    little-endian uint32 values. ``bucket`` is log2 of the length. Within a bucket, ``position`` is the zero-based
    index in input order, and every ``batch`` except the last holds ``batch_tokens`` tokens. ``sequence_id`` is
    unique across buckets. The tokens are written once and are not sorted.

    A null or empty text yields one sequence containing ``end_id``. All rows are packed, including duplicates and rows
    with a null id. ``tokenizer_path`` is a ``tokenizers`` file that only needs to exist on the submitting machine.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < max_length
        or batch_tokens % max_length
    ):
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    num_buckets = max_length.bit_length()
    decompose = partial(
        _tokenize_and_split,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id,
        num_buckets,
    )
    texts = select_texts(docs).select("doc_id", make_valid_utf8("text").alias("text"))
    sequences = assign_global_positions(
        materialize(map_batches(texts, decompose, _PIECES_SCHEMA), "pieces"), "bucket"
    )
    return sequences.selectExpr(
        f"position * {num_buckets} + bucket AS sequence_id",
        "bucket",
        "position",
        f"position * length DIV {batch_tokens} AS batch",
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
    )


def write_buckets(sequences: DataFrame, path: str) -> DataFrame:
    """Write sequences to a new path, partitioned by bucket, and return the written table."""
    return write_parquet(sequences, path, replace=False, partition_by=["bucket"])


def _tokenize_and_split(
    definition: str, end_id: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = BatchTokenizer(definition)
    exponents = np.arange(buckets)[::-1]
    bucket_counts = np.zeros(buckets, np.int64)
    for batch in slice_batches(batches):
        ids, doc_offsets = tokenizer.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4", copy=False)
        doc_tokens = np.diff(doc_offsets) + 1

        # The first column is not reduced modulo 2, because a document can have several max-length sequences.
        seq_counts = doc_tokens[:, None] >> exponents
        seq_counts[:, 1:] &= 1
        bucket = np.repeat(np.tile(exponents, len(seq_counts)), seq_counts.ravel())
        doc_idx = counts_to_group_ids(seq_counts.sum(axis=1))
        seq_offsets = counts_to_offsets(1 << bucket)

        position = np.empty(len(bucket), np.int64)
        for exponent, count in zip(exponents, seq_counts.sum(axis=0)):
            position[bucket == exponent] = bucket_counts[exponent] + np.arange(count)
            bucket_counts[exponent] += count

        buffers = [
            None,
            pa.py_buffer((4 * seq_offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": seq_offsets[:-1] - counts_to_offsets(doc_tokens)[doc_idx],
                "length": np.diff(seq_offsets),
                "doc_tokens": doc_tokens[doc_idx],
                "ids": pa.Array.from_buffers(pa.binary(), len(bucket), buffers),
                "bucket": bucket.astype(np.int32),
                "task": np.full(len(bucket), TaskContext.get().partitionId(), np.int32),
                "position": position,
            }
        )
