"""Text quality scoring with a factorization machine over hashed words, structural statistics and metadata."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, log2, pmod, rint, signum, xxhash64
from pyspark.sql.types import NumericType

from millrace.llm.corpus import map_batches, select_texts
from millrace.llm.factorization import FactorizationMachine, SparseRows
from millrace.llm.learning import sigmoid, training_sample
from millrace.llm.words import (
    Words,
    combine_hashes,
    counts_to_group_ids,
    slice_batches,
    split_words,
    utf8_bytes,
)

_WORD_BITS = 17
_METADATA_SLOTS = 2**12

# Each statistic in [0, 1] is interpolated between its two nearest knots, so the model can learn a nonlinear effect.
_KNOTS = 12

# Byte classes. The fraction of a text's bytes in each class is used as a statistic.
_BYTE_KINDS = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_STATISTICS = len(_BYTE_KINDS) + 8


class QualityModel(NamedTuple):
    machine: FactorizationMachine
    metadata: tuple[str, ...]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_rows: int = 8000,
    max_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> QualityModel:
    """Train on a class-balanced sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    ``labels`` has ``doc_id`` and a 0/1 ``label`` column; see :func:`training_sample` for invalid label handling.
    ``metadata`` lists feature columns of ``docs``: numeric values are binned by order of magnitude, and all other
    values, including null, are categorical. If there are no valid labels, the model scores every text 0.5.
    """
    sample = training_sample(
        docs, labels, label, max_rows, max_bytes, _metadata_slots(docs, metadata)
    )
    machine = FactorizationMachine(
        2**_WORD_BITS + _NUM_STATISTICS * _KNOTS + _METADATA_SLOTS * len(metadata), rank
    )
    if sample.num_rows:
        machine.fit(
            _stack_sparse_rows(
                list(map(_extract_features, slice_batches(sample.to_batches())))
            ),
            sample["label"].to_numpy(),
            seed,
        )
    return QualityModel(machine, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row's full text, in a single pass without a shuffle.

    A null text is scored as empty. Rows are scored independently, including duplicates and rows with a null id.
    """
    texts = select_texts(docs, _metadata_slots(docs, model.metadata)).drop("identity")
    return map_batches(
        texts, partial(_score_batches, model.machine), "doc_id long, score double"
    )


def _score_batches(
    machine: FactorizationMachine, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": sigmoid(machine.logits(_extract_features(batch))),
            }
        )


def _metadata_slots(docs: DataFrame, columns: Sequence[str]) -> Column:
    slots = []
    for i, name in enumerate(columns):
        value = docs[name]
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = signum(value) * rint(log2(F.abs(value.cast("double")) + 1))
        slots.append(
            pmod(xxhash64(value.cast("string")), _METADATA_SLOTS) + i * _METADATA_SLOTS
        )
    return array(*slots).cast("array<long>").alias("metadata")


def _extract_features(batch: pa.RecordBatch) -> SparseRows:
    """Build sparse features per text: an L2-normalized word vector, interpolated statistics and hashed metadata."""
    words = split_words(pc.ascii_lower(batch["text"]))
    hashes = words.hashes()
    doc_idx = counts_to_group_ids(words.counts)
    word_row, word_slot, frequency = _count_hashes(doc_idx, hashes, _WORD_BITS)
    word_value = np.sqrt(frequency / words.counts[word_row])

    statistics = np.column_stack(
        [*_word_statistics(words, hashes, doc_idx), *_layout_statistics(batch["text"])]
    )
    position = np.sqrt(statistics.clip(0, 1)).ravel() * (_KNOTS - 1)
    lower_knot = np.minimum(position.astype(np.int64), _KNOTS - 2)
    knot_row, statistic_idx = np.divmod(np.arange(len(position)), _NUM_STATISTICS)
    knot_slot = 2**_WORD_BITS + statistic_idx * _KNOTS + lower_knot

    metadata = batch["metadata"]
    metadata_slot = (
        2**_WORD_BITS + _NUM_STATISTICS * _KNOTS + metadata.flatten().to_numpy()
    )
    scale = 2 / np.sqrt(_NUM_STATISTICS)
    upper_value = scale * (position - lower_knot)
    values = [
        word_value,
        scale - upper_value,
        upper_value,
        np.full(len(metadata_slot), scale),
    ]
    return SparseRows(
        len(batch),
        np.concatenate(
            [
                word_row,
                knot_row,
                knot_row,
                counts_to_group_ids(metadata.value_lengths().to_numpy()),
            ]
        ),
        np.concatenate([word_slot, knot_slot, knot_slot + 1, metadata_slot]),
        np.concatenate(values, dtype=np.float32),
    )


def _word_statistics(
    words: Words, hashes: np.ndarray, doc_idx: np.ndarray
) -> list[np.ndarray]:
    """Compute length, mean word length, and the distinct-word, distinct-bigram, adjacent-repeat and top-word ratios."""
    num_docs = len(words.counts)
    num_words = np.maximum(words.counts, 1)
    word_row, _, frequency = _count_hashes(doc_idx, hashes)
    max_frequency = np.zeros(num_docs, np.int64)
    np.maximum.at(max_frequency, word_row, frequency)
    same_doc = doc_idx[1:] == doc_idx[:-1]
    bigram_row, _, _ = _count_hashes(
        doc_idx[1:][same_doc], combine_hashes(hashes[:-1], hashes[1:])[same_doc]
    )
    return [
        (np.log2(words.counts + 1) / 16) ** 2,
        np.bincount(doc_idx, pc.binary_length(words.values).to_numpy(), num_docs)
        / num_words
        / 20,
        np.bincount(word_row, minlength=num_docs) / num_words,
        np.bincount(bigram_row, minlength=num_docs) / num_words,
        np.bincount(
            doc_idx[1:][same_doc & (hashes[1:] == hashes[:-1])], minlength=num_docs
        )
        / num_words,
        max_frequency / num_words,
    ]


def _layout_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Compute the fractions of bytes in each class, of duplicate lines and of lines with terminal punctuation."""
    byte_to_class = np.full(256, len(_BYTE_KINDS), np.uint8)
    for class_id, members in enumerate(_BYTE_KINDS):
        byte_to_class[list(members)] = class_id
    data, offsets = utf8_bytes(texts)
    counts = [
        np.bincount(ids, minlength=len(_BYTE_KINDS) + 1)
        for ids in np.split(byte_to_class[data], offsets[1:-1])
    ]
    byte_ratios = np.array(counts)[:, :-1] / np.maximum(np.diff(offsets), 1)[:, None]

    line_lists = pc.split_pattern(texts, "\n")
    lines = Words(
        pc.ascii_trim_whitespace(line_lists.flatten()), line_lists.offsets.to_numpy()
    )
    doc_idx = counts_to_group_ids(lines.counts)
    num_distinct = np.bincount(_count_hashes(doc_idx, lines.hashes())[0])
    ends_sentence = sum(
        pc.ends_with(lines.values, mark).to_numpy(zero_copy_only=False)
        for mark in ".!?"
    )
    return [
        *byte_ratios.T,
        1 - num_distinct / lines.counts,
        np.bincount(doc_idx, ends_sentence) / lines.counts,
    ]


def _count_hashes(
    doc_idx: np.ndarray, hashes: np.ndarray, bits: int = 36
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct (document index, hash prefix) pair and its count. The prefix is the leading ``bits``."""
    keys, frequency = np.unique(
        doc_idx << bits | (hashes >> (64 - bits)).astype(np.int64), return_counts=True
    )
    return keys >> bits, keys & (2**bits - 1), frequency


def _stack_sparse_rows(parts: list[SparseRows]) -> SparseRows:
    row_offsets = np.cumsum([0, *(part.size for part in parts)])
    return SparseRows(
        int(row_offsets[-1]),
        np.concatenate([part.row + offset for part, offset in zip(parts, row_offsets)]),
        np.concatenate([part.feature for part in parts]),
        np.concatenate([part.value for part in parts]),
    )
