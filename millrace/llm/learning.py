"""Shared utilities for the text classifiers: a holdout split, a bounded training sample and an optimiser."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from millrace.llm.corpus import materialize_lookup, materialize, text_or_empty


def is_held_out(doc_id: Column) -> Column:
    """Check whether an id is in the deterministic one-third evaluation split. Null ids are never held out."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 3 == 1, lit(False))


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    *extra_cols: Column,
) -> pa.Table:
    """Sample full texts with their ``label`` and ``extra_cols``, up to ``max_rows`` rows and ``max_bytes`` of text.

    Each class gets up to half of ``max_rows``, selected by id hash so the sample is independent of partitioning. Labels
    that are null, not 0 or 1, conflicting or without a matching document are ignored. Each id contributes one text.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    by_doc = valid_labels.join(docs.select("doc_id").distinct(), "doc_id").groupBy(
        "doc_id"
    )
    consistent_labels = by_doc.agg(
        F.min("label").alias("label"), F.max("label").alias("other")
    ).filter("label = other")
    labelled = materialize(
        consistent_labels.select("doc_id", "label", xxhash64("doc_id").alias("draw")),
        "labelled",
    )
    negative, positive = (
        labelled.filter(f"label = {label}").orderBy("draw").limit(max_rows // 2)
        for label in (0, 1)
    )

    examples = docs.select(
        "doc_id",
        struct(text_or_empty(docs).alias("text"), *extra_cols).alias("example"),
    )
    candidates = examples.join(
        materialize_lookup(negative.union(positive), "chosen"), "doc_id"
    )
    deduplicated = candidates.groupBy("draw", "label").agg(
        F.max("example").alias("example")
    )
    sample = materialize(
        deduplicated.select(
            "draw", "label", "example.*", octet_length("example.text").alias("size")
        ),
        "sample",
    )

    selected_hashes, remaining_bytes = [], max_bytes
    for id_hash, size in sorted(sample.select("draw", "size").collect()):
        if size <= remaining_bytes:
            selected_hashes.append(id_hash)
            remaining_bytes -= size
    hash_lookup = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    result = sample.join(broadcast(hash_lookup), "draw").withColumn(
        "text", make_valid_utf8("text")
    )
    return result.toArrow().sort_by("draw").drop_columns(["draw", "size"])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def sum_by(group_ids: np.ndarray, rows: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum the rows of a matrix by group id."""
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T], axis=1
    ).astype(rows.dtype)


class Adam:
    """Adam optimiser that updates named parameter arrays in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self._parameters, self._steps = parameters, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in parameters.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            self._parameters[name] -= (
                learning_rate / (1 - 0.9**self._steps) * first_moment / denominator
            )
