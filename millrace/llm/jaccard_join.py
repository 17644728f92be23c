"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

Identical texts are deduplicated first. Corpus-wide shingle counts then prune sets with too many unique shingles to be
similar to any other, which eliminates most documents. The remaining candidates are linked using the count-vector
R-trees in :mod:`millrace.llm.tree_search`.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from millrace.llm.corpus import (
    drop_duplicate_rows,
    materialize_lookup,
    map_batches,
    materialize,
    stored_briefly,
    select_texts,
)
from millrace.llm.count_tree import is_similar
from millrace.llm.tree_search import TREE_SETS, find_similar_components
from millrace.llm.words import (
    counts_to_offsets,
    combine_hashes,
    ngram_hashes,
    list_array,
    slice_batches,
    split_words,
)

_LINKABLE_FILTER = "doc_id IS NOT NULL AND n_shingles > 0"


def find_similarity_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tree_sets: int = TREE_SETS,
) -> DataFrame:
    """Return each row's ``doc_id, n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text becomes the set of 64-bit hashes of its
    ``shingle_words``-word shingles; a shorter text is a single shingle. Texts are linked if the Jaccard similarity of
    their sets is at least ``threshold``. Null texts and texts with no words are never linked. Neither are rows with a
    null id, which get a null component. Duplicate rows get the same result.
    """
    return _assign_clusters(docs, shingle_words, threshold, tree_sets).select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id per cluster from :func:`find_similarity_clusters`, preserving all columns."""
    clusters = _assign_clusters(docs, shingle_words, threshold, TREE_SETS).filter(
        col("doc_id").isNotNull()
    )
    row_counts = clusters.groupBy(
        "identity", (col("identity") == col("first")).alias("stays")
    ).count()
    return drop_duplicate_rows(docs, row_counts.filter("NOT stays OR count > 1"))


def _assign_clusters(
    docs: DataFrame, shingle_words: int, min_similarity: float, tree_sets: int
) -> DataFrame:
    """Label each row with ``first``, the smallest identity in its cluster."""
    if shingle_words < 1 or tree_sets < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingle_words and tree_sets must be positive, and threshold above 0 and at most 1"
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    texts = select_texts(docs)

    # Sampling this fraction of the hash space finds enough unique shingles to prune most documents.
    sample_fraction = min(1, (1 - threshold) * 3 / 2 + Fraction(1, 40))
    with_digests = texts.withColumn("digest", unhex(sha2("text", 256)))
    with stored_briefly(
        _with_shingles(with_digests, shingle_words, sample_fraction), "sketches"
    ) as sketches:
        signatures = materialize(sketches.drop("shingles"), "outlines")
        duplicates = materialize_lookup(
            _find_exact_duplicates(signatures.filter(_LINKABLE_FILTER)), "copies"
        )
        deduplicated = sketches.filter(_LINKABLE_FILTER).join(
            duplicates, "identity", "left_anti"
        )
        # Node ids increase with document id, so the smallest node in a component is its first row.
        candidates = materialize(
            _similarity_candidates(deduplicated, threshold), "suspects"
        ).orderBy("identity")
        nodes = materialize_lookup(
            candidates.withColumn("node", monotonically_increasing_id()), "nodes"
        )

    shingled = _with_shingles(
        texts.join(nodes, "identity").select("node", "text"), shingle_words, 1
    )
    with stored_briefly(shingled.dropDuplicates(["node"]), "sets") as shingle_sets:
        roots = find_similar_components(shingle_sets, threshold, tree_sets)

    components = roots.join(nodes.toDF("original", "node"), "node").join(
        nodes.toDF("first", "root"), "root"
    )
    with_originals = signatures.join(duplicates, "identity", "left").withColumn(
        "original", coalesce("original", "identity")
    )
    clustered = with_originals.join(
        materialize_lookup(components.select("original", "first"), "classes"),
        "original",
        "left",
    )
    return clustered.select(
        "doc_id", "identity", "n_shingles", coalesce("first", "original").alias("first")
    )


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Map each duplicate's ``identity`` to its ``original``, the smallest identity with the same text."""
    groups = signatures.groupBy("digest").agg(
        F.min("identity").alias("original"), F.count("*").alias("count")
    )
    members = signatures.join(
        materialize_lookup(groups.filter("count > 1"), "copy-groups"), "digest"
    )
    return (
        members.filter("identity != original").select("identity", "original").distinct()
    )


def _similarity_candidates(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each ``identity`` that could still meet the threshold, given that its unique shingles cannot overlap."""
    by_shingle = sketches.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.count("*").alias("count"), F.min("doc_id").alias("doc_id")
    ).filter("count = 1")
    count_deltas = unique_shingles.selectExpr(
        "doc_id", "-1L AS shingles", "NULL AS size"
    ).union(sketches.select("doc_id", "n_shingles", "n_shingles"))
    # Texts with the same id are aggregated together, which can only overestimate each one's possible overlap.
    totals = count_deltas.groupBy("doc_id").agg(
        F.sum("shingles").alias("shared"), F.min("size").alias("size")
    )
    candidates = totals.filter(
        is_similar(col("shared"), col("shared") + col("size"), threshold)
    )
    return (
        sketches.select("doc_id", "identity")
        .distinct()
        .join(candidates, "doc_id")
        .select("identity")
    )


def _with_shingles(
    texts: DataFrame, width: int, sample_fraction: Fraction | int
) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and sorted ``shingles`` from the lowest ``sample_fraction`` of hash space."""
    schema = (
        texts.drop("text").schema.toDDL() + ", n_shingles long, shingles array<long>"
    )
    return map_batches(
        texts,
        partial(_shingle_batches, width, int(sample_fraction * (2**64 - 1)) - 2**63),
        schema,
    )


def _shingle_batches(
    width: int, greatest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, width)
        sizes, sketches = [], []
        for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
            if count >= width:
                doc_shingles = ngrams[start : start + count - width + 1]
            else:
                doc_shingles = combine_hashes(
                    ngram_hashes(hashes[start : start + count], count), count
                )
            doc_shingles = np.sort(doc_shingles.view(np.int64))
            doc_shingles = np.delete(
                doc_shingles, np.flatnonzero(doc_shingles[1:] == doc_shingles[:-1])
            )
            sizes.append(len(doc_shingles))
            sketches.append(
                doc_shingles[: np.searchsorted(doc_shingles, greatest, "right")]
            )
        shingles = list_array(
            np.concatenate(sketches),
            counts_to_offsets([len(sketch) for sketch in sketches]),
        )
        with_counts = batch.drop_columns(["text"]).append_column(
            "n_shingles", pa.array(sizes, pa.int64())
        )
        yield with_counts.append_column("shingles", shingles)
