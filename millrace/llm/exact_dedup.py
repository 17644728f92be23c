"""Exact deduplication in stages: compare lengths, then prefix hashes, then SHA-256 digests.

Each stage keeps only rows with a duplicate key, so few texts need a full digest. Groups are counted with partial
aggregation and joined back with a skew-aware join. Duplicate detection never shuffles the text column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    left,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from millrace.llm import corpus
from millrace.llm.corpus import (
    fits_broadcast,
    drop_duplicate_rows,
    materialize,
    select_texts,
)
from millrace.operators.skew import join_summary

PREFIX_CHARS = 256


def find_duplicate_groups(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, digest_all: bool = False
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Among identical texts, the row with the largest id is kept. Null and empty texts are treated as equal. Duplicate
    rows all count towards ``group_size``, and at most one is ``kept``. A row with a null id forms its own group.
    ``text_sha256`` is null if length and prefix alone prove the text unique, unless ``digest_all`` is set.
    """
    return _verdicts(docs, prefix_chars, digest_all).drop("identity")


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows marked as kept by :func:`find_duplicate_groups`, preserving all columns.

    Ties between rows with the same id and text are broken deterministically using the remaining columns.
    """
    duplicates = _verdicts(docs, prefix_chars, digest_all=False).filter("NOT kept")
    return drop_duplicate_rows(
        docs, duplicates.selectExpr("identity", "doc_id = keep_id AS stays")
    )


def _verdicts(docs: DataFrame, prefix_chars: int, digest_all: bool) -> DataFrame:
    texts = select_texts(docs)
    digests = materialize(
        _compute_digests(texts, _duplicate_candidates(texts, prefix_chars), digest_all),
        "digests",
    )
    unique_rows = digests.filter(col("suspect").isNull()).selectExpr(
        "doc_id",
        "doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "text_sha256",
        "identity",
    )
    candidates = digests.filter("suspect")
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    members = candidates.groupBy("doc_id", "identity", "text_sha256").count()
    with_groups = join_summary(
        members, groups, "text_sha256", "group_size", corpus.MAX_BROADCAST_BYTES
    )
    exploded = with_groups.withColumn("repeat", explode(sequence(lit(1), "count")))
    is_kept = (col("doc_id") == col("keep_id")) & (col("repeat") == 1)
    return unique_rows.union(
        exploded.withColumn("kept", is_kept).select(*unique_rows.columns)
    )


def _duplicate_candidates(texts: DataFrame, prefix_chars: int) -> DataFrame:
    """Return the ids of rows that have the same length and prefix hash as another row."""
    prefix_hash = xxhash64(left("text", lit(prefix_chars))).alias("prefix")
    signatures = texts.filter(col("doc_id").isNotNull()).select(
        "doc_id", octet_length("text").alias("length"), prefix_hash
    )
    same_length = _filter_duplicate_keys(
        materialize(signatures, "outlines"), col("length")
    )
    same_prefix = _filter_duplicate_keys(same_length, struct("length", "prefix"))
    return materialize(
        same_prefix.select("doc_id", lit(True).alias("suspect")).distinct(), "suspects"
    )


def _filter_duplicate_keys(df: DataFrame, key: Column) -> DataFrame:
    keyed = df.withColumn("key", key)
    duplicate_keys = keyed.groupBy("key").count().filter(col("count") > 1)
    with_counts = join_summary(
        keyed, duplicate_keys, "key", "count", corpus.MAX_BROADCAST_BYTES
    )
    return with_counts.filter(col("count").isNotNull()).select(*df.columns)


def _compute_digests(
    texts: DataFrame, candidates: DataFrame, digest_all: bool
) -> DataFrame:
    """Flag duplicate candidates, add digests where needed and drop the text column, keeping every row."""
    digest = sha2("text", 256)
    if fits_broadcast(candidates):
        flagged = texts.join(broadcast(candidates), "doc_id", "left")
    else:
        # Hashing every text map-side is cheaper than shuffling the texts to find out which ones need a digest.
        flagged = (
            texts.withColumn("digest", digest)
            .drop("text")
            .join(candidates.hint("merge"), "doc_id", "left")
        )
        digest = col("digest")
    return flagged.select(
        "doc_id",
        "suspect",
        when(col("suspect"), col("identity")).alias("identity"),
        when(col("suspect") | digest_all, digest).alias("text_sha256"),
    )
