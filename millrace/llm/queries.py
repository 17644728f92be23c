"""Predefined queries that run the corpus operators on a directory of tables. Long outputs are returned as digests."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from millrace.llm import toxicity
from millrace.llm.decontamination import find_contamination
from millrace.llm.exact_dedup import find_duplicate_groups
from millrace.llm.jaccard_join import find_similarity_clusters
from millrace.llm.learning import is_held_out
from millrace.llm.licenses import scan_licenses
from millrace.llm.line_dedup import dedup_lines
from millrace.llm.packing import pack_documents
from millrace.llm.quality import fit_quality, score_quality
from millrace.llm.substring_dedup import dedup_substrings
from millrace.sources.parquet import read_table, read_tables

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def training_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read all documents and the labels that are not held out."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return docs, labels.filter(~is_held_out(col("doc_id")))


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into checksummed chunks of up to 2048 tokens. Each is a whole sequence, so ``offset`` is 0."""
    sequences = pack_documents(docs, tokenizer_path(), END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    offset = lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "bucket",
        "batch",
        "ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from each document's token ranges to training sequences."""
    return checksummed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the matching sentences as evidence."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id, and return line counts and a text digest."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and its ``n_chars`` metadata."""
    docs, labels = training_tables(spark, data_dir)
    return _classify_scores(
        score_quality(docs, fit_quality(docs, labels, metadata=["n_chars"])), 0.5
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest doc id with identical text."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents"), digest_all=True
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its most toxic passage."""
    docs, labels = training_tables(spark, data_dir)
    return _classify_scores(
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
        toxicity.THRESHOLD,
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_similarity_clusters(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages from each document, and return word counts and a text digest."""
    deduped = dedup_substrings(read_table(spark, data_dir, "documents"), window=20)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    return find_contamination(*read_tables(spark, data_dir, "documents", "benchmark"))


def _classify_scores(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", predicted
    )
