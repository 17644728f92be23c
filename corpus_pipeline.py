"""Build training sequences from raw documents: filter toxic content, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.corpus import materialize
from millrace.llm.decontamination import drop_contaminated
from millrace.llm.exact_dedup import drop_exact_duplicates
from millrace.llm.jaccard_join import drop_near_duplicates
from millrace.llm.queries import checksummed_pieces, training_tables
from millrace.llm.toxicity import drop_toxic, fit_toxicity
from millrace.sources.parquet import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(*training_tables(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' tokens into sequences whose lengths are powers of two."""
    return checksummed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
