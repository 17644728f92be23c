"""Shared helpers for corpus operators: reading documents and materializing intermediate tables."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from millrace.operators.execution import repartition_if_small, estimate_size_bytes
from millrace.sources.parquet import write_parquet
from millrace.sources.workspace import run_folder, scratch_folder, stage_as_parquet

MAX_BROADCAST_BYTES = 32 * 2**20

# Per-row overhead in a broadcast hash table.
_ENTRY_BYTES = 32

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, non-null ``text``, the ``identity`` join key and any extra columns."""
    doc_id = col("doc_id").cast("long")
    return repartition_small_corpus(docs).select(
        doc_id,
        text_or_empty(docs).alias("text"),
        identity(docs).alias("identity"),
        *extra_cols,
    )


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a corpus if it is small and has too few input files to use all cores."""
    repartitioned_df = repartition_if_small(docs, "doc_id")
    too_few_files = (
        repartitioned_df is not docs
        and len(docs.inputFiles()) < docs.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df if too_few_files else docs


def text_or_empty(docs: DataFrame) -> Column:
    return coalesce(docs["text"].cast("string"), lit(""))


def identity(docs: DataFrame) -> Column:
    """Build a null-safe join key that sorts by id and uses a text hash to distinguish documents sharing an id."""
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(text_or_empty(docs)).alias("version"),
    )


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected_df`` on ``identity``, preserving all document columns."""
    keys_df = materialize_lookup(rejected_df.select("identity"), "rejected")
    return docs.join(keys_df, identity(docs) == keys_df["identity"], "left_anti")


def drop_duplicate_rows(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Drop rows like :func:`exclude_documents`, but keep exactly one row per ``identity`` where ``stays`` is true."""
    duplicates_df = materialize(duplicates_df.select("identity", "stays"), "duplicates")
    unmatched_df = exclude_documents(docs, duplicates_df)
    retained_keys_df = duplicates_df.filter("stays").select("identity")
    if retained_keys_df.isEmpty():
        return unmatched_df
    lookup_df = materialize_lookup(retained_keys_df.distinct(), "repeated")
    matched_df = docs.join(
        lookup_df, identity(docs) == lookup_df["identity"], "left_semi"
    )
    rank_col = f"rank_{uuid.uuid4().hex}"
    window = Window.partitionBy(identity(docs)).orderBy(struct("*").cast("string"))
    return unmatched_df.union(
        matched_df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to shared storage so that it survives executor loss, and read it back."""
    with _shuffle_cleanup(rows.sparkSession):
        return stage_as_parquet(rows, name)


@contextmanager
def stored_briefly(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Materialize a large temporary table for the duration of the ``with`` block."""
    with scratch_folder(rows.sparkSession, name) as temp_dir:
        with _shuffle_cleanup(rows.sparkSession):
            staged_df = write_parquet(rows, f"{temp_dir}/rows", replace=False)
        yield staged_df


def materialize_bucketed(rows: DataFrame, name: str, key: str) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key``, so that repeated joins on that key do not reshuffle it."""
    spark = rows.sparkSession
    path = run_folder(spark, name)
    buckets = shuffle_partitions(spark)
    write_bucketed(rows.repartition(buckets, key), path, key, buckets)
    return read_bucketed(spark, path, rows.schema.toNullable().toDDL(), key, buckets)


def write_bucketed(rows: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write Parquet files bucketed and sorted by ``key``.

    Spark requires a catalog table for bucketing. The table is external, so dropping it leaves the files in place.
    """
    table_name = f"bucketed_{uuid.uuid4().hex}"
    with _shuffle_cleanup(rows.sparkSession):
        rows.write.bucketBy(buckets, key).sortBy(key).saveAsTable(
            table_name, format="parquet", path=path
        )
    rows.sparkSession.sql(f"DROP TABLE {table_name}")


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    table_name = f"bucketed_{uuid.uuid4().hex}"
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
    location = re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", path)
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, so that an operator only needs disk space for its largest step."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_lookup(rows: DataFrame, name: str) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it fits the size limit.

    Larger tables use a sort-merge join. Both sides are then plain scans, so adaptive query execution can split skewed
    partitions.
    """
    lookup_df = materialize(rows, name)
    return (
        broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df.hint("merge")
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table's estimated in-memory size is within ``MAX_BROADCAST_BYTES``.

    The table is scanned in a single task, and only if its size on disk is within the limit.
    """
    if estimate_size_bytes(table) > MAX_BROADCAST_BYTES:
        return False
    row_bytes = sum(
        (_estimate_bytes(table[field.name], field.dataType) for field in table.schema),
        lit(_ENTRY_BYTES),
    )
    (total_bytes,) = table.coalesce(1).agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in Spark's row format, assuming that array elements are numeric."""
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            lit(16),
        )
    if isinstance(kind, ArrayType):
        return 24 + 8 * coalesce(array_size(value), lit(0)).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return 16 + coalesce(octet_length(value), lit(0)).cast("long")
    return lit(8)


def assign_global_positions(rows: DataFrame, *groups: str) -> DataFrame:
    """Convert the zero-based ``position`` within each ``task`` to a global position within each group.

    ``rows`` must be materialized. Offsets are a prefix sum of the counts per task and group, which avoids sorting the
    rows.
    """
    window = (
        Window.partitionBy(*groups)
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = rows.groupBy("task", *groups).count()
    offsets_df = counts_df.select(
        "task", *groups, coalesce(F.sum("count").over(window), lit(0)).alias("earlier")
    )
    joined_df = rows.join(
        materialize_lookup(offsets_df, "task-offsets"), ["task", *groups]
    )
    return joined_df.withColumn("position", col("position") + col("earlier")).drop(
        "task", "earlier"
    )


def map_batches(rows: DataFrame, transform, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` with a limited batch size, releasing unused memory after each task."""
    limit_arrow_batch_size(rows)
    return rows.mapInArrow(
        lambda batches: release_memory_after(transform(batches)), schema
    )


def release_memory_after(results: Iterator) -> Iterator:
    """Yield a task's results, then release unused memory to the operating system.

    Python workers are reused across tasks, and each allocator retains its peak allocation. Switching Arrow to the
    system allocator lets it share memory with NumPy during the task, so later steps do not inherit that footprint.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield from results
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def limit_arrow_batch_size(rows: DataFrame) -> None:
    """Limit Arrow batches sent to Python to 1 MB, unless the session already sets a limit.

    Spark's default 64 MB batches are buffered several times off-heap, which can exhaust a small executor's memory.
    """
    spark_conf = rows.sparkSession.conf
    if spark_conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark_conf.set(_ARROW_BATCH_BYTES, "1m")
