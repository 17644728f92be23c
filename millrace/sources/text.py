"""Read text files by line or as whole files, and write CSV reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, xxhash64

from millrace.sources.files import require_safe_overwrite
from millrace.sources.workspace import stage_as_parquet

# Disable quoting and use a delimiter that never occurs in text, so the CSV reader returns each line as one field.
_RAW_LINE_CSV_OPTIONS = {"sep": "\x1f\x1e\x1d\x1c", "quote": ""}


def read_lines_after_header(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``source_file, raw_line`` in a plain scan that skips blank lines and each file's header."""
    lines_df = spark.read.csv(
        str(path), "raw_line string", header=True, **_RAW_LINE_CSV_OPTIONS
    )
    return lines_df.select(col("_metadata.file_path").alias("source_file"), "raw_line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id, source_file, line_no, raw_line``, numbering each file's lines from 1.

    Large files are still read in parallel splits: a line number is the position within the split plus the line count
    of all preceding splits. Files are identified by their full path. ``line_id`` is derived from the path and the
    line number, so it is stable across reads.
    """
    split_keys = ["file_path", "file_block_start"]
    scanned_df = spark.read.text(str(path)).select(
        *(col(f"_metadata.{name}") for name in split_keys),
        col("value").alias("raw_line"),
        monotonically_increasing_id().alias("scan_position"),
    )
    # Split boundaries depend on the cluster size at read time, so stage the result to scan the files only once.
    lines_df = stage_as_parquet(scanned_df, "numbered_lines")
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - col("lines")
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.min("scan_position").alias("first_position"), count("*").alias("lines"))
        .select(*split_keys, (lines_before + 1 - col("first_position")).alias("shift"))
    )
    line_no = col("scan_position") + col("shift")
    return lines_df.join(
        stage_as_parquet(offsets_df, "line_shifts"), split_keys
    ).select(
        xxhash64("file_path").bitwiseXOR(line_no).alias("line_id"),
        col("file_path").alias("source_file"),
        line_no.alias("line_no"),
        "raw_line",
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read small text files as ``file_path, file_name, modified_at, text``, one row per file."""
    return spark.read.text(str(path), wholetext=True, recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_name",
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
        col("value").alias("text"),
    )


def write_sorted_csv(report_df: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write a small report as a single sorted CSV file with a header, overwriting any previous report."""
    require_safe_overwrite(report_df.sparkSession, path, r"part-.*\.csv")
    report_df.repartition(1).sortWithinPartitions(*order).write.csv(
        str(path), mode="overwrite", header=True
    )
