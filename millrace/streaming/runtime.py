"""Helpers for creating file sources and sinks and running streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.errors import JobError
from millrace.sources.files import StoragePath

# Limits the work lost to a failure while processing a large backlog.
MAX_BYTES_PER_BATCH = 2**40

_POLL_INTERVAL_SECONDS = 1


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with an explicit schema."""
    source = StoragePath(spark, path)
    parent_dir, separator, file_name = str(source).rpartition("/")
    # The file source only accepts directories and globs, so wrap a single file name in braces to make it a glob.
    pattern = (
        f"{parent_dir}{separator}{{{file_name}}}" if source.is_file() else str(source)
    )
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(**limit).parquet(pattern)


def create_parquet_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Create an exactly-once Parquet append sink. Readers see only the files in the sink's commit log."""
    return df.writeStream.format("parquet").option("path", path)


def run_streams(
    output_dir: str, keep_running: bool, **writers: DataStreamWriter
) -> None:
    """Run the named queries from their checkpoints until all available data is processed.

    With ``keep_running``, run them indefinitely. If any query fails, all are stopped.
    """
    queries = []
    try:
        for name, writer in writers.items():
            configured_writer = (
                writer if keep_running else writer.trigger(availableNow=True)
            )
            queries.append(
                configured_writer.option(
                    "checkpointLocation", f"{output_dir}/checkpoints/{name}"
                ).start()
            )
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
            _require_no_dropped_rows(queries)
    finally:
        for query in queries:
            query.stop()


def _require_no_dropped_rows(queries: list[StreamingQuery]) -> None:
    """Raise ``JobError`` if recent batches had rows behind the watermark, which Spark drops silently."""
    operators = (
        operator
        for query in queries
        for batch in query.recentProgress
        for operator in batch.stateOperators
    )
    if dropped_count := sum(
        operator.numRowsDroppedByWatermark for operator in operators
    ):
        raise JobError(f"{dropped_count} rows came too far out of order to be counted")
