"""Streaming aggregation of monthly tips from incoming taxi files."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.taxi.records import (
    REPORT_YEAR,
    filter_valid_trips,
    parse_records,
    rejected,
)
from millrace.plans.taxi.tips import aggregate_tips_by_month
from millrace.sources import schemas
from millrace.sources.versioned import VersionedTable
from millrace.streaming.runtime import (
    read_parquet_stream,
    create_parquet_sink,
    run_streams,
)

TIPS_SCHEMA = (
    "month string, payment_type string, trips bigint, tips_average_amount double"
)


def follow_tips(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    year: int = REPORT_YEAR,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Maintain the ``tips`` table and append rejected lines to ``rejects``.

    The state is a sum and a count for at most 72 groups, so it needs no eviction and is written in complete mode.
    """
    tips_table = VersionedTable(spark, f"{output_dir}/tips", TIPS_SCHEMA)
    records_df = parse_records(
        read_parquet_stream(spark, lines_path, schemas.TAXI_LINES, files_per_batch),
        year,
    )
    tips_writer = aggregate_tips_by_month(
        filter_valid_trips(records_df)
    ).writeStream.outputMode("complete")
    run_streams(
        output_dir,
        keep_running,
        tips=tips_writer.foreachBatch(
            lambda batch_df, _: tips_table.overwrite(batch_df)
        ),
        rejects=create_parquet_sink(rejected(records_df), f"{output_dir}/rejects"),
    )
    return tips_table.read()
