"""Streaming upserts of incoming responses into the location catalog."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.execution import cached
from millrace.plans.locations.catalog import open_catalog, upsert_entries
from millrace.plans.locations.responses import (
    TEXT_FIELDS,
    explode_entries,
    is_within_length_limit,
    parse_responses,
    get_unreadable_responses,
)
from millrace.sources import schemas
from millrace.sources.parquet import write_parquet
from millrace.streaming.runtime import read_parquet_stream, run_streams


def follow_locations(
    spark: SparkSession,
    pages_path: str,
    output_dir: str,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Upsert each micro-batch of responses into the ``catalog`` table.

    Failed and malformed responses go to ``unreadable``, and entries over the length limit to ``rejects``. A replayed
    batch overwrites its own side outputs and the upsert is idempotent, so batch IDs do not need to be tracked.
    """
    catalog = open_catalog(spark, f"{output_dir}/catalog")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_responses(batch_df)) as responses_df:
            write_parquet(
                get_unreadable_responses(responses_df),
                f"{output_dir}/unreadable/batch={batch_id}",
            )
            write_parquet(
                explode_entries(responses_df).filter(~is_within_length_limit()),
                f"{output_dir}/rejects/batch={batch_id}",
            )
            upsert_entries(catalog, explode_entries(responses_df))

    pages_df = read_parquet_stream(
        spark, pages_path, schemas.LOCATION_PAGES, files_per_batch
    )
    run_streams(
        output_dir,
        keep_running,
        catalog=pages_df.writeStream.foreachBatch(process_batch),
    )
    return catalog.read().select("id", *TEXT_FIELDS, "resident_cnt", "fetched_at")
