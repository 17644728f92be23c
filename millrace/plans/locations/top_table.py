"""Maintain the table of locations that have ranked in a daily top three by resident count."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.errors import EmptyInputError
from millrace.functions.dates import date_literal
from millrace.operators.ranking import latest_per_key
from millrace.plans.locations.reports import get_daily_top_locations
from millrace.plans.locations.responses import (
    TEXT_FIELDS,
    filter_by_crawl_dates,
    is_within_length_limit,
    find_pending_crawls,
    read_pages,
)
from millrace.sources.versioned import VersionedTable
from millrace.sources.workspace import checkpoint

log = logging.getLogger(__name__)

SCHEMA = "id string, name string, type string, dimension string, resident_cnt int, run_date date"


def load_top_three(
    spark: SparkSession,
    pages_path: str,
    table_path: str,
    run_date: date,
    json_files: bool = False,
) -> DataFrame:
    """Upsert the three most populated locations for ``run_date``. Raise without writing if it has no entries."""
    table = VersionedTable(spark, table_path, SCHEMA)
    if _commit_daily_runs(
        table, read_pages(spark, pages_path, json_files), {run_date: {}}
    ):
        raise EmptyInputError(f"The crawl of {run_date} has no entries")
    return table.read().drop("run_date")


def backfill_top_three(
    spark: SparkSession, pages_path: str, table_path: str, json_files: bool = False
) -> DataFrame:
    """Run the daily load for every pending crawl date, oldest first, and log the dates that fail."""
    table = VersionedTable(spark, table_path, SCHEMA)
    pages = read_pages(spark, pages_path, json_files)
    if pending := find_pending_crawls(table, pages):
        for run_date in _commit_daily_runs(table, pages, pending):
            log.error("The run of %s failed: its crawl has no entries", run_date)
    return table.read().drop("run_date")


def _commit_daily_runs(
    table: VersionedTable, pages: DataFrame, notes_by_date: Mapping[date, dict]
) -> list[date]:
    """Upsert each date's top locations with its commit notes, and return the dates that have no entries."""
    top_locations = checkpoint(
        get_daily_top_locations(
            filter_by_crawl_dates(pages, notes_by_date)
        ).withColumnRenamed("crawl_date", "run_date")
    )
    length_checks = top_locations.select(
        "run_date", "location_id", is_within_length_limit()
    ).collect()
    for run_date, location_id, within_limit in sorted(length_checks):
        if not within_limit:
            log.warning(
                "Rejected location %s of %s: one of its texts is too long",
                location_id,
                run_date,
            )

    location_id = col("location_id").cast("string").alias("id")
    valid_rows = top_locations.filter(is_within_length_limit()).select(
        location_id, *TEXT_FIELDS, "resident_cnt", "run_date"
    )
    dates_with_entries = sorted({check.run_date for check in length_checks})
    for run_date in dates_with_entries:
        incoming = valid_rows.filter(
            col("run_date") == date_literal(run_date)
        ).withColumn("incoming", lit(True))
        combined = table.read().withColumn("incoming", lit(False)).unionByName(incoming)
        # The table grows by at most three rows a day, so one task is enough. Reruns never overwrite newer rows.
        table.overwrite(
            latest_per_key(combined.coalesce(1), ["id"], ["run_date", "incoming"]),
            notes=notes_by_date[run_date],
        )
    return [
        run_date for run_date in notes_by_date if run_date not in dates_with_entries
    ]
