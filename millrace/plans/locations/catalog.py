"""Location catalog table, holding the latest record for every location ever crawled."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
)

from millrace.functions.dates import date_literal
from millrace.operators.merging import merge_into_partitions
from millrace.plans.locations import responses
from millrace.plans.locations.responses import (
    ENTRY_ORDER_COLUMNS,
    is_within_length_limit,
)
from millrace.sources.files import overwrites
from millrace.sources.parquet import write_parquet
from millrace.sources.schemas import column_names
from millrace.sources.versioned import VersionedTable
from millrace.sources.workspace import stage_as_parquet

log = logging.getLogger(__name__)

SCHEMA = (
    "id string, name string, type string, dimension string, resident_cnt int, first_seen date, last_seen date, "
    "fetched_at timestamp_ntz, page_id bigint, position int"
)

# A page lists adjacent IDs. Each block of 1,024 consecutive IDs shares a bucket, so a small load touches few buckets.
ID_BLOCK_BITS = 10
NUM_BUCKETS = 1024


def open_catalog(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, SCHEMA, partition_by=_bucket_expr())


def upsert_entries(catalog: VersionedTable, entries_df: DataFrame) -> None:
    """Upsert the entries within the length limit in one commit. Skip the commit if there are none."""
    updates_df = _to_catalog_rows(entries_df)
    if buckets := catalog.partitions_of(updates_df):
        merge_into_partitions(catalog, updates_df, buckets, _deduplicate_locations)


@overwrites("rejects_path")
def load_catalog(
    spark: SparkSession,
    pages_path: str,
    table_path: str,
    rejects_path: str,
    json_files: bool = False,
) -> DataFrame:
    """Upsert all pending crawl dates into the catalog, oldest first, with one commit per date.

    All pending pages are parsed in one pass. Entries that exceed the text length limit are written to ``rejects_path``.
    """
    catalog = open_catalog(spark, table_path)
    pages_df = responses.read_pages(spark, pages_path, json_files)
    if pending := responses.find_pending_crawls(catalog, pages_df):
        parsed_df = responses.parse_responses(
            responses.filter_by_crawl_dates(pages_df, pending)
        )
        entries_df = stage_as_parquet(
            responses.explode_entries(parsed_df),
            "location_entries",
            partition_by=["crawl_date"],
        )
        write_parquet(
            entries_df.filter(~is_within_length_limit()),
            rejects_path,
            partition_by=["crawl_date"],
        )
        updates_df = _to_catalog_rows(entries_df)
        buckets_by_date = dict(
            updates_df.groupBy("last_seen")
            .agg(collect_set(_bucket_expr()).cast("array<string>"))
            .collect()
        )
        for crawl_date, commit_metadata in pending.items():
            if crawl_date in buckets_by_date:
                crawl_df = updates_df.filter(
                    col("last_seen") == date_literal(crawl_date)
                )
                merge_into_partitions(
                    catalog,
                    crawl_df,
                    set(buckets_by_date[crawl_date]),
                    _deduplicate_locations,
                    commit_metadata,
                )
            else:
                log.warning("The crawl of %s has no entries to load", crawl_date)
    return catalog.read().drop(*ENTRY_ORDER_COLUMNS)


def _bucket_expr() -> Column:
    return pmod(shiftright(col("id").cast("bigint"), ID_BLOCK_BITS), lit(NUM_BUCKETS))


def _to_catalog_rows(entries_df: DataFrame) -> DataFrame:
    crawl_date = col("crawl_date")
    derived_columns = {
        "id": col("location_id").cast("string"),
        "first_seen": crawl_date,
        "last_seen": crawl_date,
    }
    return (
        entries_df.filter(is_within_length_limit())
        .withColumns(derived_columns)
        .select(*column_names(SCHEMA))
    )


def _deduplicate_locations(rows: DataFrame) -> DataFrame:
    """Return the latest record for each location, with its earliest ``first_seen``.

    Rows store their source order, so a late-arriving or replayed entry never overwrites a newer one.
    """
    latest = max_by(
        struct(*rows.drop("id", "first_seen").columns), struct(*ENTRY_ORDER_COLUMNS)
    ).alias("latest")
    first_seen = F.min("first_seen").alias("first_seen")
    return (
        rows.groupBy("id")
        .agg(latest, first_seen)
        .select("id", "first_seen", "latest.*")
    )
