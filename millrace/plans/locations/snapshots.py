"""Build daily listing snapshots from a landing directory with one JSON file per response.

Files are named ``DATE_TIME_PAGE_ID.json``, such as ``2024-06-03_12-00-59.25_7_1041.json`` for response 1041, which
fetched page 7. All metadata comes from the file name, so files can safely be copied or moved into subdirectories.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract, translate, when

from millrace.operators.ranking import latest_per_key, number_within_groups
from millrace.plans.locations.responses import HTTP_OK, explode_entries, parse_responses
from millrace.sources.files import overwrites
from millrace.sources.parquet import write_parquet
from millrace.sources.text import read_whole_files
from millrace.sources.versioned import VersionedTable
from millrace.sources.workspace import stage_as_parquet

SCHEMA = (
    "crawl_date date, listing_no bigint, page_no bigint, page_id bigint, location_id bigint, name string, "
    "resident_cnt int"
)

_FILE_NAME_PATTERN = r"^([-+\d]+)_([-.\d]+)_(-?\d+)_(-?\d+)\.json$"


def read_landed_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the files as responses with their ``file_path``. ``body`` is null if the file name cannot be parsed."""
    day, time, page_no, page_id = (
        regexp_extract("file_name", _FILE_NAME_PATTERN, group) for group in range(1, 5)
    )
    pages = read_whole_files(spark, landing_dir).select(
        "file_path",
        page_id.try_cast("bigint").alias("page_id"),
        concat_ws(" ", day, translate(time, "-", ":"))
        .try_cast("timestamp_ntz")
        .alias("fetched_at"),
        page_no.try_cast("bigint").alias("page_no"),
        lit(HTTP_OK).alias("status_code"),
        col("text").alias("body"),
    )
    has_valid_name = (
        col("page_id").isNotNull()
        & col("fetched_at").isNotNull()
        & col("page_no").isNotNull()
    )
    return pages.withColumn("body", when(has_valid_name, col("body")))


def build_daily_listings(responses: DataFrame) -> DataFrame:
    """Return the entries of the latest readable response per date and page, numbered from 1 within each date."""
    readable = responses.filter(col("results").isNotNull())
    entries = explode_entries(
        latest_per_key(readable, ["crawl_date", "page_no"], ["fetched_at", "page_id"]),
        "page_no",
    )
    numbered = number_within_groups(
        entries, ["crawl_date"], [col("page_no"), col("position")], "listing_no"
    )
    return numbered.withColumn("listing_no", col("listing_no") + 1)


@overwrites("unreadable_path")
def load_listings(
    spark: SparkSession, landing_dir: str, table_path: str, unreadable_path: str
) -> DataFrame:
    """Overwrite the partitions for the dates in ``landing_dir`` in one commit, and record unreadable file paths."""
    responses = stage_as_parquet(
        parse_responses(read_landed_pages(spark, landing_dir)).drop("body"),
        "landed_responses",
    )
    write_parquet(
        responses.filter(col("results").isNull()).select("file_path"), unreadable_path
    )
    table = VersionedTable(spark, table_path, SCHEMA, partition_by=col("crawl_date"))
    table.commit(
        build_daily_listings(responses), replacing=table.partitions_of(responses)
    )
    return table.read()
