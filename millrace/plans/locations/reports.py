"""Reports on the crawled location data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    posexplode_outer,
    when,
)

from millrace.functions.texts import concat_list, split_list
from millrace.operators.execution import cached, with_columns_once
from millrace.operators.ranking import top_per_group
from millrace.plans.locations.responses import (
    ENTRY_ORDER_COLUMNS,
    OUTCOMES,
    TEXT_FIELDS,
    explode_entries,
    is_valid_entry,
    get_latest_entries,
    parse_responses,
    read_pages,
    get_unreadable_responses,
)
from millrace.sources.files import overwrites
from millrace.sources.parquet import write_parquet

TOP_N = 3


@overwrites("result_path", "unreadable_path")
def publish_entries(
    spark: SparkSession,
    pages_path: str,
    result_path: str,
    unreadable_path: str,
    json_files: bool = False,
) -> DataFrame:
    """Write one typed row per location entry, and quarantine failed and malformed responses in ``unreadable_path``."""
    columns = [
        "page_id",
        "position",
        "crawl_date",
        "location_id",
        *TEXT_FIELDS,
        "resident_cnt",
    ]
    with cached(
        parse_responses(read_pages(spark, pages_path, json_files))
    ) as responses_df:
        write_parquet(get_unreadable_responses(responses_df), unreadable_path)
        return write_parquet(
            explode_entries(responses_df).select(*columns), result_path
        )


def get_daily_top_locations(pages_df: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the most populated locations per crawl date with their ``rank``, breaking ties by earliest entry."""
    entries_df = explode_entries(parse_responses(pages_df))
    daily_df = get_latest_entries(
        entries_df, ["crawl_date", "location_id"], *TEXT_FIELDS, "resident_cnt"
    )
    return top_per_group(
        daily_df, ["crawl_date"], [desc("resident_cnt"), *ENTRY_ORDER_COLUMNS], count
    )


def audit_crawls(pages_df: DataFrame) -> DataFrame:
    """Count responses by outcome, missing pages, and valid and skipped entries for each crawl date."""
    exploded_df = parse_responses(pages_df).select(
        "*", posexplode_outer("results").alias("position", "location")
    )
    is_first_in_response = coalesce("position", lit(0)) == 0
    is_valid = is_valid_entry(col("location"))
    outcome_conditions = {
        name: is_first_in_response & (col("outcome") == name) for name in OUTCOMES
    }
    pages_requested = count_distinct(when(is_first_in_response, col("page_no")))
    pages_received = count_distinct(when(outcome_conditions["good"], col("page_no")))
    return exploded_df.groupBy("crawl_date").agg(
        count_if(is_first_in_response).alias("responses"),
        *(
            count_if(condition).alias(name)
            for name, condition in outcome_conditions.items()
        ),
        (pages_requested - pages_received).alias("missing_pages"),
        count_if(is_valid).alias("entries"),
        (F.count("position") - count_if(is_valid)).alias("skipped_elements"),
        count_distinct(when(is_valid, col("location.id"))).alias("locations"),
        bool_or(is_valid).alias("loadable"),
    )


def detect_resident_changes(pages_df: DataFrame) -> DataFrame:
    """Return the locations whose set of residents changed since the previous crawl that included them."""
    entries_df = explode_entries(
        parse_responses(pages_df, keep_residents=True, keep_splits=True)
    )
    # Serialize the list to a string for both shuffles. An array adds an offset per resident, which compresses poorly.
    serialized_df = entries_df.withColumn("residents", concat_list(col("residents")))
    daily_df = get_latest_entries(
        serialized_df, ["location_id", "crawl_date"], "residents"
    )
    # After deduplication, each location has at most one row per crawl date in this window.
    window = Window.partitionBy("location_id").orderBy("crawl_date")
    lag_columns = {
        "previous_date": lag("crawl_date").over(window),
        "before": lag("residents").over(window),
    }
    with_previous_df = (
        daily_df.withColumns(lag_columns)
        .filter(col("residents") != col("before"))
        .withColumns({name: split_list(col(name)) for name in ("residents", "before")})
    )
    diff_df = with_columns_once(
        with_previous_df,
        arrived=array_size(array_except("residents", "before")),
        departed=array_size(array_except("before", "residents")),
    )
    resident_count = array_size(array_distinct("residents")).alias("resident_count")
    changed_df = diff_df.filter((col("arrived") > 0) | (col("departed") > 0))
    return changed_df.select(
        "location_id",
        "crawl_date",
        "previous_date",
        "arrived",
        "departed",
        resident_count,
    )


def compute_population_by_dimension(pages_df: DataFrame) -> DataFrame:
    """Count locations and residents per dimension, using the latest entry for each location."""
    entries_df = explode_entries(parse_responses(pages_df, keep_residents=True))
    latest_df = get_latest_entries(
        entries_df, ["location_id"], "dimension", "resident_cnt", "residents"
    )
    residents_df = latest_df.select(
        "*", posexplode_outer("residents").alias("place", "resident")
    )
    # Pack (resident count descending, ID ascending) into one numeric sort key to keep the aggregation hash-based.
    id_range = lit(str(2**64)).cast("decimal(20, 0)")
    min_sort_key = F.min(col("location_id") - col("resident_cnt") * id_range)
    return residents_df.groupBy("dimension").agg(
        count_if(coalesce("place", lit(0)) == 0).alias("locations"),
        count_if(col("resident_cnt") == 0).alias("empty_locations"),
        F.count("place").alias("resident_total"),
        count_distinct("resident").alias("distinct_residents"),
        (min_sort_key + F.max("resident_cnt") * id_range)
        .cast("bigint")
        .alias("largest_location_id"),
    )
