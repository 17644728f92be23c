"""Parse raw API responses into entries: elements of ``results`` that have an integer id and a residents list."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    char_length,
    coalesce,
    col,
    concat,
    from_json,
    greatest,
    json_array_length,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    shiftleft,
    to_date,
    transform,
    when,
    xxhash64,
    zip_with,
)

from millrace.functions.dates import in_periods
from millrace.operators.execution import (
    has_enough_splits,
    repartition_if_small,
    with_columns_once,
)
from millrace.operators.merging import pending_loads
from millrace.operators.ranking import latest_per_key
from millrace.sources import schemas
from millrace.sources.parquet import read_parquet
from millrace.sources.text import read_whole_files
from millrace.sources.versioned import VersionedTable

PAGE_COLUMNS = schemas.column_names(schemas.LOCATION_PAGES)
LOCATION_STRUCT_TYPE = "struct<id bigint, name string, type string, dimension string, residents array<string>>"
TEXT_FIELDS = ["name", "type", "dimension"]
ENTRY_ORDER_COLUMNS = ["fetched_at", "page_id", "position"]
OUTCOMES = ("failed", "broken", "empty", "good")
HTTP_OK = 200

# Maximum length of the text columns in the location tables.
MAX_TEXT_LENGTH = 100

# Number of low bits in ``page_id`` reserved for the path hash, which distinguishes files of the same page.
_PATH_BITS = 36

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def read_pages(spark: SparkSession, path: str, json_files: bool = False) -> DataFrame:
    """Read responses from a Parquet table, or from a directory with one JSON file per successful response.

    For JSON files, ``fetched_at`` is the modification time and ``page_no`` is the last number in the file name.
    Ids increase with the page number, so files with the same timestamp sort in page order.
    """
    if not json_files:
        return read_parquet(spark, path, PAGE_COLUMNS)
    page_no = regexp_extract("file_name", r"(\d+)\D*$", 1).try_cast("bigint")
    capped_page_no = least(page_no, lit(2 ** (63 - _PATH_BITS) - 1))
    path_hash = pmod(xxhash64("file_path"), lit(2**_PATH_BITS))
    return read_whole_files(spark, path).select(
        (shiftleft(capped_page_no, _PATH_BITS) + path_hash).alias("page_id"),
        col("modified_at").alias("fetched_at"),
        page_no.alias("page_no"),
        lit(HTTP_OK).alias("status_code"),
        col("text").alias("body"),
    )


def filter_by_crawl_dates(pages: DataFrame, crawl_dates: Collection[date]) -> DataFrame:
    """Return the responses fetched on the given dates."""
    return pages.filter(in_periods(col("fetched_at"), crawl_dates, "day"))


def find_pending_crawls(table: VersionedTable, pages: DataFrame) -> dict[date, dict]:
    """Return the crawl dates that are not loaded yet, or have late-arriving responses since their last load."""
    return pending_loads(table, pages, to_date("fetched_at"), ["page_id"])


def _parse_page(body: Column, element_type: str) -> Column:
    """Parse ``results`` as an array of ``element_type``; return null on malformed JSON or any type mismatch."""
    # The parser stops after the first complete value. Wrapping the body in an envelope forces it to read to the end.
    envelope = concat(lit('{"page":'), body, lit(',"whole":true}'))
    schema = f"page struct<results array<{element_type}>>, whole boolean, flaw string"
    parsed = array(from_json(envelope, schema, _STRICT_JSON_OPTIONS))
    return transform(
        parsed, lambda x: when(x["whole"] & x["flaw"].isNull(), x["page"]["results"])
    )[0]


def parse_results(body: Column) -> Column:
    """Parse a body's ``results`` into location structs; return null if the body is malformed or has no such array.

    A single type mismatch nulls the whole array, so such pages fall back to per-element parsing.
    """

    def parse_location(element: Column, masked_element: Column) -> Column:
        return when(
            masked_element.contains('"'),
            from_json(element, LOCATION_STRUCT_TYPE, _STRICT_JSON_OPTIONS),
        )

    # Parsed as text, a string containing JSON looks like a real object. Masking escapes removes all of its quotes.
    masked_elements = _parse_page(regexp_replace(body, r"\\.", "_"), "string")
    per_element_results = zip_with(
        _parse_page(body, "string"), masked_elements, parse_location
    )
    # Reject trailing content: anything extra the envelope object accepts would make this array longer or malformed.
    is_single_value = json_array_length(concat(lit("["), body, lit("]"))) == 1
    return when(
        is_single_value,
        coalesce(_parse_page(body, LOCATION_STRUCT_TYPE), per_element_results),
    )


def parse_responses(
    pages: DataFrame, keep_residents: bool = False, keep_splits: bool = False
) -> DataFrame:
    """Add ``crawl_date``, the parsed ``results`` and an ``outcome``: failed, broken, empty or good.

    To keep rows small, only unreadable responses retain their body, and ``resident_cnt`` replaces each location's
    residents list unless ``keep_residents`` is set.

    Small inputs are first repartitioned across the cores. ``keep_splits`` skips that shuffle if the input splits
    already give as much parallelism. That can leave many small tasks, so avoid it when writing the responses to files.
    """

    def with_resident_count(location: Column) -> Column:
        with_count = location.withField(
            "resident_cnt", array_size(location["residents"])
        )
        return with_count if keep_residents else with_count.dropFields("residents")

    succeeded = col("status_code") == HTTP_OK
    results = col("results")
    locations = when(
        succeeded, transform(parse_results(col("body")), with_resident_count)
    )
    repartitioned = repartition_if_small(pages, "page_id")
    skip_shuffle = (
        keep_splits and repartitioned is not pages and has_enough_splits(pages)
    )
    parsed = with_columns_once(
        pages if skip_shuffle else repartitioned, results=locations
    )
    outcome = (
        when(~succeeded, "failed")
        .when(results.isNull(), "broken")
        .when(array_size(results) == 0, "empty")
    )
    return parsed.withColumns(
        {
            "crawl_date": to_date("fetched_at"),
            "outcome": outcome.otherwise("good"),
            "body": when(results.isNull(), col("body")),
        }
    )


def get_unreadable_responses(responses: DataFrame) -> DataFrame:
    """Return the failed and broken responses with their raw columns and ``outcome``."""
    return responses.filter(col("outcome").isin("failed", "broken")).select(
        *PAGE_COLUMNS, "outcome"
    )


def is_valid_entry(location: Column) -> Column:
    return location["id"].isNotNull() & location["resident_cnt"].isNotNull()


def explode_entries(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``results`` into one row per valid entry. ``position`` is the array index before filtering."""
    return (
        responses.select("*", posexplode("results").alias("position", "location"))
        .filter(is_valid_entry(col("location")))
        .select(*ENTRY_ORDER_COLUMNS, "crawl_date", *extra_columns, "location.*")
        .withColumnRenamed("id", "location_id")
    )


def get_latest_entries(
    entries: DataFrame, key_columns: list[str], *columns: str
) -> DataFrame:
    """Return the latest entry for each key, with the given columns."""
    return latest_per_key(
        entries.select(*key_columns, *ENTRY_ORDER_COLUMNS, *columns),
        key_columns,
        ENTRY_ORDER_COLUMNS,
    )


def is_within_length_limit() -> Column:
    """Return a predicate that is true if none of the entry's text fields exceeds ``MAX_TEXT_LENGTH``."""
    return greatest(lit(0), *map(char_length, TEXT_FIELDS)) <= MAX_TEXT_LENGTH
