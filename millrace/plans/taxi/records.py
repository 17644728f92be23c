"""Read, parse and validate lines from taxi files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from millrace.functions.logic import decode
from millrace.functions.parsing import (
    csv_field,
    is_integer,
    parse_finite,
    parse_int,
    parse_timestamp,
    split_csv,
)
from millrace.operators.execution import with_columns_once
from millrace.sources import schemas
from millrace.sources.parquet import read_parquet
from millrace.sources.text import read_lines_after_header, read_numbered_lines

LINE_COLUMNS = schemas.column_names(schemas.TAXI_LINES)
REPORT_YEAR = 2020

# Zero-based indexes of the CSV fields that the jobs use.
PICKUP_TIME = 1
TRIP_DISTANCE = 4
PICKUP_ZONE = 7
PAYMENT_TYPE = 9
FARE_AMOUNT = 10
TIP_AMOUNT = 13

# Maps the payment codes in trip records to their names.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD_PAYMENT_CODE = 1


def read_lines(spark: SparkSession, path: str, csv_files: bool = False) -> DataFrame:
    """Read numbered lines from a Parquet table or directly from CSV files."""
    return (
        read_numbered_lines(spark, path)
        if csv_files
        else read_parquet(spark, path, LINE_COLUMNS)
    )


def read_records(spark: SparkSession, path: str, csv_files: bool = False) -> DataFrame:
    """Read all non-header lines. For CSV files, ``line_id`` and ``line_no`` are null to avoid copying the data."""
    if not csv_files:
        return read_lines(spark, path).filter(is_data_line())
    null_columns = dict.fromkeys(["line_id", "line_no"], lit(None).cast("bigint"))
    return read_lines_after_header(spark, path).withColumns(null_columns)


def is_data_line() -> Column:
    """Return a predicate that is true for non-header lines."""
    return col("line_no") > 1


def with_trip_fields(lines: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Parse ``raw_line`` into typed columns and add ``reason``: the first failed check, or null for a valid trip."""
    fields = col("_fields")
    extracted = lines.withColumn("_fields", split_csv(col("raw_line"))).withColumns(
        {
            "_pickup": csv_field(fields, PICKUP_TIME),
            "_payment": csv_field(fields, PAYMENT_TYPE),
            "_tip": csv_field(fields, TIP_AMOUNT),
            "_zone": csv_field(fields, PICKUP_ZONE),
            "_distance": csv_field(fields, TRIP_DISTANCE),
            "_fare": csv_field(fields, FARE_AMOUNT),
        }
    )
    typed = with_columns_once(
        extracted,
        _is_cut=col("_tip").isNull(),
        _payment_is_integer=is_integer(col("_payment")),
        payment_code=parse_int(col("_payment")),
        tip_amount=parse_finite(col("_tip")),
        pickup_at=parse_timestamp(col("_pickup")),
    )
    payment_type = decode(col("payment_code"), PAYMENT_TYPES)
    reason = (
        when(col("_is_cut"), "too_few_fields")
        .when(~col("_payment_is_integer"), "bad_payment_type")
        .when(col("tip_amount").isNull(), "bad_tip")
        .when(col("pickup_at").isNull(), "bad_pickup_time")
        .when(F.year("pickup_at") != year, "other_year")
        .when(payment_type.isNull(), "unknown_payment_type")
    )
    return typed.select(
        *lines.columns,
        "pickup_at",
        "payment_code",
        payment_type.alias("payment_type"),
        parse_int(col("_zone")).alias("pickup_zone"),
        parse_finite(col("_distance")).alias("trip_distance"),
        parse_finite(col("_fare")).alias("fare_amount"),
        "tip_amount",
        reason.alias("reason"),
    )


def parse_records(lines: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Apply :func:`with_trip_fields` to all non-header lines."""
    return with_trip_fields(lines.filter(is_data_line()), year)


def filter_valid_trips(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNull())


def rejected(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def is_card_payment() -> Column:
    """Return a predicate for card payments, the only payment type that records tips reliably."""
    return col("payment_code") == CARD_PAYMENT_CODE
