"""Data quality checks to run on the flight feed before building reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, to_date

from millrace.functions.logic import sql_text
from millrace.plans.flights.measures import (
    CANCELLATION_CAUSES,
    ROUTE_KEY,
    ROUTE_ENDPOINTS,
)
from millrace.quality.rules import (
    LookupRule,
    RowRule,
    Rule,
    UniqueRule,
    count_violations,
    rules_from_json,
)
from millrace.sources.files import StoragePath, overwrites
from millrace.sources.parquet import read_parquet, write_parquet

CODE_ROLES = ["airline", *ROUTE_ENDPOINTS]
IMPACT_COLUMNS = ["flight_rows", "first_date", "last_date"]

FLIGHT_RULES = (
    RowRule("complete_tail_number", "tail_number IS NULL"),
    LookupRule("known_airline", "airline", "airlines", "iata_code"),
    LookupRule("known_origin", "origin_airport", "airports", "iata_code"),
    LookupRule("known_destination", "destination_airport", "airports", "iata_code"),
    RowRule("valid_weekday", "day_of_week NOT BETWEEN 1 AND 7"),
    RowRule("non_negative_air_time", "air_time < 0"),
    RowRule(
        "valid_reason",
        f"cancellation_reason NOT IN ({', '.join(map(sql_text, CANCELLATION_CAUSES))})",
    ),
    RowRule("reason_if_cancelled", "cancelled = 1 AND cancellation_reason IS NULL"),
    RowRule("single_outcome", "diverted = 1 AND cancelled = 1"),
    UniqueRule("unique_flight_id", "flight_id"),
)


def validate_feed(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    rules: Sequence[Rule] = FLIGHT_RULES,
) -> DataFrame:
    """Count the rows that violate each rule. Rules may reference the ``airlines`` and ``airports`` lookup tables."""
    return count_violations(
        flights, rules, {"airlines": airlines, "airports": airports}
    )


@overwrites("report_path")
def publish_feed_checks(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    airports_path: str,
    report_path: str,
    rules_path: str | None = None,
) -> DataFrame:
    """Validate the flight feed against the default rules, or rules from a JSON file, and write the results."""
    rules = (
        rules_from_json(StoragePath(spark, rules_path).read_text())
        if rules_path
        else FLIGHT_RULES
    )
    lookup_tables = [
        read_parquet(spark, path, ["iata_code"])
        for path in (airlines_path, airports_path)
    ]
    return write_parquet(
        validate_feed(read_parquet(spark, flights_path), *lookup_tables, rules),
        report_path,
    )


def find_unmatched_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return null or unmatched codes that drop flights from dashboards, by role, with row counts and date ranges."""
    impact_aggs = [F.sum("flight_rows"), F.min("first_date"), F.max("last_date")]
    flight_date = to_date("scheduled_departure")
    # Pre-aggregate by code combination before unpivoting each row into the three roles.
    combinations = flights.groupBy("airline", *ROUTE_KEY).agg(
        count("*"), F.min(flight_date), F.max(flight_date)
    )
    code_stats = (
        combinations.toDF(*CODE_ROLES, *IMPACT_COLUMNS)
        .unpivot(IMPACT_COLUMNS, CODE_ROLES, "role", "code")
        .groupBy("role", "code")
        .agg(*(agg.alias(name) for agg, name in zip(impact_aggs, IMPACT_COLUMNS)))
    )
    carrier_codes = airlines.select(
        lit("airline").alias("role"), col("iata_code").alias("code")
    )
    airport_codes = airports.select(
        explode(lit(ROUTE_ENDPOINTS)).alias("role"), col("iata_code").alias("code")
    )
    return code_stats.join(
        carrier_codes.unionByName(airport_codes), ["role", "code"], "left_anti"
    )
