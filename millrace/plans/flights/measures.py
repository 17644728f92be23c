"""Constants, expressions and lookup joins shared by the flight reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from millrace.operators.ranking import latest_per_key

ROUTE_KEY = ["origin_airport", "destination_airport"]
ROUTE_ENDPOINTS = ["origin", "destination"]
LONG_DELAY_MINUTES = 1000
TOP_N = 10

# Cancellation codes and their causes; "nas" is the national air system.
CANCELLATION_CAUSES = {"A": "airline", "B": "weather", "C": "nas", "D": "security"}

OUTCOME_COUNT_COLUMNS = ["correct_count", "diverted_count", "cancelled_count"]


def current_flights(flights: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each flight. Pass ``columns`` to prune the others before the shuffle."""
    projected = (
        flights.select("flight_id", *columns, "loaded_at") if columns else flights
    )
    return latest_per_key(projected, ["flight_id"], ["loaded_at"])


def is_completed() -> Column:
    """Match flights that were neither diverted nor cancelled. A null flag is not treated as 0."""
    return (col("diverted") == 0) & (col("cancelled") == 0)


def is_long_delay() -> Column:
    return col("departure_delay") > LONG_DELAY_MINUTES


def cancelled_count_agg() -> Column:
    return count_if(col("cancelled") == 1).alias("cancelled_count")


def outcome_count_aggs() -> list[Column]:
    """Return the aggregate expressions for ``OUTCOME_COUNT_COLUMNS``."""
    return [
        count_if(is_completed()).alias("correct_count"),
        count_if(col("diverted") == 1).alias("diverted_count"),
        cancelled_count_agg(),
    ]


def route_traffic_aggs() -> list[Column]:
    """Return aggregates for the count of flights with a non-null tail number and the mean air time of all flights."""
    return [
        count("tail_number").alias("tail_count"),
        avg("air_time").alias("avg_air_time"),
    ]


def join_airline_name(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """Join on the ``airline`` code to add ``airline_name``, dropping unmatched rows."""
    airline_names = airlines.select(
        col("iata_code").alias("airline"), col("airline").alias("airline_name")
    )
    return df.join(airline_names, "airline")


def join_airport_details(
    df: DataFrame, airports: DataFrame, details: Mapping[str, str]
) -> DataFrame:
    """Add ``origin_NAME`` and ``destination_NAME`` for each detail, dropping rows where either airport is unmatched.

    ``details`` maps NAME to a column of ``airports``.
    """
    for endpoint, join_key in zip(ROUTE_ENDPOINTS, ROUTE_KEY):
        columns = [
            col(source_column).alias(f"{endpoint}_{name}")
            for name, source_column in details.items()
        ]
        df = df.join(
            airports.select(col("iata_code").alias(join_key), *columns), join_key
        )
    return df


def get_airport_detail_columns(details: Mapping[str, str]) -> list[str]:
    """Return the column names added by :func:`join_airport_details`, origin columns first."""
    return [f"{endpoint}_{name}" for endpoint in ROUTE_ENDPOINTS for name in details]
