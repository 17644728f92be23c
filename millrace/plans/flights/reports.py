"""Reports on the raw flight feed. Duplicates and corrections are counted as separate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc

from millrace.functions.numeric import correlation, partial_mean_aggs, merged_mean
from millrace.operators.ranking import top_per_group
from millrace.plans.flights import measures
from millrace.plans.flights.measures import (
    CANCELLATION_CAUSES,
    OUTCOME_COUNT_COLUMNS,
    ROUTE_KEY,
    TOP_N,
)

CAUSE_COUNT_COLUMNS = {
    code: f"{cause}_issue_count" for code, cause in CANCELLATION_CAUSES.items()
}


def top_tails(flights: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the aircraft with the most flights, breaking ties by ascending tail number."""
    with_tail_df = flights.filter(col("tail_number").isNotNull())
    return (
        with_tail_df.groupBy("tail_number")
        .count()
        .orderBy(desc("count"), "tail_number")
        .limit(count)
    )


def top_routes(flights: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the top routes by flights with a tail number, with mean air time. Ties are broken by airport code."""
    return (
        flights.groupBy(*ROUTE_KEY)
        .agg(*measures.route_traffic_aggs())
        .orderBy(desc("tail_count"), *ROUTE_KEY)
        .limit(count)
    )


def long_delay_stats(flights: DataFrame) -> DataFrame:
    """Compute the mean, min, max and day-of-week correlation of long departure delays per origin airport."""
    delay = col("departure_delay")
    return (
        flights.filter(measures.is_long_delay())
        .groupBy("origin_airport")
        .agg(
            avg(delay).alias("avg_delay"),
            F.min(delay).alias("min_delay"),
            F.max(delay).alias("max_delay"),
            correlation(delay, col("day_of_week")).alias("corr_delay2day_of_week"),
        )
    )


def flight_dashboard(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Enrich flights with the country, name and coordinates of their origin and destination airports.

    Flights with no matching carrier or airport are dropped. ``airline_name`` holds the carrier code here, because
    this dashboard's consumers filter on the code.
    """
    detail_columns = {
        "country": "country",
        "airport_name": "airport",
        "latitude": "latitude",
        "longitude": "longitude",
    }
    matched_df = flights.join(
        airlines.select(col("iata_code").alias("airline")), "airline", "left_semi"
    )
    return measures.join_airport_details(matched_df, airports, detail_columns).select(
        col("airline").alias("airline_name"),
        "tail_number",
        *measures.get_airport_detail_columns(detail_columns),
    )


def carrier_dashboard(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute flight counts by outcome, mean distance and air time, and cancellations by cause per carrier name."""
    cause_aggs = [
        count_if(col("cancellation_reason") == code).alias(name)
        for code, name in CAUSE_COUNT_COLUMNS.items()
    ]
    totals_df = flights.groupBy("airline").agg(*carrier_total_aggs(), *cause_aggs)
    return sum_totals_by_carrier_name(
        totals_df, airlines, *CAUSE_COUNT_COLUMNS.values()
    )


def carrier_total_aggs() -> list[Column]:
    """Return the additive aggregates that :func:`sum_totals_by_carrier_name` rolls up into a dashboard."""
    return [
        *measures.outcome_count_aggs(),
        *partial_mean_aggs("distance"),
        *partial_mean_aggs("air_time"),
    ]


def sum_totals_by_carrier_name(
    totals_df: DataFrame, airlines: DataFrame, *extra_count_columns: str
) -> DataFrame:
    """Roll up :func:`carrier_total_aggs` for the carriers in ``airlines``, merging codes that share a name."""
    return (
        measures.join_airline_name(totals_df, airlines)
        .groupBy("airline_name")
        .agg(
            *(F.sum(name).alias(name) for name in OUTCOME_COUNT_COLUMNS),
            merged_mean("distance").alias("avg_distance"),
            merged_mean("air_time").alias("avg_air_time"),
            *(F.sum(name).alias(name) for name in extra_count_columns),
        )
    )


def get_top_routes_per_carrier(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame, count: int = TOP_N
) -> DataFrame:
    """Return each carrier's busiest routes, ranked from 1, with carrier and airport names.

    Routes with no matching carrier or airport are dropped before ranking.
    """
    traffic_df = flights.groupBy("airline", *ROUTE_KEY).agg(
        *measures.route_traffic_aggs()
    )
    enriched_df = measures.join_airport_details(
        measures.join_airline_name(traffic_df, airlines), airports, {"name": "airport"}
    )
    return top_per_group(
        enriched_df, ["airline"], [desc("tail_count"), *ROUTE_KEY], count
    ).select(
        col("airline").alias("iata_code"),
        "rank",
        "airline_name",
        *ROUTE_KEY,
        "origin_name",
        "destination_name",
        "tail_count",
        "avg_air_time",
    )
