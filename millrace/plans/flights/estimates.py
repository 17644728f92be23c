"""Approximate aggregates over the raw flight feed, each using a single scan and small per-group state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    quantile_estimates,
)
from millrace.plans.flights.measures import ROUTE_KEY
from millrace.sources.workspace import checkpoint

AIRCRAFT_HLL_PRECISION = 13
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
FREQUENT_ROUTE_MIN_SHARE = 0.003


def estimate_aircraft_per_route(flights: DataFrame) -> DataFrame:
    """Return each route's row count and approximate distinct aircraft count (about 1.2% standard error)."""
    aircraft_count = distinct_estimate(
        distinct_sketch(col("tail_number"), AIRCRAFT_HLL_PRECISION)
    )
    return flights.groupBy(*ROUTE_KEY).agg(
        count("*").alias("flight_rows"), aircraft_count.alias("aircraft")
    )


def estimate_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 departure delay for each origin airport."""
    return (
        flights.filter(col("departure_delay").isNotNull())
        .groupBy("origin_airport")
        .agg(
            count("*").alias("delay_count"),
            *quantile_estimates("departure_delay", DELAY_QUANTILES)
        )
    )


def find_frequent_routes(
    flights: DataFrame, min_share: float = FREQUENT_ROUTE_MIN_SHARE
) -> DataFrame:
    """Return routes that account for at least ``min_share`` of flights with a non-null origin and destination.

    Route cardinality is low relative to the number of flights, so map-side aggregation costs no more than a
    heavy-hitter sketch and gives exact counts.
    """
    valid_flights = flights.filter(
        col("origin_airport").isNotNull() & col("destination_airport").isNotNull()
    )
    counts = checkpoint(
        valid_flights.groupBy(*ROUTE_KEY).agg(count("*").alias("estimated_flights"))
    )
    total = counts.agg(F.sum("estimated_flights")).scalar()
    return counts.filter(col("estimated_flights") / total >= min_share)
