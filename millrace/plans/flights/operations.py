"""Operational reports over flights deduplicated to their latest version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from millrace.functions.dates import month_label, month_start
from millrace.functions.numeric import partial_mean_aggs, merged_mean
from millrace.functions.texts import concat_columns, split_columns
from millrace.plans.flights import measures
from millrace.plans.flights.measures import ROUTE_KEY, current_flights


def build_airport_delay_board(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Aggregate departures, cancellations and delays per known airport and weekday, including those with no flights."""
    weekday_stats = (
        current_flights(
            flights, "origin_airport", "day_of_week", "departure_delay", "cancelled"
        )
        .groupBy(col("origin_airport").alias("iata_code"), "day_of_week")
        .agg(
            count("*").alias("departures"),
            measures.cancelled_count_agg(),
            count_if(measures.is_long_delay()).alias("long_delay_count"),
            avg("departure_delay").alias("avg_delay"),
            F.min("departure_delay").alias("min_delay"),
            F.max("departure_delay").alias("max_delay"),
        )
    )
    weekdays = explode(sequence(lit(1), lit(7))).alias("day_of_week")
    airport_weekdays = airports.select("iata_code", weekdays, "airport", "country")
    count_columns = ["departures", "cancelled_count", "long_delay_count"]
    return airport_weekdays.join(
        weekday_stats, ["iata_code", "day_of_week"], "left"
    ).fillna(0, count_columns)


def build_route_map(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per route between known airports, with its coordinates, traffic metrics and top carrier."""
    # Every flight is shuffled, so pack the three short codes into one key until after aggregation to cut shuffle size.
    key_columns = [*ROUTE_KEY, "airline"]
    carrier_stats = (
        current_flights(
            flights.withColumn("codes", concat_columns(key_columns)),
            "codes",
            "air_time",
        )
        .groupBy("codes")
        .agg(count("*").alias("flights"), *partial_mean_aggs("air_time"))
        .withColumns(split_columns(col("codes"), key_columns))
    )
    carrier_sort_key = when(
        col("airline").isNotNull(), struct(-col("flights"), "airline")
    )
    route_aggs = {
        "flight_count": F.sum("flights"),
        "carriers": count("airline"),
        "top_airline": min_by("airline", carrier_sort_key),
        "avg_air_time": merged_mean("air_time"),
    }
    routes = carrier_stats.groupBy(*ROUTE_KEY).agg(
        *(agg.alias(name) for name, agg in route_aggs.items())
    )
    coordinate_columns = {"latitude": "latitude", "longitude": "longitude"}
    enriched_routes = measures.join_airport_details(
        routes, airports, coordinate_columns
    )
    return enriched_routes.select(
        *ROUTE_KEY,
        *measures.get_airport_detail_columns(coordinate_columns),
        *route_aggs
    )


def compute_aircraft_utilization(flights: DataFrame) -> DataFrame:
    """Return monthly flight counts per aircraft, with air minutes, miles and active days for completed flights."""
    # Every flight is shuffled, so derive only the needed values first. air_minutes is non-null iff it was completed.
    flight_versions = flights.withColumns(
        {
            "day": to_date("scheduled_departure"),
            "air_minutes": when(measures.is_completed(), coalesce("air_time", lit(0))),
            "miles": when(measures.is_completed(), col("distance")),
        }
    )
    is_completed = col("air_minutes").isNotNull()
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    day_bit = expr("shiftleft(1L, dayofmonth(day))")
    return (
        current_flights(flight_versions, "tail_number", "day", "air_minutes", "miles")
        .dropna(subset=["tail_number", "day"])
        .groupBy("tail_number", month_start("day").alias("month"))
        .agg(
            count("*").alias("flight_count"),
            count_if(is_completed).alias("completed_count"),
            F.sum("air_minutes").alias("air_minutes"),
            F.sum("miles").alias("miles"),
            bit_count(bit_or(when(is_completed, day_bit)))
            .cast("bigint")
            .alias("active_days"),
        )
        .withColumn("month", month_label("month"))
        .fillna(0, ["air_minutes", "miles", "active_days"])
    )
