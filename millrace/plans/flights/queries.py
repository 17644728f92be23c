"""Flight jobs that run on a data directory containing ``flights``, ``airlines`` and ``airports``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.dates import start_of_day
from millrace.plans.flights import (
    delay_model,
    estimates,
    feed_checks,
    network,
    operations,
    publishing,
    reports,
    store,
)
from millrace.sources.parquet import (
    read_table,
    read_tables,
    get_table_path,
    get_table_paths,
)
from millrace.sources.workspace import run_folder

ALL_TABLES = ("flights", "airlines", "airports")
LAST_QUARTER_START = date(2023, 10, 1)


def flights_top_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten aircraft by flight count."""
    return publishing.publish_top_tails(
        spark, get_table_path(data_dir, "flights"), run_folder(spark, "top_tails")
    )


def flights_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes with their mean air time."""
    return publishing.publish_top_routes(
        spark, get_table_path(data_dir, "flights"), run_folder(spark, "top_routes")
    )


def flights_long_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-origin statistics for departure delays over 1000 minutes."""
    return publishing.publish_long_delay_stats(
        spark, get_table_path(data_dir, "flights"), run_folder(spark, "long_delays")
    )


def flights_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with its carrier, aircraft, and origin and destination airport details."""
    result_path = run_folder(spark, "flight_dashboard")
    return publishing.publish_flight_dashboard(
        spark, *get_table_paths(data_dir, *ALL_TABLES), result_path
    )


def carrier_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight counts by outcome, cancellations by cause, and mean distance and air time per carrier name."""
    result_path = run_folder(spark, "carrier_dashboard")
    return publishing.publish_carrier_dashboard(
        spark, *get_table_paths(data_dir, "flights", "airlines"), result_path
    )


def flight_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five standard reports in one restartable run and return their row counts."""
    output_dir = run_folder(spark, "flight_reports")
    return publishing.publish_all_reports(
        spark, *get_table_paths(data_dir, *ALL_TABLES), output_dir
    )


def carrier_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's ten busiest routes, with names from the lookup tables."""
    return reports.get_top_routes_per_carrier(
        *read_tables(spark, data_dir, *ALL_TABLES)
    )


def airport_delay_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures, cancellations and delays per known airport and weekday."""
    return operations.build_airport_delay_board(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def route_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route with its endpoint coordinates, traffic metrics and top carrier."""
    return operations.build_route_map(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def aircraft_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly utilization metrics for each aircraft."""
    return operations.compute_aircraft_utilization(
        read_table(spark, data_dir, "flights")
    )


def flights_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the feed's ten default data quality rules."""
    report_path = run_folder(spark, "flight_checks")
    return feed_checks.publish_feed_checks(
        spark, *get_table_paths(data_dir, *ALL_TABLES), report_path
    )


def flights_unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carrier and airport codes that are missing from the lookup tables."""
    return feed_checks.find_unmatched_codes(*read_tables(spark, data_dir, *ALL_TABLES))


def flights_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the monthly batches into a new table that holds the latest row per flight."""
    return store.load_deliveries(
        spark, get_table_path(data_dir, "flights"), run_folder(spark, "current_flights")
    )


def carrier_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly carrier report as of October 2023, then refresh it with all rows loaded since."""
    flights, airlines = read_tables(spark, data_dir, "flights", "airlines")
    output_dir = run_folder(spark, "carrier_monthly")
    paths = f"{output_dir}/flights", f"{output_dir}/report"
    before_cutoff = col("loaded_at") < start_of_day(LAST_QUARTER_START)
    store.refresh_monthly_report(flights.filter(before_cutoff), airlines, *paths)
    return store.refresh_monthly_report(
        flights.filter(~before_cutoff), airlines, *paths
    )


def approx_route_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft on each route."""
    return estimates.estimate_aircraft_per_route(read_table(spark, data_dir, "flights"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 departure delay for each origin airport."""
    return estimates.estimate_delay_quantiles(read_table(spark, data_dir, "flights"))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.3% of flights."""
    return estimates.find_frequent_routes(read_table(spark, data_dir, "flights"))


def airport_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum hop count from the busiest airport to every other airport."""
    return network.compute_hops_from_hub(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's PageRank in the route network."""
    return network.compute_airport_pagerank(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def flight_delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on flights before October 2023 and predict delay probabilities for the rest."""
    model_path = run_folder(spark, "flight_delay_model")
    return delay_model.fit_delay_model(
        spark, get_table_path(data_dir, "flights"), model_path, LAST_QUARTER_START
    )
