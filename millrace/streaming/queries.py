"""Run the streaming jobs against a directory of tables until all available files are processed."""

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import NothingToLearnError
from millrace.ml.scoring import score_rows
from millrace.plans.bots.detection import train_forest
from millrace.sources.parquet import read_parquet, get_table_path, get_table_paths
from millrace.sources.workspace import run_folder
from millrace.streaming import bots, flights, locations, taxi, users


def stream_taxi_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and average tip per month and payment type."""
    return taxi.follow_tips(
        spark, get_table_path(data_dir, "taxi_lines"), run_folder(spark, "live_tips")
    )


def stream_carrier_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the carrier dashboard from the latest version of each flight."""
    output_dir = run_folder(spark, "live_carriers")
    return flights.follow_carrier_dashboard(
        spark, *get_table_paths(data_dir, "flights", "airlines"), output_dir
    )


def stream_airport_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delays by origin and departure date, excluding late-arriving reports."""
    return flights.follow_airport_delays(
        spark, get_table_path(data_dir, "flights"), run_folder(spark, "live_delays")
    )


def stream_location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched entry for each location."""
    output_dir = run_folder(spark, "live_locations")
    return locations.follow_locations(
        spark, get_table_path(data_dir, "location_pages"), output_dir
    )


def stream_users_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows and duplicate IDs per load date."""
    return users.follow_user_quality(
        spark, get_table_path(data_dir, "shop_users"), run_folder(spark, "live_users")
    )


def stream_bot_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then use it to score the session stream."""
    sessions_path = get_table_path(data_dir, "session_stats")
    output_dir = run_folder(spark, "live_bots")
    try:
        train_forest(spark, sessions_path, f"{output_dir}/model")
    except NothingToLearnError:
        return score_rows(
            None, read_parquet(spark, sessions_path).select("session_id", "started_at")
        )
    return bots.follow_sessions(spark, sessions_path, f"{output_dir}/model", output_dir)
