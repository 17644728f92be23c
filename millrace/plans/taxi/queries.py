"""Taxi jobs that run on a data directory containing the ``taxi_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.taxi import loading, records, tip_model, tips
from millrace.sources.parquet import read_table, get_table_path
from millrace.sources.workspace import run_folder

TABLE = "taxi_lines"


def taxi_tips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tip by month and payment type for 2020."""
    output_dir = run_folder(spark, "taxi_tips")
    return tips.publish_tip_report(
        spark,
        get_table_path(data_dir, TABLE),
        f"{output_dir}/report",
        f"{output_dir}/rejects",
    )


def taxi_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines excluded from the tip report, with their rejection reasons."""
    return loading.quarantine_lines(
        spark, get_table_path(data_dir, TABLE), run_folder(spark, "taxi_quarantine")
    )


def taxi_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid 2020 trips into a new typed table."""
    output_dir = run_folder(spark, "taxi_trips")
    trips = loading.load_trips(
        spark,
        get_table_path(data_dir, TABLE),
        f"{output_dir}/trips",
        f"{output_dir}/rejects",
    )
    return trips.drop("source_file")


def taxi_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each source file."""
    return loading.compute_file_quality(read_table(spark, data_dir, TABLE))


def taxi_zone_hour_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tip statistics by pickup zone and hour."""
    return tips.aggregate_tips_by_zone_and_hour(_read_valid_trips(spark, data_dir))


def approx_tip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and 95th percentile of card tips by month."""
    return tips.estimate_card_tip_quantiles(_read_valid_trips(spark, data_dir))


def taxi_tip_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first three quarters of 2020 and predict card tips for the fourth."""
    return tip_model.fit_tip_model(
        spark, get_table_path(data_dir, TABLE), run_folder(spark, "taxi_tip_model")
    )


def _read_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.filter_valid_trips(
        records.parse_records(read_table(spark, data_dir, TABLE))
    )
