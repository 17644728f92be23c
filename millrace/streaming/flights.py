"""Streaming aggregations over the flight feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, to_date, when

from millrace.functions.dates import month_start
from millrace.operators.execution import cached
from millrace.operators.merging import merge_into_partitions, refresh_summary
from millrace.operators.ranking import latest_per_key
from millrace.plans.flights import measures
from millrace.plans.flights.reports import (
    carrier_total_aggs,
    sum_totals_by_carrier_name,
)
from millrace.plans.flights.store import upsert_flights, open_flight_table
from millrace.sources import schemas
from millrace.sources.parquet import read_parquet
from millrace.sources.schemas import column_names
from millrace.sources.versioned import VersionedTable
from millrace.streaming.runtime import (
    read_parquet_stream,
    create_parquet_sink,
    run_streams,
)

LATE_THRESHOLD_HOURS = 48

FLIGHT_OUTCOME_SCHEMA = (
    "flight_id bigint, loaded_at timestamp_ntz, scheduled_departure timestamp_ntz, airline string, diverted int, "
    "cancelled int, distance int, air_time int"
)
MONTHLY_TOTALS_SCHEMA = (
    "month date, airline string, correct_count bigint, diverted_count bigint, cancelled_count bigint, "
    "distance_sum bigint, distance_count bigint, air_time_sum bigint, air_time_count bigint"
)
DASHBOARD_SCHEMA = (
    "airline_name string, correct_count bigint, diverted_count bigint, cancelled_count bigint, avg_distance double, "
    "avg_air_time double"
)

WINDOW_KEY = ["origin_airport", "window_date"]
WINDOW_SCHEMA = (
    "origin_airport string, window_date date, reports bigint, cancelled_count bigint, long_delay_count bigint, "
    "avg_delay double, max_delay int"
)


def follow_carrier_dashboard(
    spark: SparkSession,
    flights_path: str,
    airlines_path: str,
    output_dir: str,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Update the ``dashboard`` table from the flight stream, applying corrections regardless of how late they arrive.

    Each micro-batch is upserted into the flights table, and only the affected months are re-aggregated. Every step
    is idempotent, so replaying a batch after a restart is safe.
    """
    airlines = read_parquet(spark, airlines_path, ["iata_code", "airline"])
    flight_table = open_flight_table(
        spark, f"{output_dir}/flights", FLIGHT_OUTCOME_SCHEMA
    )
    totals = VersionedTable(
        spark,
        f"{output_dir}/monthly_totals",
        MONTHLY_TOTALS_SCHEMA,
        partition_by=col("month"),
    )
    dashboard = VersionedTable(spark, f"{output_dir}/dashboard", DASHBOARD_SCHEMA)
    month = month_start("scheduled_departure").alias("month")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            upsert_flights(flight_table, batch_df)
        refresh_summary(
            totals,
            flight_table,
            lambda df: df.groupBy(month, "airline").agg(*carrier_total_aggs()),
        )
        dashboard.overwrite(sum_totals_by_carrier_name(totals.read(), airlines))

    flights = read_parquet_stream(spark, flights_path, schemas.FLIGHTS, files_per_batch)
    outcomes = flights.select(*column_names(FLIGHT_OUTCOME_SCHEMA))
    run_streams(
        output_dir,
        keep_running,
        dashboard=outcomes.writeStream.foreachBatch(process_batch),
    )
    return dashboard.read()


def follow_airport_delays(
    spark: SparkSession,
    flights_path: str,
    output_dir: str,
    files_per_batch: int | None = None,
    keep_running: bool = False,
    disorder_days: int = 7,
) -> DataFrame:
    """Upsert daily delay metrics per origin airport into ``windows``; route late and undated rows to ``set_aside``.

    A row is late if it was loaded more than 48 hours after its scheduled departure, regardless of the watermark.
    Exact duplicates are counted once, and an on-time correction counts as an additional report.

    Files are expected in ``loaded_at`` order, with a tolerance of ``disorder_days``. This sets the watermark delay,
    which bounds how long Spark retains deduplication state. A row behind the watermark is dropped and fails the job.
    """
    windows = VersionedTable(
        spark,
        f"{output_dir}/windows",
        WINDOW_SCHEMA,
        partition_by=month_start("window_date"),
    )

    def deduplicate_windows(df: DataFrame) -> DataFrame:
        return latest_per_key(df, WINDOW_KEY, ["reports"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            if affected_months := windows.partitions_of(batch_df):
                merge_into_partitions(
                    windows, batch_df, affected_months, deduplicate_windows
                )

    departure = col("scheduled_departure")
    is_late = col("loaded_at") > departure + expr(
        f"INTERVAL {LATE_THRESHOLD_HOURS} HOURS"
    )
    reason = when(departure.isNull(), "undated").when(is_late, "late")
    flights = read_parquet_stream(
        spark, flights_path, schemas.FLIGHTS, files_per_batch
    ).withColumn("reason", reason)
    valid_reports = flights.filter(col("reason").isNull())
    delays_writer = _aggregate_delay_windows(
        valid_reports, disorder_days
    ).writeStream.outputMode("update")
    run_streams(
        output_dir,
        keep_running,
        windows=delays_writer.foreachBatch(process_batch),
        set_aside=create_parquet_sink(
            flights.filter(col("reason").isNotNull()), f"{output_dir}/set_aside"
        ),
    )
    return windows.read()


def _aggregate_delay_windows(reports: DataFrame, disorder_days: int) -> DataFrame:
    # Watermarks require TIMESTAMP rather than TIMESTAMP_NTZ. Using seconds since year 0 avoids DST ambiguity and
    # keeps the event time after the initial watermark (1970), even for placeholder dates.
    event_time = expr(
        "timestamp_seconds(CAST(loaded_at - TIMESTAMP_NTZ'0000-01-01' AS BIGINT))"
    )
    return (
        reports.withColumn("delivered", event_time)
        .withWatermark("delivered", f"{disorder_days} days 1 second")
        .dropDuplicates(["flight_id", "loaded_at", "delivered"])
        .groupBy("origin_airport", to_date("scheduled_departure").alias("window_date"))
        .agg(
            count("*").alias("reports"),
            measures.cancelled_count_agg(),
            count_if(measures.is_long_delay()).alias("long_delay_count"),
            avg("departure_delay").alias("avg_delay"),
            F.max("departure_delay").alias("max_delay"),
        )
    )
