"""Incremental loads of the current flights table and the monthly carrier report derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from millrace.errors import EmptyInputError
from millrace.functions.dates import in_periods, month_label, month_start
from millrace.operators.merging import pending_loads, refresh_summary, upsert
from millrace.plans.flights import measures
from millrace.sources import schemas
from millrace.sources.parquet import read_parquet
from millrace.sources.versioned import VersionedTable

FLIGHT_COLUMNS = schemas.column_names(schemas.FLIGHTS)

REPORTED_FLIGHT_SCHEMA = (
    "flight_id bigint, scheduled_departure timestamp_ntz, airline string, departure_delay int, diverted int, "
    "cancelled int, loaded_at timestamp_ntz"
)
MONTHLY_REPORT_SCHEMA = (
    "iata_code string, month string, airline_name string, flight_count bigint, correct_count bigint, "
    "diverted_count bigint, cancelled_count bigint, avg_delay double"
)


def open_flight_table(
    spark: SparkSession, path: str, schema: str = schemas.FLIGHTS
) -> VersionedTable:
    """Open the flights table, which has one row per flight and is partitioned by departure month.

    Corrections apply to recent flights, so older partitions are not rewritten.
    """
    return VersionedTable(
        spark, path, schema, partition_by=month_start("scheduled_departure")
    )


def upsert_flights(
    table: VersionedTable, flights_df: DataFrame, commit_metadata: dict | None = None
) -> None:
    """Upsert new, corrected and duplicate flights in one commit, keeping the latest version of each."""
    columns = schemas.column_names(table.version.schema)
    upsert(
        table,
        flights_df.select(*columns),
        "flight_id",
        measures.current_flights,
        commit_metadata,
    )


def load_delivery(
    spark: SparkSession, delivery_path: str, table_path: str
) -> DataFrame:
    """Atomically upsert one delivery into the current flights table. Raise ``EmptyInputError`` on an empty delivery."""
    delivery_df = read_parquet(spark, delivery_path, FLIGHT_COLUMNS)
    if delivery_df.isEmpty():
        raise EmptyInputError(f"The delivery {delivery_path} holds no flights")
    table = open_flight_table(spark, table_path)
    upsert_flights(table, delivery_df)
    return table.read()


def load_deliveries(
    spark: SparkSession, flights_path: str, table_path: str
) -> DataFrame:
    """Upsert a feed's pending deliveries (one per ``loaded_at`` month) into the current flights table.

    All pending deliveries share one commit, so a backfill reads the feed and rewrites each affected partition only
    once. Deliveries that are already loaded are skipped.
    """
    feed_df = read_parquet(spark, flights_path, FLIGHT_COLUMNS)
    table = open_flight_table(spark, table_path)
    if pending := pending_loads(
        table, feed_df, month_start("loaded_at"), ["flight_id", "loaded_at"]
    ):
        commit_metadata = {
            name: checksum
            for checksums in pending.values()
            for name, checksum in checksums.items()
        }
        upsert_flights(
            table,
            feed_df.filter(in_periods(col("loaded_at"), pending, "month")),
            commit_metadata,
        )
    return table.read()


def build_monthly_carrier_report(
    current_df: DataFrame, airlines_df: DataFrame
) -> DataFrame:
    """Compute flight counts by outcome and mean delay per departure month for each carrier in ``airlines_df``."""
    totals_df = (
        current_df.filter(col("scheduled_departure").isNotNull())
        .groupBy("airline", month_start("scheduled_departure").alias("month"))
        .agg(
            count("*").alias("flight_count"),
            *measures.outcome_count_aggs(),
            avg("departure_delay").alias("avg_delay"),
        )
    )
    enriched_df = measures.join_airline_name(totals_df, airlines_df).withColumnRenamed(
        "airline", "iata_code"
    )
    return enriched_df.withColumn("month", month_label("month")).select(
        *schemas.column_names(MONTHLY_REPORT_SCHEMA)
    )


def refresh_monthly_report(
    delivery_df: DataFrame, airlines_df: DataFrame, state_path: str, report_path: str
) -> DataFrame:
    """Upsert a delivery into the report's state table, then recompute only the affected months.

    ``state_path`` holds the current version of each flight, with just the columns that the report needs.
    """
    spark = delivery_df.sparkSession
    state_table = open_flight_table(spark, state_path, REPORTED_FLIGHT_SCHEMA)
    report_table = VersionedTable(
        spark, report_path, MONTHLY_REPORT_SCHEMA, partition_by=month_start("month")
    )
    upsert_flights(state_table, delivery_df)
    refresh_summary(
        report_table,
        state_table,
        lambda current_df: build_monthly_carrier_report(current_df, airlines_df),
    )
    return report_table.read()


def publish_monthly_report(
    spark: SparkSession,
    delivery_path: str,
    airlines_path: str,
    state_path: str,
    report_path: str,
) -> DataFrame:
    """Update the monthly carrier report from a delivery of new, late-arriving and corrected flights."""
    delivery_df = read_parquet(
        spark, delivery_path, schemas.column_names(REPORTED_FLIGHT_SCHEMA)
    )
    airlines_df = read_parquet(spark, airlines_path, ["iata_code", "airline"])
    return refresh_monthly_report(delivery_df, airlines_df, state_path, report_path)
