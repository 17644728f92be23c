"""Tip reports over valid trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, expr, hour, when

from millrace.functions.dates import month_label, month_start
from millrace.functions.sketches import quantile_estimates
from millrace.operators.execution import in_parallel
from millrace.plans.taxi.records import (
    REPORT_YEAR,
    filter_valid_trips,
    is_card_payment,
    read_records,
    rejected,
    with_trip_fields,
)
from millrace.sources.files import overwrites
from millrace.sources.parquet import write_parquet
from millrace.sources.text import write_sorted_csv
from millrace.sources.workspace import checkpoint

CSV_HEADER = ["Month", "Payment type", "Tips average amount"]
TIP_QUANTILES = {"p50": 0.5, "p95": 0.95}


def aggregate_tips_by_month(trips: DataFrame) -> DataFrame:
    """Return the trip count and mean tip by month and payment type."""
    return (
        trips.groupBy(month_start("pickup_at").alias("month"), "payment_type")
        .agg(count("*").alias("trips"), avg("tip_amount").alias("tips_average_amount"))
        .withColumn("month", month_label("month"))
    )


@overwrites("report_path", "rejects_path")
def publish_tip_report(
    spark: SparkSession,
    lines_path: str,
    report_path: str,
    rejects_path: str,
    year: int = REPORT_YEAR,
    csv_files: bool = False,
) -> DataFrame:
    """Write a year's mean tips by month and payment type to one sorted CSV file, and rejected lines to Parquet.

    The CSV is rounded to two decimals; the returned means are unrounded. Rejected lines are written without a shuffle,
    and each task shuffles only a partial sum and count per month and payment type.
    """
    records = with_trip_fields(read_records(spark, lines_path, csv_files), year)
    actions = [
        lambda: checkpoint(
            aggregate_tips_by_month(filter_valid_trips(records)).drop("trips")
        ),
        lambda: write_parquet(rejected(records), rejects_path),
    ]
    report, _ = in_parallel(spark, lambda action: action(), actions)
    formatted = report.select(
        "month", "payment_type", expr("format_number(tips_average_amount, '0.00')")
    )
    write_sorted_csv(formatted.toDF(*CSV_HEADER), report_path, order=CSV_HEADER[:2])
    return report


def aggregate_tips_by_zone_and_hour(trips: DataFrame) -> DataFrame:
    """Return the total, card and tipped trip counts and the mean card tip by pickup zone and hour."""
    return trips.groupBy("pickup_zone", hour("pickup_at").alias("pickup_hour")).agg(
        count("*").alias("trips"),
        count_if(is_card_payment()).alias("card_trips"),
        count_if(col("tip_amount") > 0).alias("tipped_trips"),
        avg(when(is_card_payment(), col("tip_amount"))).alias("avg_card_tip"),
    )


def estimate_card_tip_quantiles(trips: DataFrame) -> DataFrame:
    """Return the approximate median and 95th percentile of card tips by month."""
    return (
        trips.filter(is_card_payment())
        .groupBy(month_start("pickup_at").alias("month"))
        .agg(
            count("*").alias("trips"), *quantile_estimates("tip_amount", TIP_QUANTILES)
        )
        .withColumn("month", month_label("month"))
    )
