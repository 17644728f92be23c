"""Load taxi files into a typed table and track the rejected lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from millrace.functions.dates import month_label
from millrace.operators.execution import in_parallel
from millrace.operators.merging import append_new
from millrace.plans.taxi import records
from millrace.plans.taxi.records import REPORT_YEAR
from millrace.sources import schemas
from millrace.sources.files import overwrites
from millrace.sources.parquet import write_parquet
from millrace.sources.versioned import VersionedTable

TRIP_SCHEMA = (
    "source_file string, line_id bigint, month string, pickup_at timestamp_ntz, payment_type string, "
    "pickup_zone int, trip_distance double, fare_amount double, tip_amount double"
)
REJECT_SCHEMA = f"{schemas.TAXI_LINES}, reason string"


def load_trips(
    spark: SparkSession,
    lines_path: str,
    table_path: str,
    rejects_path: str,
    year: int = REPORT_YEAR,
    csv_files: bool = False,
) -> DataFrame:
    """Append valid trips to the trip table and invalid lines to the rejects table, skipping already loaded lines.

    Trips are partitioned by pickup month. Late-arriving trips add files to their partition without rewriting it.
    """
    trips_table = VersionedTable(
        spark, table_path, TRIP_SCHEMA, partition_by=col("month")
    )
    rejects_table = VersionedTable(spark, rejects_path, REJECT_SCHEMA)
    lines = records.read_lines(spark, lines_path, csv_files)
    parsed = records.parse_records(lines, year)
    valid_trips = records.filter_valid_trips(parsed).withColumn(
        "month", month_label("pickup_at")
    )
    # Parsing the lines once per table is cheaper than caching them.
    loads = [(trips_table, valid_trips), (rejects_table, records.rejected(parsed))]
    in_parallel(
        spark,
        lambda load: append_new(*load, "line_id", origins=lines.select("source_file")),
        loads,
    )
    return trips_table.read()


@overwrites("quarantine_path")
def quarantine_lines(
    spark: SparkSession,
    lines_path: str,
    quarantine_path: str,
    year: int = REPORT_YEAR,
    csv_files: bool = False,
) -> DataFrame:
    """Overwrite the quarantine with the lines excluded from the tip reports and their rejection reasons."""
    parsed = records.parse_records(
        records.read_lines(spark, lines_path, csv_files), year
    )
    return write_parquet(records.rejected(parsed), quarantine_path)


def compute_file_quality(lines: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Count each file's accepted, rejected and duplicate lines, and those dated outside the month in its name."""
    # Deduplicate before shuffling or parsing. Headers are kept with a count of 0 so header-only files still appear.
    line_counts = lines.groupBy(
        "source_file", when(records.is_data_line(), col("raw_line")).alias("raw_line")
    ).agg(count_if(records.is_data_line()).alias("copies"))
    copies = col("copies")
    is_accepted = col("reason").isNull()
    is_off_month = is_accepted & ~col("source_file").contains(month_label("pickup_at"))
    return (
        records.with_trip_fields(line_counts, year)
        .groupBy("source_file")
        .agg(
            F.sum(copies).alias("data_lines"),
            F.sum(when(is_accepted, copies).otherwise(0)).alias("accepted_lines"),
            F.sum(when(is_accepted, 0).otherwise(copies)).alias("rejected_lines"),
            (F.sum(copies) - count("raw_line")).alias("repeated_lines"),
            F.sum(when(is_off_month, copies).otherwise(0)).alias("off_month_lines"),
        )
        .withColumn("accepted_share", try_divide("accepted_lines", "data_lines"))
    )
