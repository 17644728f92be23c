"""Data quality metrics and checks for the customer export: overall, by city, and by load date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_union_agg,
    inline,
    lag,
    lit,
    struct,
    to_date,
)

from millrace.functions.sketches import distinct_estimate, distinct_sketch
from millrace.plans.users import standards
from millrace.quality.checks import checks_from_json, require_no_errors, run_checks
from millrace.quality.metrics import (
    completeness,
    compliance,
    compute_metrics,
    metrics_to_dataframe,
    size,
)
from millrace.sources.files import StoragePath, overwrites
from millrace.sources.parquet import read_parquet, write_parquet
from millrace.sources.versioned import VersionedTable
from millrace.sources.workspace import checkpoint

HISTORY_SCHEMA = (
    "load_date date, column_name string, row_count bigint, filled_count bigint"
)
IDENTIFIER_COLUMNS = ("id", "passport_num", "card_number")
IDENTIFIER_HLL_PRECISION = 14


def load_date() -> Column:
    return to_date("loaded_at").alias("load_date")


@overwrites("report_path")
def publish_metrics(
    spark: SparkSession,
    data_path: str,
    report_path: str,
    columns: Sequence[str] = standards.MONITORED_COLUMNS,
    conditions: Mapping[str, str] = standards.MONITORED_CONDITIONS,
) -> DataFrame:
    """Compute and write the row count, column completeness and compliance with each named SQL condition."""
    metrics = [
        size(),
        *map(completeness, columns),
        *(compliance(name, expr) for name, expr in conditions.items()),
    ]
    return write_parquet(
        metrics_to_dataframe(
            spark, compute_metrics(read_parquet(spark, data_path, columns), metrics)
        ),
        report_path,
    )


@overwrites("report_dir/metrics", "report_dir/checks")
def publish_checks(
    spark: SparkSession,
    data_path: str,
    report_dir: str,
    checks_path: str | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Run the standard checks, or those in a JSON file, and write the ``checks`` and ``metrics`` reports.

    With ``fail_on_error``, a failed Error-level check fails the job after both reports are written.
    """
    checks = (
        checks_from_json(StoragePath(spark, checks_path).read_text())
        if checks_path
        else standards.CHECKS
    )
    verification = run_checks(read_parquet(spark, data_path), checks)
    write_parquet(verification.metrics(), f"{report_dir}/metrics")
    results_df = write_parquet(verification.results(), f"{report_dir}/checks")
    if fail_on_error:
        require_no_errors(results_df)
    return results_df


def compute_quality_by_city(users_df: DataFrame) -> DataFrame:
    """Compute the monitored metrics per city to help locate sources of bad data."""
    conditions = {
        "negative_age_share": standards.NEGATIVE_AGE,
        "over_100_share": standards.EXCESSIVE_AGE,
        "negative_orders_share": standards.NEGATIVE_ORDERS,
    }
    columns = [column for column in standards.MONITORED_COLUMNS if column != "city"]
    return users_df.groupBy("city").agg(
        count("*").alias("row_count"),
        *(
            completeness(column).value.alias(f"{column}_completeness")
            for column in columns
        ),
        *(
            compliance(name, condition).value.alias(name)
            for name, condition in conditions.items()
        ),
    )


def compute_daily_completeness(
    users_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count total rows and non-null values per load date and column."""
    counts_df = users_df.groupBy(load_date()).agg(
        count("*").alias("row_count"), *(count(c).alias(c) for c in columns)
    )
    return counts_df.unpivot(
        ["load_date", "row_count"], list(columns), "column_name", "filled_count"
    )


def flag_completeness_drops(history_df: DataFrame) -> DataFrame:
    """Flag columns whose completeness dropped by more than 10 percentage points since the previous load."""
    load_window = Window.partitionBy("column_name").orderBy("load_date")
    filled_count, row_count = (
        col(name).cast("decimal(18, 0)") for name in ("filled_count", "row_count")
    )
    prev_filled_count = lag(filled_count).over(load_window)
    prev_row_count = lag(row_count).over(load_window)
    # Cross-multiply to avoid floating-point error, which makes 0.8 - 0.7 greater than 0.1.
    has_dropped = (
        prev_filled_count * row_count - filled_count * prev_row_count
    ) * 10 > prev_row_count * row_count
    completeness_ratio = col("filled_count") / col("row_count")
    return history_df.select(
        "load_date",
        "column_name",
        "row_count",
        completeness_ratio.alias("completeness"),
        lag(completeness_ratio).over(load_window).alias("previous_completeness"),
        has_dropped.eqNullSafe(True).alias("alert"),
    )


def update_history(
    spark: SparkSession,
    data_path: str,
    history_path: str,
    columns: Sequence[str] = standards.MONITORED_COLUMNS,
) -> DataFrame:
    """Store completeness counts, replacing existing rows for each load date, and return the full history with alerts."""
    history_table = VersionedTable(spark, history_path, HISTORY_SCHEMA)
    updates_df = checkpoint(
        compute_daily_completeness(
            read_parquet(spark, data_path, [*columns, "loaded_at"]), columns
        )
    )
    history_table.overwrite(
        history_table.read()
        .join(updates_df, "load_date", "left_anti")
        .unionByName(updates_df)
    )
    return flag_completeness_drops(history_table.read())


def estimate_distinct_identifiers(
    users_df: DataFrame, columns: Sequence[str] = IDENTIFIER_COLUMNS
) -> DataFrame:
    """Estimate daily and cumulative distinct counts per column. Cumulative counts merge the daily HLL sketches."""
    column_summaries = [
        struct(
            lit(column).alias("column_name"),
            count(column).alias("value_count"),
            distinct_sketch(col(column), IDENTIFIER_HLL_PRECISION).alias("sketch"),
        )
        for column in columns
    ]
    daily_df = (
        users_df.groupBy(load_date())
        .agg(array(*column_summaries).alias("all"))
        .select("load_date", inline("all"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("column_name").orderBy("load_date")
    )
    return daily_df.withColumn("sketch_so_far", cumulative_sketch).select(
        "load_date",
        "column_name",
        "value_count",
        distinct_estimate(col("sketch")).alias("distinct_today"),
        distinct_estimate(col("sketch_so_far")).alias("distinct_so_far"),
    )
