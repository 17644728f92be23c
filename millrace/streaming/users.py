"""Daily data quality metrics for streaming customer records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    current_timestamp,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from millrace.errors import JobError
from millrace.functions.logic import all_of
from millrace.plans.users import standards
from millrace.plans.users.monitoring import load_date
from millrace.quality.checks import Level
from millrace.sources import schemas
from millrace.sources.versioned import VersionedTable
from millrace.streaming.runtime import read_parquet_stream, run_streams

METRICS_SCHEMA = (
    "load_date date, row_count bigint, bad_age bigint, incomplete_names bigint, bad_sex bigint, repeated_ids bigint, "
    "status string"
)
ID_COUNTS_SCHEMA = "rows_with_id bigint, new_ids bigint"
WARNING_COUNT_COLUMNS = ("bad_age", "incomplete_names", "bad_sex")
ROW_COUNT_COLUMNS = ("row_count", *WARNING_COUNT_COLUMNS, "rows_with_id")


def follow_user_quality(
    spark: SparkSession,
    users_path: str,
    output_dir: str,
    files_per_batch: int | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Maintain the ``metrics`` table, counting invalid rows and duplicates of any earlier ID per load date.

    Previously seen IDs are kept in streaming aggregation state, so a batch touches only its own IDs, and rows for a
    hot key are partially aggregated before the shuffle. Results do not depend on file arrival order.
    """
    metrics = VersionedTable(
        spark, f"{output_dir}/metrics", f"{METRICS_SCHEMA}, {ID_COUNTS_SCHEMA}"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_id = metrics.notes.get("batch_id", -1)
        if batch_id < last_id:
            raise JobError(
                f"Got batch {batch_id} after batch {last_id}: the checkpoint does not belong to this table"
            )
        if batch_id == last_id:
            # This batch is already committed, but Spark only saves its own state if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        combined_df = metrics.read().unionByName(
            _compute_daily_changes(batch_df), allowMissingColumns=True
        )
        metrics.overwrite(
            _compute_daily_status(combined_df), notes={"batch_id": batch_id}
        )

    users_df = read_parquet_stream(
        spark, users_path, schemas.SHOP_USERS, files_per_batch
    )
    metrics_writer = _aggregate_running_totals(
        _compute_quality_flags(users_df)
    ).writeStream.outputMode("update")
    run_streams(
        output_dir, keep_running, metrics=metrics_writer.foreachBatch(process_batch)
    )
    return metrics.read().select(*schemas.column_names(METRICS_SCHEMA))


def _compute_quality_flags(df: DataFrame) -> DataFrame:
    flags = {
        "row_count": lit(True),
        "bad_age": col("age").isNull() | ~col("age").between(0, standards.MAX_AGE),
        "incomplete_names": ~all_of(
            col(name).isNotNull() for name in standards.NAME_COLUMNS
        ),
        "bad_sex": ~col("sex").isin(*standards.ALLOWED_SEXES),
        "rows_with_id": col("id").isNotNull(),
    }
    return df.select(
        "id",
        load_date(),
        *(when(flag, 1).otherwise(0).alias(name) for name, flag in flags.items()),
    )


def _aggregate_running_totals(flagged_df: DataFrame) -> DataFrame:
    """Aggregate counts per ``day`` and occurrences per ``user`` together, as the stream allows only one aggregation."""
    grouping_keys = expr("stack(2, load_date, NULL, NULL, id)").alias("day", "user")
    # current_timestamp() returns the micro-batch timestamp, which stays the same when the batch is replayed.
    occurrence = struct("load_date", current_timestamp().alias("batch"))
    return (
        flagged_df.select("*", grouping_keys, occurrence.alias("sighting"))
        .dropna(how="all", subset=["day", "user"])
        .groupBy("day", "user")
        .agg(
            *(F.sum(name).alias(name) for name in ROW_COUNT_COLUMNS),
            collect_set(when(col("user").isNotNull(), col("sighting"))).alias(
                "sightings"
            ),
        )
        .withColumn("batch", current_timestamp())
    )


def _compute_daily_changes(updates_df: DataFrame) -> DataFrame:
    """Return running counts per day and ``new_ids`` deltas: -1 on an ID's old first-seen date, +1 on its new one."""

    def build_delta(day: Column, new_ids: int) -> Column:
        return struct(day.alias("load_date"), lit(new_ids).alias("new_ids"))

    prior_occurrences = F.filter(
        "sightings", lambda occurrence: occurrence["batch"] != col("batch")
    )
    old_first_seen = array_min(prior_occurrences["load_date"])
    new_first_seen = array_min("sightings.load_date")
    deltas = array(
        build_delta(col("day"), 0),
        build_delta(old_first_seen, -1),
        build_delta(new_first_seen, 1),
    )
    counts = [
        when(col("day").isNotNull(), col(name)).alias(name)
        for name in ROW_COUNT_COLUMNS
    ]
    return updates_df.select(inline(deltas), *counts).dropna(subset=["load_date"])


def _compute_daily_status(df: DataFrame) -> DataFrame:
    aggs = [
        *(F.max(name).alias(name) for name in ROW_COUNT_COLUMNS),
        F.sum("new_ids").alias("new_ids"),
    ]
    daily_df = (
        df.groupBy("load_date")
        .agg(*aggs)
        .withColumn("repeated_ids", expr("rows_with_id - new_ids"))
    )
    status = (
        when(col("repeated_ids") > 0, Level.ERROR.value)
        .when(greatest(*WARNING_COUNT_COLUMNS) > 0, Level.WARNING.value)
        .otherwise("Success")
    )
    return daily_df.withColumn("status", status)
