"""Exact data profiling, used to choose quality rules and diagnose failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from millrace.functions.logic import matching_condition_names
from millrace.operators.skew import join_summary
from millrace.quality.metrics import find_duplicate_values
from millrace.sources.local import local_frame
from millrace.sources.workspace import checkpoint


def profile_columns(df: DataFrame, quantities: Sequence[str] = ()) -> DataFrame:
    """Compute each column's null count, distinct count and uniqueness, plus min and max length for strings.

    ``quantities`` are the integer columns that are measures rather than ids; they also get a min, max and mean. All
    statistics derive from counts by column and value, so frequent values are pre-aggregated before the shuffle.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    strings_df = df.select(*(col(name).cast("string") for name in df.columns))
    unpivoted_df = strings_df.unpivot([], None, "column_name", "value")
    value = col("value")
    occurrences = col("count")
    numeric_value = when(
        col("column_name").isin(list(quantities)), value.try_cast("bigint")
    )
    length = when(col("column_name").isin(string_columns), char_length(value))
    non_null_count = F.sum(when(value.isNotNull(), occurrences))
    return (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), occurrences)).alias("null_count"),
            count(value).alias("distinct_count"),
            (count_if(value.isNotNull() & (occurrences == 1)) / non_null_count).alias(
                "uniqueness"
            ),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            (F.sum(numeric_value.cast("double") * occurrences) / non_null_count).alias(
                "mean_value"
            ),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )
        .join(_build_column_names_df(df), "column_name", "right")
        .fillna(0, ["null_count", "distinct_count"])
    )


def profile_duplicate_keys(df: DataFrame, key: str, load_time_column: str) -> DataFrame:
    """Report total and distinct row counts, conflicting columns and load time range for each duplicate non-null key.

    Duplicates are detected from the key column alone, so full rows are compared only for duplicate keys.
    """
    duplicates_df = join_summary(
        df, find_duplicate_values(df, key), key, "occurrences"
    ).filter(col("occurrences") > 1)
    conflict_conditions = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in sorted(set(df.columns) - {key, load_time_column})
    }
    return (
        duplicates_df.distinct()
        .groupBy(key)
        .agg(
            F.max("occurrences").alias("row_count"),
            count("*").alias("distinct_rows"),
            matching_condition_names(conflict_conditions).alias("conflicting_columns"),
            F.min(load_time_column).alias(f"first_{load_time_column}"),
            F.max(load_time_column).alias(f"last_{load_time_column}"),
        )
    )


def compute_distribution_drift(
    df: DataFrame, columns: Sequence[str], group_column: str, baseline: str
) -> DataFrame:
    """Compute each column's distribution drift between the ``baseline`` group and every other ``group_column`` group.

    ``drift`` is the total variation distance: the fraction of a group's rows that would have to change value to match
    the baseline. Null is treated as its own category. Use it for categorical columns and small counts; bin other
    numeric columns first. ``drift`` is null if the baseline has no rows.
    """
    strings_df = df.select(
        group_column, *(col(name).cast("string") for name in columns)
    )
    unpivoted_df = strings_df.unpivot(
        group_column, list(columns), "column_name", "value"
    )
    counts_df = checkpoint(
        unpivoted_df.groupBy(group_column, "column_name", "value").count()
    )
    totals_df = counts_df.groupBy(group_column, "column_name").agg(
        F.sum("count").alias("row_count")
    )
    distribution_df = counts_df.join(
        totals_df, [group_column, "column_name"]
    ).withColumns(
        {
            "cell": struct("column_name", "value"),
            "share": col("count") / col("row_count"),
        }
    )
    baseline_df = distribution_df.filter(col(group_column) == baseline).select(
        "cell", col("share").alias("expected")
    )
    positive_diff = greatest(col("share") - coalesce("expected", lit(0)), lit(0))
    comparison_df = distribution_df.filter(col(group_column) != baseline).join(
        baseline_df, "cell", "left"
    )
    drift = when(
        lit(not counts_df.filter(col(group_column) == baseline).isEmpty()),
        F.sum(positive_diff),
    )
    return comparison_df.groupBy(group_column, "column_name", "row_count").agg(
        drift.alias("drift")
    )


def _build_column_names_df(df: DataFrame) -> DataFrame:
    return local_frame(
        df.sparkSession,
        [{"column_name": name} for name in df.columns],
        "column_name string",
    )
