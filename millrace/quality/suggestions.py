"""Suggest data quality rules from trusted baseline loads and validate later loads against them.

Both steps use counts by column, day and value, so frequent values are pre-aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from millrace.sources.local import local_frame
from millrace.sources.workspace import stage_as_parquet

MIN_PASS_RATE = 0.9

# An allowed value must appear in at least MIN_ALLOWED_ROWS rows and at least 1 / MAX_ALLOWED_VALUES of all rows,
# which also caps the number of allowed values.
MIN_ALLOWED_ROWS, MAX_ALLOWED_VALUES = 5, 100

# A day fails if its pass rate is more than this many standard errors below the baseline pass rate.
TOLERATED_ERRORS = 3

_RULE_KEY = ["column_name", "rule"]
_CANDIDATE_SCHEMA = "column_name string, rule string, allowed_values array<string>"


def suggest_rules(baseline_df: DataFrame, time_column: str) -> DataFrame:
    """Return the rules that at least 90% of rows pass: ``column_name, rule, allowed_values, baseline_share``.

    Every column except ``time_column`` is a candidate for ``complete`` and ``unique`` (within a day). Integer columns
    are also candidates for ``non_negative``, and string columns for ``allowed``, which requires one of the column's
    frequent values. Nulls pass every rule except ``complete``.
    """
    counts_df = stage_as_parquet(
        _compute_value_counts(baseline_df, time_column), "baseline_values"
    )
    row_count = baseline_df.count()
    string_columns = [
        field.name
        for field in baseline_df.schema
        if isinstance(field.dataType, StringType)
    ]
    totals_df = (
        counts_df.filter(col("column_name").isin(string_columns))
        .dropna()
        .groupBy("column_name", "value")
        .sum("count")
    )
    occurrences = col("sum(count)")
    frequent_values = sorted(
        totals_df.filter(
            (occurrences >= MIN_ALLOWED_ROWS)
            & (occurrences * MAX_ALLOWED_VALUES >= row_count)
        ).collect()
    )

    candidates = []
    for field in baseline_df.drop(time_column).schema:
        rules = dict.fromkeys(["complete", "unique"])
        if isinstance(field.dataType, IntegralType):
            rules["non_negative"] = None
        if field.name in string_columns:
            rules["allowed"] = [
                row.value for row in frequent_values if row.column_name == field.name
            ]
        candidates += [
            {"column_name": field.name, "rule": rule, "allowed_values": values}
            for rule, values in rules.items()
        ]
    candidates_df = local_frame(counts_df.sparkSession, candidates, _CANDIDATE_SCHEMA)

    pass_rate = (F.sum("passing") / F.sum("rows")).alias("baseline_share")
    pass_rates_df = (
        _evaluate_rules_by_day(counts_df, candidates_df)
        .groupBy(_RULE_KEY)
        .agg(pass_rate)
    )
    return candidates_df.join(
        pass_rates_df.filter(col("baseline_share") >= MIN_PASS_RATE), _RULE_KEY
    )


def verify_rules(df: DataFrame, rules_df: DataFrame, time_column: str) -> DataFrame:
    """Validate ``df`` and return each suggested rule with its ``checked_rows``, ``violations`` and ``failed_dates``."""
    baseline_rate = col("baseline_share")
    lower_bound = baseline_rate - TOLERATED_ERRORS * sqrt(
        baseline_rate * (1 - baseline_rate) / col("rows")
    )
    failed_day = when(col("passing") / col("rows") < lower_bound, col("day"))
    daily_results_df = _evaluate_rules_by_day(
        _compute_value_counts(df, time_column), rules_df
    )
    return (
        rules_df.join(daily_results_df, _RULE_KEY, "left")
        .groupBy(rules_df.columns)
        .agg(
            coalesce(F.sum("rows"), lit(0)).alias("checked_rows"),
            coalesce(F.sum(col("rows") - col("passing")), lit(0)).alias("violations"),
            sort_array(collect_list(failed_day))
            .cast("array<string>")
            .alias("failed_dates"),
        )
    )


def _compute_value_counts(df: DataFrame, time_column: str) -> DataFrame:
    column_structs = [
        struct(lit(name).alias("column_name"), col(name).cast("string").alias("value"))
        for name in df.drop(time_column).columns
    ]
    unpivoted_df = df.select(
        to_date(time_column).alias("day"), inline(array(*column_structs))
    )
    return unpivoted_df.groupBy(unpivoted_df.columns).count()


def _evaluate_rules_by_day(counts_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Count total ``rows`` and ``passing`` rows per rule and ``day``. There are at most three rules per column."""
    rule, value = col("rule"), col("value")
    passes_rule = (
        when(value.isNull(), rule != "complete")
        .when(rule == "unique", col("count") == 1)
        .when(rule == "non_negative", ~value.startswith("-"))
        .when(rule == "allowed", array_contains("allowed_values", value))
        .otherwise(True)
    )
    daily_groups = counts_df.join(broadcast(rules_df), "column_name").groupBy(
        *_RULE_KEY, "day"
    )
    return daily_groups.agg(
        F.sum("count").alias("rows"),
        F.sum(col("count") * passes_rule.cast("int")).alias("passing"),
    )
