"""Search and compare logged runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from millrace.ml.registry import has_valid_score
from millrace.plans.runs.exports import METRIC_COLUMNS

HYPERPARAMETER_COLUMNS = ("impurity", "max_depth", "max_num_trees")


def unpivot_params_and_metrics(export: DataFrame) -> DataFrame:
    """Unpivot the export to one row per run and logged parameter or metric."""
    param_columns = [
        name
        for name in export.columns
        if name in HYPERPARAMETER_COLUMNS or name.startswith("stage_")
    ]
    entries = [
        *(struct(lit(name), lit("param"), name, lit(None)) for name in param_columns),
        *(struct(lit(name), lit("metric"), lit(None), name) for name in METRIC_COLUMNS),
    ]
    entry_type = (
        "struct<name string, kind string, text_value string, metric_value double>"
    )
    return (
        export.select("run_id", *param_columns, *METRIC_COLUMNS)
        .distinct()
        .select("run_id", inline(array(*(entry.cast(entry_type) for entry in entries))))
        .filter(col("text_value").isNotNull() | col("metric_value").isNotNull())
    )


def get_best_runs(export: DataFrame) -> DataFrame:
    """Return each experiment's finished run with the highest F1. Break ties by start time (nulls last), then run id."""
    run_columns = ["run_id", "start_time", "f1", "accuracy"]
    sort_key = struct(-col("f1"), col("start_time").isNull(), "start_time", "run_id")
    return (
        export.filter(has_valid_score())
        .select("experiment", *run_columns)
        .distinct()
        .groupBy("experiment")
        .agg(
            min_by(struct(*run_columns), sort_key).alias("best"),
            count("*").alias("candidates"),
        )
        .select("experiment", "best.*", "candidates")
    )


def summarize_parameters(export: DataFrame) -> DataFrame:
    """Aggregate run counts and F1 statistics by label and hyperparameter combination."""
    score = when(has_valid_score(), col("f1"))
    return (
        export.filter(col("stage_3_label").isNotNull())
        .select(
            "run_id",
            "experiment",
            "stage_3_label",
            "max_depth",
            "max_num_trees",
            score.alias("score"),
        )
        .distinct()
        .groupBy(
            col("stage_3_label").alias("label"),
            "max_depth",
            col("max_num_trees").alias("max_bins"),
        )
        .agg(
            count("*").alias("runs"),
            count("score").alias("scored_runs"),
            count_distinct("experiment").alias("experiments"),
            avg("score").alias("avg_f1"),
            F.min("score").alias("min_f1"),
            F.max("score").alias("max_f1"),
        )
    )
