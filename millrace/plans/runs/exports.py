"""Read exports, load them into a typed run table, and import their model versions into a registry."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from millrace.functions.parsing import parse_duration_seconds, parse_finite, parse_int
from millrace.ml.registry import ModelRegistry
from millrace.operators.merging import append_new
from millrace.sources.parquet import read_parquet
from millrace.sources.versioned import VersionedTable

METRIC_COLUMNS = ("accuracy", "f1", "weighted_precision", "weighted_recall")

RUN_TABLE_SCHEMA = (
    "run_id string, experiment string, start_time timestamp_ntz, status string, duration_seconds double, "
    "max_depth int, max_bins int, min_info_gain double, num_trees int, accuracy double, f1 double"
)


def read_csv_export(spark: SparkSession, path: str, experiment: str) -> DataFrame:
    """Read one experiment's CSV export, converting headers such as ``Run ID`` or ``MaxDepth`` to snake case."""
    export = spark.read.csv(str(path), header=True, escape='"')
    renamed = export.toDF(
        *(
            re.sub(r" |(?<=[a-z])(?=[A-Z])", "_", header).lower()
            for header in export.columns
        )
    )
    metrics = {
        name: col(name).try_cast("double")
        for name in METRIC_COLUMNS
        if name in renamed.columns
    }
    start_time = col("start_time").try_cast("timestamp_ntz")
    return renamed.withColumns(
        {"experiment": lit(experiment), "start_time": start_time, **metrics}
    )


def parse_runs(export: DataFrame) -> DataFrame:
    """Parse and deduplicate the export into one typed row per run. Unparseable values become null.

    The export misnames two parameters: its ``max_num_trees`` is the number of bins, and its ``impurity`` is the
    minimum information gain. The actual number of trees appears only in the model's description.
    """
    return export.select(
        "run_id",
        "experiment",
        "start_time",
        "status",
        parse_duration_seconds(col("duration")).alias("duration_seconds"),
        parse_int(col("max_depth")).alias("max_depth"),
        parse_int(col("max_num_trees")).alias("max_bins"),
        parse_finite(col("impurity")).alias("min_info_gain"),
        parse_int(regexp_extract("stage_3_type", r"numTrees=(\d*)", 1)).alias(
            "num_trees"
        ),
        "accuracy",
        "f1",
    ).distinct()


def load_runs(
    spark: SparkSession,
    export_path: str,
    table_path: str,
    csv_experiment: str | None = None,
) -> DataFrame:
    """Append an export's new runs to the run table. For a CSV export, set ``csv_experiment`` to the experiment name."""
    export = (
        read_csv_export(spark, export_path, csv_experiment)
        if csv_experiment
        else read_parquet(spark, export_path)
    )
    table = VersionedTable(spark, table_path, RUN_TABLE_SCHEMA)
    append_new(table, parse_runs(export), "run_id")
    return table.read()


def extract_registered_versions(export: DataFrame) -> DataFrame:
    """Return the runs that registered a model, using the registry's column names."""
    registered = export.filter(
        col("model_name").isNotNull() & col("model_version").isNotNull()
    )
    stage = col("model_stage").alias("stage")
    return registered.select(
        "run_id", "model_name", "model_version", stage, "status", "f1"
    )


def promote_best_versions(
    spark: SparkSession, export_path: str, tracking_dir: str
) -> DataFrame:
    """Import an export's model versions, promote each model's best version, and return the old and new stages."""
    registry = ModelRegistry(spark, tracking_dir)
    registry.import_versions(
        extract_registered_versions(read_parquet(spark, export_path)).distinct()
    )
    old_stages = registry.versions().select(
        "run_id", "model_name", "model_version", col("stage").alias("old_stage")
    )
    registry.promote_best()
    return old_stages.join(
        registry.versions().select("run_id", col("stage").alias("new_stage")), "run_id"
    )
