"""Experiment tracking jobs that run on a data directory containing the ``model_runs`` table."""

from pyspark.sql import DataFrame, SparkSession

from millrace.ml.registry import production_versions
from millrace.plans.runs import analysis, exports
from millrace.sources.parquet import read_table, get_table_path
from millrace.sources.workspace import run_folder

TABLE = "model_runs"


def run_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported runs into a new typed table with corrected parameter names."""
    return exports.load_runs(
        spark, get_table_path(data_dir, TABLE), run_folder(spark, "run_table")
    )


def run_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one searchable row per logged parameter or metric."""
    return analysis.unpivot_params_and_metrics(read_table(spark, data_dir, TABLE))


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best finished run by F1."""
    return analysis.get_best_runs(read_table(spark, data_dir, TABLE))


def run_param_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logged hyperparameter combinations for each label."""
    return analysis.summarize_parameters(read_table(spark, data_dir, TABLE))


def production_model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest Production version of each registered model."""
    return production_versions(
        exports.extract_registered_versions(read_table(spark, data_dir, TABLE))
    )


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's best-scoring version to Production and return the stage transitions."""
    return exports.promote_best_versions(
        spark, get_table_path(data_dir, TABLE), run_folder(spark, "model_registry")
    )
