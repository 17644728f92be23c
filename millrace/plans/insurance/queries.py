"""Accident prediction job entry points. Each reads the ``insured_drivers`` table from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import NothingToLearnError
from millrace.ml.inspection import stage_report
from millrace.ml.registry import PRODUCTION
from millrace.ml.scoring import save_model, score_rows
from millrace.ml.training import fit_if_possible, fit_model
from millrace.plans.insurance import diagnostics, lifecycle
from millrace.plans.insurance.models import ACCIDENT_TASK, STANDARD_BOOSTING
from millrace.quality.profiling import compute_distribution_drift
from millrace.sources.parquet import (
    read_datasets,
    read_table,
    get_table_path,
    write_parquet,
)
from millrace.sources.workspace import run_folder

TABLE = "insured_drivers"


def insurance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the accident model and return its hyperparameters and test metrics."""
    train_df, test_df = read_datasets(spark, data_dir, TABLE, "train", "test")
    return lifecycle.tune_and_register(
        train_df, test_df, run_folder(spark, "accident_tracking")
    )


def insurance_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the first Production version in a new registry and predict the accident risk of every row.

    Rows are returned unscored if there is not enough training data.
    """
    train_df, test_df = read_datasets(spark, data_dir, TABLE, "train", "test")
    run_dir = run_folder(spark, "accident_predictions")
    tracking_dir = f"{run_dir}/tracking"
    release = lifecycle.ReleaseSpec("first release", STANDARD_BOOSTING, PRODUCTION)
    try:
        lifecycle.train_and_register_versions(train_df, test_df, tracking_dir, release)
    except NothingToLearnError:
        input_df = read_table(spark, data_dir, TABLE).selectExpr(
            "*", "CAST(NULL AS INT) AS model_version"
        )
        result_df = score_rows(None, input_df, probability=True)
    else:
        result_df = lifecycle.predict_accidents(
            spark, get_table_path(data_dir, TABLE), f"{run_dir}/result", tracking_dir
        )
    return result_df.select(
        "driver_id", "dataset", "model_version", "scored", "probability", "prediction"
    )


def insurance_retrain_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a baseline model with a challenger, then score the ``score`` dataset with the better one."""
    train_df, test_df, unlabelled_df = read_datasets(
        spark, data_dir, TABLE, "train", "test", "score"
    )
    run_dir = run_folder(spark, "accident_retraining")
    comparison_df = lifecycle.retrain(
        train_df, test_df, f"{run_dir}/tracking", cycle="first"
    )
    write_parquet(
        lifecycle.score_with_production_model(unlabelled_df, f"{run_dir}/tracking"),
        f"{run_dir}/result",
    )
    return comparison_df


def insurance_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an accident model, then reload it and report its pipeline stages."""
    (train_df,) = read_datasets(spark, data_dir, TABLE, "train")
    model_path = run_folder(spark, "accident_model")
    save_model(fit_model(train_df, ACCIDENT_TASK, STANDARD_BOOSTING), model_path)
    return stage_report(spark, model_path)


def insurance_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and values not covered by the training data, per dataset and feature."""
    return diagnostics.check_feature_coverage(read_table(spark, data_dir, TABLE))


def insurance_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift in the test and scoring datasets relative to the training data."""
    return compute_distribution_drift(
        read_table(spark, data_dir, TABLE), ACCIDENT_TASK.features, "dataset", "train"
    )


def insurance_boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training and test errors after each boosting iteration."""
    return diagnostics.compute_boosting_curve(
        *read_datasets(spark, data_dir, TABLE, "train", "test")
    )


def insurance_segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed accident rates by sex and car class."""
    train_df, test_df = read_datasets(spark, data_dir, TABLE, "train", "test")
    return diagnostics.compute_segment_risk(
        fit_if_possible(train_df, ACCIDENT_TASK, STANDARD_BOOSTING), test_df
    )
