"""Survival prediction jobs that run on a data directory containing the ``passengers`` table."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.passengers import survival
from millrace.sources.parquet import get_table_path
from millrace.sources.workspace import run_folder

TABLE = "passengers"


def passenger_survival_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable passenger's split and prediction, with the test set accuracy and F1."""
    return survival.fit_survival_model(
        spark, get_table_path(data_dir, TABLE), run_folder(spark, "survival_tracking")
    )


def passenger_survival_autolog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters, metrics and model autologged during one training run."""
    tracking_dir = run_folder(spark, "survival_tracking")
    return survival.fit_survival_model_autologged(
        spark, get_table_path(data_dir, TABLE), tracking_dir
    ).drop("run_id")
