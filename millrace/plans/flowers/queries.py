"""Flower job entry points. Each reads the ``flowers`` table from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from millrace.ml.evaluation import classification_report, classification_metrics
from millrace.plans.flowers import species
from millrace.sources.parquet import read_table, get_table_path
from millrace.sources.workspace import run_folder

TABLE = "flowers"


def flower_external_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flower's species index and the class predicted by the pretrained model."""
    return species.score_with_model_file(
        spark, get_table_path(data_dir, TABLE), run_folder(spark, "flower_classes")
    )


def flower_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained model's accuracy, error rate and weighted precision, recall and F1."""
    predictions_df = species.score_with_external_model(
        read_table(spark, data_dir, TABLE)
    )
    metrics_df = classification_metrics(predictions_df, "species_index", "result")
    return metrics_df.select(
        "row_count",
        "accuracy",
        "error_rate",
        "weighted_precision",
        "weighted_recall",
        "f1",
    )


def flower_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained model's per-class precision, recall and F1 to show which species it misclassifies."""
    return classification_report(
        species.score_with_external_model(read_table(spark, data_dir, TABLE)),
        "species_index",
        "result",
    )


def flower_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree on the cluster and predict the species of every flower whose features are all finite."""
    return species.fit_species_tree(
        spark, get_table_path(data_dir, TABLE), run_folder(spark, "species_model")
    )
