"""Bot detection queries over a data directory containing the ``session_stats`` table."""

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import NothingToLearnError
from millrace.ml.inspection import feature_importance
from millrace.ml.scoring import score_rows
from millrace.ml.training import fit_if_possible
from millrace.plans.bots import detection, explanations, selection
from millrace.plans.bots.models import BOT_TASK, STANDARD_FOREST
from millrace.sources.parquet import read_table, get_table_path
from millrace.sources.workspace import run_folder

TABLE = "session_stats"


def bot_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test accuracy of four tuned classifier families."""
    return selection.select_model(
        spark, get_table_path(data_dir, TABLE), run_folder(spark, "bot_model")
    )


def bot_model_selection_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test F1 of three cross-validated tree-based model families."""
    model_path = run_folder(spark, "bot_model")
    return selection.select_model_by_cross_validation(
        spark, get_table_path(data_dir, TABLE), model_path
    )


def bot_cv_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold scores for each decision tree hyperparameter combination."""
    return selection.compute_fold_scores(read_table(spark, data_dir, TABLE))


def bot_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a random forest, then score every session."""
    data_path = get_table_path(data_dir, TABLE)
    output_dir = run_folder(spark, "bot_predictions")
    try:
        detection.train_forest(spark, data_path, f"{output_dir}/model")
    except NothingToLearnError:
        return score_rows(None, read_table(spark, data_dir, TABLE).select("session_id"))
    return detection.predict_bots(
        spark, data_path, f"{output_dir}/model", f"{output_dir}/result"
    )


def bot_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted bot sessions with the ground-truth labels, by day and platform."""
    sessions = read_table(spark, data_dir, TABLE)
    return detection.daily_traffic_report(
        fit_if_possible(sessions, BOT_TASK, STANDARD_FOREST), sessions
    )


def bot_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's test precision, recall and false positives at each probability threshold."""
    return detection.evaluate_blocking_thresholds(read_table(spark, data_dir, TABLE))


def bot_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then rank the session features by importance."""
    model_path = run_folder(spark, "bot_model")
    detection.train_forest(spark, get_table_path(data_dir, TABLE), model_path)
    return feature_importance(spark, model_path)


def bot_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a regularised logistic regression."""
    return explanations.logistic_coefficients(read_table(spark, data_dir, TABLE))


def bot_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a decision tree as readable SQL predicates."""
    return explanations.tree_rules(read_table(spark, data_dir, TABLE))
