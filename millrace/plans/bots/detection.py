"""Training, scoring and reporting for the bot detection model."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_date, try_divide

from millrace.ml.evaluation import threshold_curve
from millrace.ml.scoring import load_model, save_model, score_rows, score_labelled
from millrace.ml.training import fit_if_possible, fit_model
from millrace.operators.splits import stratified_split, train_and_test
from millrace.plans.bots.models import BOT_TASK, STANDARD_FOREST
from millrace.sources.files import overwrites
from millrace.sources.parquet import read_parquet, write_parquet

log = logging.getLogger(__name__)


@overwrites("model_path")
def train_forest(spark: SparkSession, data_path: str, model_path: str) -> None:
    """Train the standard random forest on all usable sessions and save it."""
    save_model(
        fit_model(
            read_parquet(spark, data_path, BOT_TASK.columns), BOT_TASK, STANDARD_FOREST
        ),
        model_path,
    )


@overwrites("result_path")
def predict_bots(
    spark: SparkSession, data_path: str, model_path: str, result_path: str
) -> DataFrame:
    """Score all sessions with a saved model, write ``session_id, prediction``, and log the predicted bot count."""
    sessions = read_parquet(spark, data_path, [BOT_TASK.key, *BOT_TASK.features])
    predictions = write_parquet(
        score_rows(load_model(model_path), sessions).select("session_id", "prediction"),
        result_path,
    )
    log.info(
        "%s sessions are predicted to be bots",
        predictions.filter(col("prediction") == 1).count(),
    )
    return predictions.select(
        "session_id", col("prediction").isNotNull().alias("scored"), "prediction"
    )


def evaluate_blocking_thresholds(sessions: DataFrame) -> DataFrame:
    """Evaluate true and false positives on the test set at each probability threshold for blocking sessions."""
    train_df, test_df = train_and_test(
        stratified_split(sessions, [BOT_TASK.key], BOT_TASK.label)
    )
    model = fit_if_possible(train_df, BOT_TASK, STANDARD_FOREST)
    return threshold_curve(
        score_labelled(model, test_df, BOT_TASK, probability=True), BOT_TASK.label
    )


def daily_traffic_report(model: PipelineModel | None, sessions: DataFrame) -> DataFrame:
    """Compare predicted bot sessions with the ground-truth labels, by day and platform."""
    is_flagged = col("prediction") == 1
    is_usable = BOT_TASK.is_usable()
    is_bot = col(BOT_TASK.label) == 1
    return (
        score_rows(model, sessions)
        .groupBy(to_date("started_at").alias("session_date"), "platform")
        .agg(
            count("*").alias("sessions"),
            count_if("scored").alias("scored_sessions"),
            count_if(is_flagged).alias("predicted_bots"),
            try_divide(count_if(is_flagged), count_if("scored")).alias("bot_share"),
            count_if(is_usable & is_bot).alias("known_bots"),
            count_if(is_usable & is_bot & is_flagged).alias("caught_bots"),
            count_if(is_usable & ~is_bot & is_flagged).alias("false_alarms"),
        )
    )
