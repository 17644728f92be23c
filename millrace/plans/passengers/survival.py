"""Random forest classifier for passenger survival."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.ml.evaluation import evaluate
from millrace.ml.registry import ModelRegistry
from millrace.ml.scoring import score_rows
from millrace.ml.search import setting_columns
from millrace.ml.task import Task
from millrace.ml.tracking import RunLog
from millrace.ml.training import Learner, fit_if_possible
from millrace.operators.splits import random_split, train_and_test
from millrace.sources.parquet import read_parquet

MODEL_NAME = "passenger_survival"
LOGGED_PARAMS = ("maxDepth", "maxBins", "minInfoGain")

SURVIVAL_TASK = Task(
    key="passenger_id",
    label="survived",
    features=(
        "sex",
        "embarked",
        "pclass",
        "age",
        "sibsp",
        "parch",
        "fare",
        "family_size",
    ),
    categories=("sex", "embarked"),
)
SURVIVAL_FOREST = Learner(
    RandomForestClassifier, {"numTrees": 20, "maxDepth": 5, "maxBins": 32}
)


@dataclass(frozen=True)
class SurvivalFitResult:
    """The fitted model, the split and prediction for each usable passenger, and the test set metrics.

    If the training set is empty, ``model`` is None and the predictions and metrics are null.
    """

    model: PipelineModel | None
    predictions: DataFrame
    metrics: dict


def train_and_evaluate(passengers: DataFrame) -> SurvivalFitResult:
    """Train and evaluate on a random 80/20 train/test split of the usable passengers."""
    split = random_split(SURVIVAL_TASK.usable(passengers), [SURVIVAL_TASK.key])
    train, test = train_and_test(split)
    model = fit_if_possible(train, SURVIVAL_TASK, SURVIVAL_FOREST)
    return SurvivalFitResult(
        model,
        score_rows(model, split),
        evaluate(score_rows(model, test), SURVIVAL_TASK),
    )


def fit_survival_model(
    spark: SparkSession, data_path: str, tracking_dir: str
) -> DataFrame:
    """Train and evaluate the random forest, log the run, and register the model, if any, as a new version."""
    with RunLog(spark, tracking_dir).start_run(MODEL_NAME) as run:
        result = train_and_evaluate(
            read_parquet(spark, data_path, SURVIVAL_TASK.columns)
        )
        metrics = {name: result.metrics[name] for name in ("accuracy", "f1")}
        run.log_metrics(metrics)
        if result.model:
            classifier = result.model.stages[-1]
            run.log_params(
                setting_columns(
                    {name: classifier.getOrDefault(name) for name in LOGGED_PARAMS}
                )
            )
            run.log_model(result.model)
    if result.model:
        ModelRegistry(spark, tracking_dir).register(
            MODEL_NAME, run.run_id, run.model_path, metrics["f1"]
        )
    metric_columns = [
        lit(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    return result.predictions.select(
        "passenger_id", "survived", "split", "prediction", *metric_columns
    )


def fit_survival_model_autologged(
    spark: SparkSession, data_path: str, tracking_dir: str
) -> DataFrame:
    """Train and evaluate the random forest with autologging, and return the run's logged entries."""
    run_log = RunLog(spark, tracking_dir)
    with run_log.autolog(MODEL_NAME) as run:
        train_and_evaluate(read_parquet(spark, data_path, SURVIVAL_TASK.columns))
    return run_log.entries().filter(col("run_id") == run.run_id)
