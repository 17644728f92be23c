"""Training and tuning of the two credit random forests, and a baseline for the amount model."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, struct, var_pop

from millrace.errors import NothingToLearnError
from millrace.functions.numeric import is_finite
from millrace.ml import search
from millrace.ml.evaluation import evaluate
from millrace.ml.scoring import save_model, score_labelled
from millrace.ml.search import ModelFamily, setting_columns
from millrace.ml.task import Task
from millrace.ml.training import Learner, build_training_set
from millrace.sources.files import overwrites
from millrace.sources.local import local_frame
from millrace.sources.parquet import read_parquet
from millrace.sources.workspace import checkpoint

CLIENT_FEATURES = (
    "age",
    "sex",
    "married",
    "salary",
    "successfully_credit_completed",
    "credit_completed_amount",
    "active_credits",
    "active_credits_amount",
)
CLOSURE_TASK = Task(
    "credit_id",
    "is_credit_closed",
    (*CLIENT_FEATURES, "credit_amount"),
    categories=("sex",),
)
AMOUNT_TASK = Task(
    "credit_id", "credit_amount", CLIENT_FEATURES, categories=("sex",), classes=None
)

CLOSURE_FOREST_FAMILY = ModelFamily(
    "closure_forest",
    Learner(RandomForestClassifier, {"numTrees": 20}),
    {"maxDepth": [2, 3, 4, 5], "maxBins": [2, 3, 4]},
)
AMOUNT_FOREST_FAMILY = ModelFamily(
    "amount_forest",
    Learner(RandomForestRegressor, {"numTrees": 20}),
    {"maxDepth": [5, 6, 7, 8, 9], "maxBins": [4, 5, 6, 7]},
)


@dataclass(frozen=True)
class CreditFitResult:
    """The best model, its test score, and the test predictions annotated with the hyperparameters and score.

    If there are no usable training rows, there is no model, score or predicted value.
    """

    model: PipelineModel | None
    score: float | None
    predictions: DataFrame


def fit_closure_model(train_df: DataFrame, test_df: DataFrame) -> CreditFitResult:
    """Tune the repayment classifier and evaluate its accuracy on the test set."""
    return _tune_and_evaluate(
        train_df, test_df, CLOSURE_TASK, CLOSURE_FOREST_FAMILY, "accuracy"
    )


def fit_amount_model(train_df: DataFrame, test_df: DataFrame) -> CreditFitResult:
    """Tune the credit amount regressor and evaluate its RMSE on the test set."""
    return _tune_and_evaluate(
        train_df, test_df, AMOUNT_TASK, AMOUNT_FOREST_FAMILY, "rmse"
    )


@overwrites("model_path")
def train_closure_model(
    spark: SparkSession, train_path: str, test_path: str, model_path: str
) -> DataFrame:
    """Tune and save the repayment model, and return its test set predictions."""
    datasets = (
        read_parquet(spark, path, CLOSURE_TASK.columns)
        for path in (train_path, test_path)
    )
    return _save_model_and_get_predictions(fit_closure_model(*datasets), model_path)


@overwrites("model_path")
def train_amount_model(
    spark: SparkSession, train_path: str, test_path: str, model_path: str
) -> DataFrame:
    """Tune and save the credit amount model, and return its test set predictions."""
    datasets = (
        read_parquet(spark, path, AMOUNT_TASK.columns)
        for path in (train_path, test_path)
    )
    return _save_model_and_get_predictions(fit_amount_model(*datasets), model_path)


def compute_grid_scores(train_df: DataFrame) -> DataFrame:
    """Return the repayment model's validation accuracy for each hyperparameter combination."""
    training_set = build_training_set(train_df, CLOSURE_TASK)
    trials = search.run_trials(
        training_set, [CLOSURE_FOREST_FAMILY], search.validation_fold(CLOSURE_TASK)
    )
    best_params = search.best_setting(trials, CLOSURE_FOREST_FAMILY, "accuracy")
    rows = [
        {
            **setting_columns(trial.setting),
            "usable_rows": training_set.size,
            "validation_rows": trial.metrics["row_count"],
            **trial.metrics,
            "is_best": trial.setting == best_params,
        }
        for trial in trials
    ]
    return local_frame(
        train_df.sparkSession,
        rows,
        "max_depth int, max_bins int, usable_rows bigint, validation_rows bigint, correct_rows bigint, "
        "accuracy double, is_best boolean",
    )


def compute_baseline_rmse(credits: DataFrame) -> DataFrame:
    """Return each dataset's RMSE when predicting the mean training amount, by sex and marital status or overall.

    A group's MSE against a constant prediction is its variance plus the squared bias, so one scan for counts,
    means and variances is enough. Predictions do not need to be joined back to individual rows.
    """
    amount = col("credit_amount")
    size = col("size")
    mean = col("mean")
    segment_stats = checkpoint(
        credits.filter(is_finite(amount))
        .groupBy("dataset", "sex", "married")
        .agg(
            count("*").alias("size"),
            avg(amount).alias("mean"),
            var_pop(amount).alias("variance"),
        )
        .withColumn("segment", struct("sex", "married"))
    )
    train_stats = segment_stats.filter(col("dataset") == "train")
    overall_mean = train_stats.agg(F.sum(size * mean) / F.sum(size)).scalar()
    predictions = segment_stats.join(
        train_stats.select("segment", mean.alias("segment_mean")), "segment", "left"
    ).withColumns(
        {
            "rmse": coalesce("segment_mean", overall_mean),
            "rmse_overall_mean": overall_mean,
        }
    )
    rmse_aggs = [
        sqrt(
            F.sum(size * (col("variance") + (mean - col(name)) ** 2)) / F.sum(size)
        ).alias(name)
        for name in ("rmse", "rmse_overall_mean")
    ]
    return predictions.groupBy("dataset").agg(
        F.sum(size).alias("row_count"), *rmse_aggs
    )


def _tune_and_evaluate(
    train_df: DataFrame,
    test_df: DataFrame,
    task: Task,
    family: ModelFamily,
    metric: str,
) -> CreditFitResult:
    try:
        training_set = build_training_set(train_df, task)
    except NothingToLearnError:
        model, params = None, dict.fromkeys(family.grid)
    else:
        (tuned,) = search.tune(
            training_set, [family], search.validation_fold(task), metric
        )
        model, params = tuned.model, tuned.setting
    predictions = score_labelled(model, test_df, task).select(
        task.key, task.label, "prediction"
    )
    score = evaluate(predictions, task)[metric]
    param_columns = {
        name: lit(value).cast("int") for name, value in setting_columns(params).items()
    }
    return CreditFitResult(
        model,
        score,
        predictions.withColumns({**param_columns, metric: lit(score).cast("double")}),
    )


def _save_model_and_get_predictions(
    fit_result: CreditFitResult, model_path: str
) -> DataFrame:
    if fit_result.model is None:
        raise NothingToLearnError("The training file has no usable credits")
    save_model(fit_result.model, model_path)
    return fit_result.predictions
