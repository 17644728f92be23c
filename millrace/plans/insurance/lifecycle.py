"""Accident model training, registration, promotion and scoring. State is stored in a tracking directory."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from millrace.ml import search
from millrace.ml.evaluation import OUTCOME_SCHEMA, evaluate
from millrace.ml.registry import ARCHIVED, PRODUCTION, UNASSIGNED, ModelRegistry
from millrace.ml.scoring import load_model, score_rows, score_labelled
from millrace.ml.search import setting_columns
from millrace.ml.tracking import Run, RunLog
from millrace.ml.training import Learner, fit_model, build_training_set
from millrace.operators.execution import in_parallel
from millrace.plans.insurance.models import (
    ACCIDENT_TASK,
    BOOSTING_FAMILY,
    MODEL_NAME,
    SHALLOW_BOOSTING,
    STANDARD_BOOSTING,
)
from millrace.sources.files import overwrites
from millrace.sources.local import local_frame
from millrace.sources.parquet import read_parquet, write_parquet

FIT_RESULT_SCHEMA = (
    "train_rows bigint, test_rows bigint, test_positives bigint, max_depth int, rounds int, max_bins int, "
    f"{OUTCOME_SCHEMA}, accuracy double, f1 double, weighted_precision double, weighted_recall double"
)
RETRAIN_CYCLE_SCHEMA = (
    f"model_version int, test_rows bigint, {OUTCOME_SCHEMA}, f1 double, stage string"
)


def tune_and_register(
    train: DataFrame, test: DataFrame, tracking_dir: str
) -> DataFrame:
    """Tune hyperparameters by F1, evaluate the best model on the test set, log the run and register a new version."""
    spark = train.sparkSession
    with RunLog(spark, tracking_dir).start_run(MODEL_NAME) as run:
        training_set = build_training_set(train, ACCIDENT_TASK)
        (tuned,) = search.tune(
            training_set, [BOOSTING_FAMILY], search.validation_fold(ACCIDENT_TASK), "f1"
        )
        params = setting_columns(tuned.setting)
        metrics = _compute_test_metrics(tuned.model, test)
        run.log_params(params)
        run.log_metrics(metrics)
        run.log_model(tuned.model)
    ModelRegistry(spark, tracking_dir).register(
        MODEL_NAME, run.run_id, run.model_path, metrics["f1"]
    )
    row = {
        "train_rows": training_set.size,
        "test_positives": metrics["tp"] + metrics["fn"],
        **params,
        **metrics,
    }
    return local_frame(spark, [row], FIT_RESULT_SCHEMA)


class ReleaseSpec(NamedTuple):
    """A model release's run name, learner, initial registry stage and optional champion run to compare against."""

    run_name: str
    learner: Learner
    stage: str = UNASSIGNED
    champion_run: str | None = None


def train_and_register_versions(
    train: DataFrame, test: DataFrame, tracking_dir: str, *releases: ReleaseSpec
) -> list[Row]:
    """Train and log the releases in parallel, register them in the given order, and return their registry rows.

    Training and registration are idempotent per run name, so an interrupted job can safely be rerun.
    """
    spark = train.sparkSession
    run_log = RunLog(spark, tracking_dir)
    registry = ModelRegistry(spark, tracking_dir)

    def get_or_create_run(release: ReleaseSpec) -> Run | Row:
        if finished_run := run_log.finished_run(MODEL_NAME, release.run_name):
            return finished_run
        with run_log.start_run(MODEL_NAME, release.run_name) as run:
            model = fit_model(train, ACCIDENT_TASK, release.learner)
            run.log_params(
                {
                    **setting_columns(release.learner.params),
                    "champion_run": release.champion_run,
                }
            )
            run.log_metrics(_compute_test_metrics(model, test))
            run.log_model(model)
        return run

    return [
        registry.register(
            MODEL_NAME, run.run_id, run.model_path, run.metrics.get("f1"), release.stage
        )
        for release, run in zip(
            releases, in_parallel(spark, get_or_create_run, releases)
        )
    ]


def retrain(
    train: DataFrame, test: DataFrame, tracking_dir: str, cycle: str
) -> DataFrame:
    """Train the cycle's challenger and promote it to Production only if its F1 on ``test`` exceeds the champion's.

    An empty registry is first seeded with a shallow baseline in Production. Promotion and archiving share one commit,
    so exactly one version is always in Production. The challenger's run records the champion's run ID, so rerunning
    a cycle compares the same two versions and applies the stage transition only once.
    """
    spark = train.sparkSession
    registry = ModelRegistry(spark, tracking_dir)
    challenger = ReleaseSpec(f"{cycle} challenger", STANDARD_BOOSTING)
    if finished_run := RunLog(spark, tracking_dir).finished_run(
        MODEL_NAME, challenger.run_name
    ):
        champion = (
            registry.versions(MODEL_NAME)
            .filter(col("run_id") == finished_run.params.get("champion_run"))
            .first()
        )
    else:
        champion = registry.find(MODEL_NAME)
    if champion:
        challenger = challenger._replace(champion_run=champion.run_id)
        versions = [
            champion,
            *train_and_register_versions(train, test, tracking_dir, challenger),
        ]
    else:
        baseline = ReleaseSpec(f"{cycle} baseline", SHALLOW_BOOSTING, PRODUCTION)
        versions = train_and_register_versions(
            train, test, tracking_dir, baseline, challenger
        )

    paths = {version.model_version: version.model_path for version in versions}
    metrics = dict(
        zip(
            paths,
            in_parallel(
                spark,
                lambda path: _compute_test_metrics(load_model(path), test),
                paths.values(),
            ),
        )
    )
    best_version = max(metrics, key=lambda version: metrics[version]["f1"] or 0)
    stages = {
        version: PRODUCTION if version == best_version else ARCHIVED
        for version in metrics
    }
    if versions[-1].stage == UNASSIGNED:
        ModelRegistry(spark, tracking_dir).set_stages(MODEL_NAME, stages)
    rows = [
        {"model_version": version, **metrics[version], "stage": stage}
        for version, stage in stages.items()
    ]
    return local_frame(spark, rows, RETRAIN_CYCLE_SCHEMA)


def score_with_production_model(df: DataFrame, tracking_dir: str) -> DataFrame:
    """Add the latest Production model's predictions and version number. Fail if no version is in Production."""
    version = ModelRegistry(df.sparkSession, tracking_dir).resolve(MODEL_NAME)
    with_version_df = df.withColumn("model_version", lit(version.model_version))
    return score_rows(load_model(version.model_path), with_version_df, probability=True)


def fit_accident_model(
    spark: SparkSession, train_path: str, test_path: str, tracking_dir: str
) -> DataFrame:
    """Tune the accident model, evaluate it on the test file, log the run and register a new version."""
    train, test = (
        read_parquet(spark, path, ACCIDENT_TASK.columns)
        for path in (train_path, test_path)
    )
    return tune_and_register(train, test, tracking_dir)


@overwrites("result_path")
def predict_accidents(
    spark: SparkSession, data_path: str, result_path: str, tracking_dir: str
) -> DataFrame:
    """Write the input columns with the Production model's predictions, overwriting any existing output."""
    input_df = read_parquet(spark, data_path, ACCIDENT_TASK.features)
    return write_parquet(
        score_with_production_model(input_df, tracking_dir), result_path
    )


@overwrites("result_path")
def retrain_and_predict(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    data_path: str,
    result_path: str,
    tracking_dir: str,
    cycle: str,
) -> DataFrame:
    """Run a named retraining cycle, then score a file with the resulting Production version."""
    train, test = (
        read_parquet(spark, path, ACCIDENT_TASK.columns)
        for path in (train_path, test_path)
    )
    comparison_df = retrain(train, test, tracking_dir, cycle)
    predict_accidents(spark, data_path, result_path, tracking_dir)
    return comparison_df


def _compute_test_metrics(model: PipelineModel, test: DataFrame) -> dict:
    metrics = evaluate(score_labelled(model, test, ACCIDENT_TASK), ACCIDENT_TASK)
    return {"test_rows": metrics.pop("row_count"), **metrics}
