"""Bot model selection: tune each model family on the training set and compare them on a held-out test set."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from millrace.ml import search
from millrace.ml.evaluation import OUTCOME_SCHEMA, evaluate
from millrace.ml.scoring import save_model
from millrace.ml.search import ModelFamily, setting_columns
from millrace.ml.training import build_training_set
from millrace.operators.execution import in_parallel
from millrace.operators.splits import random_split, stratified_split, train_and_test
from millrace.plans.bots.models import (
    BOT_TASK,
    CROSS_VALIDATED_FAMILIES,
    NUM_FOLDS,
    DECISION_TREE_FAMILY,
    TRAIN_VALIDATION_FAMILIES,
)
from millrace.sources.files import overwrites
from millrace.sources.local import local_frame
from millrace.sources.parquet import read_parquet


@overwrites("model_path")
def select_model(spark: SparkSession, data_path: str, model_path: str) -> DataFrame:
    """Tune four classifier families on a validation split, compare their test accuracy and save the best model."""
    sessions = random_split(
        read_parquet(spark, data_path, BOT_TASK.columns), [BOT_TASK.key]
    )
    results = compare_model_families(
        sessions,
        TRAIN_VALIDATION_FAMILIES,
        search.validation_fold(BOT_TASK),
        "accuracy",
        model_path,
    )
    return local_frame(
        spark,
        results,
        "family string, params string, usable_rows bigint, test_rows bigint, correct_rows bigint, accuracy double, "
        "is_best boolean",
    )


@overwrites("model_path")
def select_model_by_cross_validation(
    spark: SparkSession, data_path: str, model_path: str
) -> DataFrame:
    """Cross-validate three tree-based families on a stratified split, compare their test F1 and save the best model."""
    sessions = stratified_split(
        read_parquet(spark, data_path, BOT_TASK.columns), [BOT_TASK.key], BOT_TASK.label
    )
    folds = search.cross_validation_folds(BOT_TASK, NUM_FOLDS)
    return local_frame(
        spark,
        compare_model_families(
            sessions, CROSS_VALIDATED_FAMILIES, folds, "f1", model_path
        ),
        f"family string, max_depth int, max_bins int, usable_rows bigint, {OUTCOME_SCHEMA}, f1 double, is_best boolean",
    )


def compare_model_families(
    split_sessions: DataFrame,
    families: Sequence[ModelFamily],
    folds: Sequence[Column],
    metric: str,
    model_path: str,
) -> list[dict]:
    """Tune each family, save the model with the best test score (the first on ties), and return per-family results."""
    train_df, test_df = train_and_test(BOT_TASK.usable(split_sessions))
    training_set = build_training_set(train_df, BOT_TASK)
    candidates = search.tune(training_set, families, folds, metric)
    scores = in_parallel(
        test_df.sparkSession,
        lambda candidate: evaluate(candidate.model.transform(test_df), BOT_TASK),
        candidates,
    )
    best_candidate, _ = max(
        zip(candidates, scores), key=lambda pair: pair[1][metric] or 0
    )
    save_model(best_candidate.model, model_path)
    return [
        {
            "family": candidate.family,
            "params": json.dumps(candidate.setting),
            **setting_columns(candidate.setting),
            "usable_rows": training_set.size + metrics["row_count"],
            "test_rows": metrics["row_count"],
            **metrics,
            "is_best": candidate is best_candidate,
        }
        for candidate, metrics in zip(candidates, scores)
    ]


def compute_fold_scores(
    sessions: DataFrame, family: ModelFamily = DECISION_TREE_FAMILY
) -> DataFrame:
    """Cross-validate a tree-based family on all usable sessions, returning scores by hyperparameters and fold."""
    training_set = build_training_set(sessions, BOT_TASK)
    trials = search.run_trials(
        training_set, [family], search.cross_validation_folds(BOT_TASK, NUM_FOLDS)
    )
    best_params = search.best_setting(trials, family, "f1")
    rows = [
        {
            **setting_columns(trial.setting),
            "fold": trial.fold,
            "usable_rows": training_set.size,
            **trial.metrics,
            "mean_f1": search.mean_score(trials, family, trial.setting, "f1"),
            "is_best": trial.setting == best_params,
        }
        for trial in trials
    ]
    return local_frame(
        sessions.sparkSession,
        rows,
        f"max_depth int, max_bins int, fold int, usable_rows bigint, {OUTCOME_SCHEMA}, f1 double, mean_f1 double, "
        "is_best boolean",
    )
