from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import array

from millrace.errors import NothingToLearnError
from millrace.ml import search, training
from millrace.ml.evaluation import evaluate
from millrace.ml.search import ModelFamily, Trial
from millrace.ml.tracking import RunLog
from millrace.ml.training import Learner, TrainingSet, build_training_set
from tests.support import get_physical_plan

TREE_FAMILY = ModelFamily("tree", Learner(DecisionTreeClassifier), {"maxDepth": [1, 2]})
FOREST_FAMILY = ModelFamily(
    "forest",
    Learner(RandomForestClassifier, {"numTrees": 5}),
    {"maxDepth": [4, 1], "maxBins": [2, 8]},
)
REGRESSION_FAMILY = ModelFamily(
    "regression", Learner(RandomForestRegressor, {"numTrees": 3}), {"maxDepth": [1, 3]}
)
BOOSTING_FAMILY = ModelFamily(
    "boosting",
    Learner(GBTClassifier, {"stepSize": 1.0}),
    {"maxIter": [4, 1], "maxDepth": [1]},
)
LOGISTIC_FAMILY = ModelFamily(
    "logistic", Learner(LogisticRegression, {"maxIter": 3}), {"regParam": [0.0, 9.0]}
)


@pytest.mark.parametrize(
    "family",
    [TREE_FAMILY, FOREST_FAMILY, BOOSTING_FAMILY, LOGISTIC_FAMILY, REGRESSION_FAMILY],
    ids=lambda family: family.name,
)
def test_trial_metrics_match_standalone_fits(samples, task, family):
    task = replace(task, classes=None) if family is REGRESSION_FAMILY else task
    training_set = build_training_set(samples, task)
    (fold,) = search.ensure_nonempty_folds(
        training_set, search.validation_fold(task, share=0.5)
    )
    (train_split,) = training_set.outside([fold])
    trials = search.run_trials(training_set, [family], [fold])
    assert len(trials) == len(family.settings)
    for trial in trials:
        standalone_model = train_split.fit(family.learner.with_params(**trial.setting))
        assert trial.metrics == pytest.approx(
            evaluate(
                standalone_model.transform(training_set.vectors.filter(fold)), task
            )
        )


def test_every_row_is_in_exactly_one_fold(data, task):
    folds = search.cross_validation_folds(task, 3)
    fold_sizes = data.vectors.groupBy(array(*folds)).count().collect()
    assert [sum(memberships) for memberships, _ in fold_sizes] == [1, 1, 1]
    assert [size for _, size in fold_sizes] == pytest.approx([200] * 3, abs=40)


def test_tune_refits_best_params_on_all_rows(data, task):
    (tuned,) = search.tune(
        data, [TREE_FAMILY], search.cross_validation_folds(task, 2), "accuracy"
    )
    assert tuned.setting == {"maxDepth": 2}
    expected_model = data.fit(TREE_FAMILY.learner.with_params(maxDepth=2))
    assert (
        tuned.model.stages[-1].featureImportances == expected_model.featureImportances
    )


def test_tune_shares_cache_across_trials_and_refits_then_unpersists(
    data, task, monkeypatch
):
    plans, original_fit = [], TrainingSet.fit

    def record_plan_and_fit(training_set, learner):
        plans.append(get_physical_plan(training_set.vectors.select("features")))
        return original_fit(training_set, learner)

    monkeypatch.setattr(TrainingSet, "fit", record_plan_and_fit)
    search.tune(data, [TREE_FAMILY], search.cross_validation_folds(task, 2), "f1")
    assert len(plans) == 5 and all("InMemoryTableScan" in plan for plan in plans)
    assert not data.vectors.storageLevel.useDisk


def test_parallelism_doubles_when_trials_fit_on_half_the_rows(
    spark, data, task, monkeypatch
):
    monkeypatch.setattr(
        training, "MAX_ROWS_PER_TASK", 800 // spark.sparkContext.defaultParallelism
    )
    with patch.object(
        search, "in_parallel", wraps=search.in_parallel
    ) as in_parallel_spy:
        search.run_trials(data, [TREE_FAMILY], search.cross_validation_folds(task, 2))
    assert (data.parallel_fits, in_parallel_spy.call_args.args[-1]) == (1, 2)


@pytest.mark.parametrize(("room", "side_by_side"), [(300, 2), (1400, 4)])
def test_trial_parallelism_scales_with_row_budget_with_minimum_of_two(
    spark, data, task, monkeypatch, room, side_by_side
):
    monkeypatch.setattr(
        training, "MAX_ROWS_PER_TASK", room // spark.sparkContext.defaultParallelism
    )
    with patch.object(
        search, "in_parallel", wraps=search.in_parallel
    ) as in_parallel_spy:
        search.run_trials(data, [TREE_FAMILY], search.cross_validation_folds(task, 2))
    assert in_parallel_spy.call_args.args[-1] == side_by_side


def test_best_setting_minimises_error_metrics_and_breaks_ties_by_grid_order():
    trials = [
        Trial("tree", {"maxDepth": depth}, 0, {"f1": 0.5, "rmse": 1 / depth})
        for depth in (2, 1)
    ]
    assert search.best_setting(trials, TREE_FAMILY, "f1") == {"maxDepth": 1}
    assert search.best_setting(trials, TREE_FAMILY, "rmse") == {"maxDepth": 2}


def test_tune_rejects_single_row_training_set(samples, task):
    with pytest.raises(NothingToLearnError, match="too few"):
        search.tune(
            build_training_set(samples.limit(1), task),
            [TREE_FAMILY],
            search.validation_fold(task),
            "f1",
        )


def test_folds_are_nonempty_with_minimum_row_count(samples, task):
    for row_count, folds in [
        (2, search.validation_fold(task, share=0.001)),
        (4, search.cross_validation_folds(task, 4)),
    ]:
        trials = search.run_trials(
            build_training_set(samples.limit(row_count), task), [TREE_FAMILY], folds
        )
        assert [trial.metrics["row_count"] for trial in trials] == [1] * 2 * len(folds)


def test_autolog_records_tuned_model(spark, tmp_path, data, task):
    with RunLog(spark, tmp_path).autolog("tuning") as run:
        logistic, forest = search.tune(
            data,
            [LOGISTIC_FAMILY, FOREST_FAMILY],
            search.validation_fold(task),
            "accuracy",
        )
    assert forest.validation_score > logistic.validation_score
    assert run.params["stage_2_maxDepth"] == str(forest.setting["maxDepth"])
    assert run.metrics["training_rows"] == 600 and run.model_path
