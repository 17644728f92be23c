import math
from threading import Barrier, BrokenBarrierError

import pytest
from pyspark import SparkContext
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressor

from millrace.errors import JobError, NothingToLearnError
from millrace.ml import training
from millrace.ml.scoring import (
    load_model,
    model_features,
    model_vocabulary,
    save_model,
    score_rows,
)
from millrace.ml.training import Learner, fit_if_possible, fit_model, build_training_set
from millrace.ml.tree_rules import leaf_rules
from millrace.operators.execution import in_parallel
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "id bigint, colour string, size double, label int"
INVALID_ROWS = [
    (-1, None, 1.0, 1),
    (-2, "pink", math.nan, 1),
    (-3, "pink", math.inf, 0),
    (-4, "pink", 1.0, 2),
]
TREE = Learner(DecisionTreeClassifier, {"maxDepth": 3})
DEEP_FOREST = Learner(RandomForestClassifier, {"numTrees": 3, "maxDepth": 10})


def test_invalid_rows_are_excluded_from_training_set_and_vocabulary(
    spark, samples, task, data
):
    training_set = build_training_set(
        samples.union(create_df(spark, SCHEMA, *INVALID_ROWS)), task
    )
    assert (training_set.size, training_set.vocabulary) == (600, data.vocabulary)


def test_no_valid_rows_gives_no_model_or_predictions(spark, task):
    invalid_df = create_df(spark, SCHEMA, *INVALID_ROWS)
    with pytest.raises(NothingToLearnError):
        fit_model(invalid_df, task, TREE)
    assert set(
        collect_sorted_tuples(
            score_rows(fit_if_possible(invalid_df, task, TREE), invalid_df),
            "scored",
            "prediction",
        )
    ) == {(False, None)}


@pytest.mark.parametrize(
    "learner",
    [
        Learner(RandomForestClassifier),
        Learner(GBTClassifier, {"maxIter": 2}),
        Learner(LogisticRegression),
    ],
    ids=lambda learner: learner.estimator.__name__,
)
def test_fits_on_constant_features_and_label(spark, task, learner):
    df = create_df(spark, SCHEMA, *((row_id, "red", 1.0, 1) for row_id in range(5)))
    assert set(
        collect_sorted_tuples(
            score_rows(fit_model(df, task, learner), df), "prediction"
        )
    ) == {(1.0,)}


@pytest.mark.parametrize("bins", [2, 32])
def test_categorical_feature_is_split_as_ordinal_regardless_of_max_bins(data, bins):
    debug_string = data.fit(TREE.with_params(maxBins=bins)).toDebugString
    assert "feature 0 <=" in debug_string and "feature 0 in" not in debug_string


def test_forest_is_independent_of_input_partitioning(samples, task):
    forest = Learner(RandomForestClassifier, {"numTrees": 3, "maxDepth": 2})
    baseline_model, repartitioned_model = (
        fit_model(df, task, forest) for df in (samples, samples.repartition(5))
    )
    assert collect_sorted_tuples(
        score_rows(baseline_model, samples, probability=True)
    ) == collect_sorted_tuples(
        score_rows(repartitioned_model, samples, probability=True)
    )


def test_training_set_partition_count_is_independent_of_core_count(
    samples, task, monkeypatch
):
    monkeypatch.setattr(training, "MIN_ROWS_PER_TASK", 24)
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        assert build_training_set(samples, task).vectors.rdd.getNumPartitions() == 5


def test_boosting_uses_prepared_vectors_without_repartitioning(
    samples, task, monkeypatch
):
    monkeypatch.setattr(training, "MAX_ROWS_PER_TASK", 200)
    monkeypatch.setattr(GBTClassifier, "fit", lambda _, df: df)
    training_set = build_training_set(samples, task)
    fit_input_df = training_set.fit(Learner(GBTClassifier))
    assert (
        fit_input_df is training_set.vectors
        and fit_input_df.rdd.getNumPartitions() == 3
    )


@pytest.mark.parametrize("estimator", [RandomForestClassifier, RandomForestRegressor])
def test_deep_forest_caches_node_ids_without_changing_trees(samples, task, estimator):
    training_set = build_training_set(
        samples.withColumn("size", samples["size"] + samples["id"] / 600), task
    )
    learner = Learner(estimator, DEEP_FOREST.params).with_params(
        featureSubsetStrategy="all", maxBins=256
    )
    model = training_set.fit(learner)
    baseline_model = learner.build(task.label).fit(training_set.vectors)
    assert model.getCacheNodeIds() and not baseline_model.getCacheNodeIds()
    assert max(tree.depth for tree in model.trees) == 10
    assert (
        model.toDebugString.splitlines()[1:]
        == baseline_model.toDebugString.splitlines()[1:]
    )


@pytest.mark.parametrize(
    "learner",
    [
        DEEP_FOREST.with_params(maxDepth=5),
        DEEP_FOREST.with_params(cacheNodeIds=False),
        Learner(GBTClassifier, {"maxDepth": 10, "maxIter": 1}),
    ],
    ids=["shallow", "declined", "boosted"],
)
def test_other_learners_do_not_cache_node_ids(data, learner):
    assert not data.fit(learner).getCacheNodeIds()


@pytest.mark.parametrize("spare", [0, -1])
def test_node_ids_are_cached_only_if_they_fit_in_memory(data, monkeypatch, spare):
    required_bytes = DEEP_FOREST.with_node_ids().cached_bytes(data.size, 2)
    monkeypatch.setattr(training, "storage_memory", lambda _: required_bytes + spare)
    assert data.fit(DEEP_FOREST).getCacheNodeIds() == (spare == 0)


@pytest.mark.parametrize(("trees", "together"), [(3, True), (50, False)])
def test_forests_train_concurrently_only_if_caches_fit_in_memory(
    spark, data, monkeypatch, trees, together
):
    barrier = Barrier(2, timeout=30 if together else 1)

    def wait_for_concurrent_fit(*_):
        try:
            return barrier.wait() >= 0
        except BrokenBarrierError:
            return False

    monkeypatch.setattr(RandomForestClassifier, "fit", wait_for_concurrent_fit)
    monkeypatch.setattr(training, "storage_memory", lambda _: 1000 * data.size)
    assert (
        in_parallel(spark, data.fit, [DEEP_FOREST.with_params(numTrees=trees)] * 2)
        == [together] * 2
    )


def test_loaded_model_preserves_vocabulary_and_leaves_invalid_rows_unscored(
    spark, tmp_path, data
):
    for depth in (1, 3):
        save_model(
            data.pipeline(data.fit(TREE.with_params(maxDepth=depth))),
            tmp_path / "model",
        )
    model = load_model(tmp_path / "model")
    with pytest.raises(JobError, match="is not replaced"):
        save_model(model, tmp_path)
    assert model_features(model) == ["colour", "size"]
    assert model_vocabulary(model) == {"colour": list(data.vocabulary["colour"])}
    df = create_df(
        spark,
        SCHEMA,
        (1, "green", 1.0),
        (2, "green", 9.0),
        (3, "pink", 1.0),
        (4, "red", math.nan),
        (5,),
    )
    expected = [
        (1, True, 1.0),
        (2, True, 0.0),
        (3, False, None),
        (4, False, None),
        (5, False, None),
    ]
    assert (
        collect_sorted_tuples(score_rows(model, df), "id", "scored", "prediction")
        == expected
    )


@pytest.mark.parametrize("bins", [2, 32])
def test_exported_rules_match_leaf_assignments(samples, data, bins):
    model = data.pipeline(data.fit(TREE.with_params(maxBins=bins, leafCol="leaf")))
    rules = leaf_rules(model)
    assert len(rules) > 1
    for leaf, *matches in model.transform(samples).selectExpr("leaf", *rules).collect():
        assert matches == [rule_index == leaf for rule_index in range(len(rules))]
