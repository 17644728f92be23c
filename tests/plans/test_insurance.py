import math
from collections import Counter

import pytest

from millrace.errors import ModelNotFoundError
from millrace.ml.registry import ARCHIVED, PRODUCTION, ModelRegistry
from millrace.ml.tracking import RunLog
from millrace.plans.insurance import lifecycle, queries
from millrace.plans.insurance.models import ACCIDENT_TASK, STANDARD_BOOSTING
from millrace.sources.parquet import read_datasets
from tests.brute_force import (
    count_majority_baseline_errors,
    order_by_frequency,
    filter_scorable_rows,
    usable,
    weighted_f1,
)
from tests.support import (
    Stop,
    collect_dicts,
    raise_on_nth_call,
    read_table_rows,
    collect_sorted_tuples,
)


def load_train_test_split(data_dir):
    drivers = read_table_rows(data_dir, "insured_drivers")
    train_rows = usable(drivers, ACCIDENT_TASK, "train")
    return train_rows, filter_scorable_rows(
        usable(drivers, ACCIDENT_TASK, "test"), ACCIDENT_TASK, train_rows
    )


def max_allowed_errors(test_rows):
    return 0.6 * count_majority_baseline_errors(
        row["has_car_accident"] for row in test_rows
    )


@pytest.fixture
def output_dir(tmp_path, monkeypatch):
    """Redirect query state to a temporary directory that the test can inspect and reuse."""
    monkeypatch.setattr(queries, "run_folder", lambda *_: str(tmp_path))
    return tmp_path


@pytest.mark.slow
def test_tuned_model_is_evaluated_logged_and_registered(
    spark, learnable_dir, output_dir
):
    train_rows, test_rows = load_train_test_split(learnable_dir)
    (result,) = collect_dicts(queries.insurance_fit(spark, learnable_dir))
    positives = sum(row["has_car_accident"] for row in test_rows)
    assert (result["train_rows"], result["test_rows"], result["test_positives"]) == (
        len(train_rows),
        len(test_rows),
        positives,
    )
    assert result["f1"] == pytest.approx(weighted_f1(result)) and result["fp"] + result[
        "fn"
    ] <= max_allowed_errors(test_rows)

    (run,) = RunLog(spark, output_dir).runs().collect()
    assert all(
        run.metrics[name] == result[name]
        for name in ("accuracy", "f1", "weighted_precision", "weighted_recall")
    )
    assert all(
        run.params[name] == str(result[name])
        for name in ("max_depth", "rounds", "max_bins")
    )
    assert collect_sorted_tuples(
        ModelRegistry(spark, output_dir).versions(), "run_id", "model_version"
    ) == [(run.run_id, 1)]


@pytest.mark.slow
def test_production_model_predicts_every_scorable_row(spark, odd_dir, output_dir):
    drivers, (train_rows, _) = read_table_rows(
        odd_dir, "insured_drivers"
    ), load_train_test_split(odd_dir)
    scorable_ids = {
        row["driver_id"]
        for row in filter_scorable_rows(drivers, ACCIDENT_TASK, train_rows)
    }
    actual = collect_sorted_tuples(queries.insurance_predict(spark, odd_dir))
    expected = [
        (row["driver_id"], row["dataset"], 1, row["driver_id"] in scorable_ids)
        for row in drivers
    ]
    assert [row[:4] for row in actual] == sorted(expected)
    for *_, scored, probability, prediction in actual:
        assert (
            prediction == (probability > 0.5)
            if scored
            else probability is prediction is None
        )
    assert set(drivers[0]) < set(spark.read.parquet(str(output_dir / "result")).columns)


def test_scoring_fails_without_a_production_version(spark, tmp_path, odd_dir):
    ModelRegistry(spark, tmp_path).register(
        lifecycle.MODEL_NAME, "run", "path", 0.9, "Staging"
    )
    with pytest.raises(ModelNotFoundError):
        lifecycle.predict_accidents(
            spark, f"{odd_dir}/insured_drivers.parquet", tmp_path / "result", tmp_path
        )


@pytest.mark.slow
def test_restarted_retrain_cycle_does_not_duplicate_runs_or_versions(
    spark, learnable_dir, output_dir, monkeypatch
):
    raise_on_nth_call(monkeypatch, ModelRegistry, "register", 2)
    with pytest.raises(Stop):
        queries.insurance_retrain_cycle(spark, learnable_dir)
    versions = collect_dicts(queries.insurance_retrain_cycle(spark, learnable_dir))

    _, test_rows = load_train_test_split(learnable_dir)
    assert all(
        row["test_rows"] == len(test_rows)
        and row["fp"] + row["fn"] <= max_allowed_errors(test_rows)
        for row in versions
    )
    best_version = max(versions, key=weighted_f1)["model_version"]
    expected_stages = [
        (version, PRODUCTION if version == best_version else ARCHIVED)
        for version in (1, 2)
    ]
    assert [(row["model_version"], row["stage"]) for row in versions] == expected_stages
    assert (
        collect_sorted_tuples(
            ModelRegistry(spark, output_dir / "tracking").versions(),
            "model_version",
            "stage",
        )
        == expected_stages
    )
    assert RunLog(spark, output_dir / "tracking").runs().count() == 2
    scored_df = spark.read.parquet(str(output_dir / "result"))
    assert set(collect_sorted_tuples(scored_df, "dataset", "model_version")) == {
        ("score", best_version)
    }


def test_retrain_restarted_after_challenger_promotion_returns_both_versions(
    spark, tmp_path, odd_dir, monkeypatch
):
    monkeypatch.setattr(
        lifecycle,
        "SHALLOW_BOOSTING",
        STANDARD_BOOSTING.with_params(maxIter=1, maxDepth=0),
    )
    monkeypatch.setattr(
        lifecycle, "STANDARD_BOOSTING", STANDARD_BOOSTING.with_params(maxIter=1)
    )
    train_df, test_df = read_datasets(spark, odd_dir, queries.TABLE, "train", "test")
    uninterrupted_result = collect_sorted_tuples(
        lifecycle.retrain(train_df, test_df, tmp_path / "unbroken", "first")
    )
    assert [(row[0], row[-1]) for row in uninterrupted_result] == [
        (1, ARCHIVED),
        (2, PRODUCTION),
    ]

    raise_on_nth_call(monkeypatch, lifecycle, "local_frame", 1)
    with pytest.raises(Stop):
        lifecycle.retrain(train_df, test_df, tmp_path, "first")
    assert (
        collect_sorted_tuples(lifecycle.retrain(train_df, test_df, tmp_path, "first"))
        == uninterrupted_result
    )
    for _ in range(2):
        second_cycle_df = lifecycle.retrain(train_df, test_df, tmp_path, "second")
        assert collect_sorted_tuples(second_cycle_df, "model_version", "stage") == [
            (2, PRODUCTION),
            (3, ARCHIVED),
        ]


def test_empty_training_set_produces_null_predictions_and_drift(
    spark, tmp_path, odd_dir
):
    (unlabelled_df,) = read_datasets(spark, odd_dir, queries.TABLE, "score")
    unlabelled_df.write.parquet(str(tmp_path / "insured_drivers.parquet"))
    predictions = collect_sorted_tuples(
        queries.insurance_predict(spark, tmp_path),
        "model_version",
        "scored",
        "prediction",
    )
    assert predictions == [(None, False, None)] * unlabelled_df.count()
    assert (
        collect_sorted_tuples(queries.insurance_feature_drift(spark, tmp_path), "drift")
        == [(None,)] * 7
    )


@pytest.mark.slow
def test_tied_challenger_does_not_replace_production_version(
    spark, tmp_path, odd_dir, monkeypatch
):
    for config_name in ("SHALLOW_BOOSTING", "STANDARD_BOOSTING"):
        monkeypatch.setattr(
            lifecycle, config_name, STANDARD_BOOSTING.with_params(maxIter=1)
        )
    result_df = lifecycle.retrain(
        *read_datasets(spark, odd_dir, queries.TABLE, "train", "test"),
        tmp_path,
        "weekly",
    )
    assert collect_sorted_tuples(result_df, "model_version", "stage") == [
        (1, PRODUCTION),
        (2, ARCHIVED),
    ]


@pytest.mark.slow
def test_stage_report_describes_saved_pipeline(spark, odd_dir):
    train_rows, _ = load_train_test_split(odd_dir)
    sex_labels, car_class_labels = (
        order_by_frequency(row[name] for row in train_rows)
        for name in ("sex", "car_class")
    )
    history_columns = [
        "driving_experience",
        "speeding_penalties",
        "parking_penalties",
        "total_car_accident",
    ]
    assert collect_sorted_tuples(queries.insurance_stage_report(spark, odd_dir)) == [
        (0, "indexer", ["sex"], "sex_index", sex_labels, None, None, None, None),
        (
            1,
            "indexer",
            ["car_class"],
            "car_class_index",
            car_class_labels,
            None,
            None,
            None,
            None,
        ),
        (
            2,
            "assembler",
            ["age", "sex_index", "car_class_index", *history_columns],
            "features",
            None,
            None,
            None,
            None,
            None,
        ),
        (
            3,
            "classifier",
            ["features"],
            "prediction",
            None,
            "has_car_accident",
            5,
            20,
            16,
        ),
    ]


@pytest.mark.slow
def test_errors_decrease_as_trees_are_added(spark, learnable_dir):
    train_rows, test_rows = load_train_test_split(learnable_dir)
    curve = sorted(queries.insurance_boosting_curve(spark, learnable_dir).collect())
    assert [point[:3] for point in curve] == [
        (num_trees, len(train_rows), len(test_rows)) for num_trees in range(1, 31)
    ]
    assert curve[-1].train_errors < curve[0].train_errors and curve[
        -1
    ].test_errors <= max_allowed_errors(test_rows)
    assert [point for point in curve if point.is_best] == [
        min(curve, key=lambda point: point.test_errors)
    ]


@pytest.mark.slow
def test_predicted_rates_are_calibrated_in_every_segment(spark, learnable_dir):
    _, test_rows = load_train_test_split(learnable_dir)
    segment_sizes = Counter((row["sex"], row["car_class"]) for row in test_rows)
    accident_counts = Counter(
        (row["sex"], row["car_class"]) for row in test_rows if row["has_car_accident"]
    )
    segments = sorted(queries.insurance_segment_risk(spark, learnable_dir).collect())
    assert [row[:4] for row in segments] == [
        (*key, size, accident_counts[key])
        for key, size in sorted(segment_sizes.items())
    ]
    assert all(
        abs(row.predicted_rate - row.observed_rate) <= 0.1 + 2 / math.sqrt(row.drivers)
        for row in segments
    )
    assert sum(
        row.drivers - row.correct_rows for row in segments
    ) <= max_allowed_errors(test_rows)
