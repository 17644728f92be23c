import json
import logging
import math
from collections import Counter
from itertools import product
from statistics import fmean

import numpy as np
import pytest

from millrace.ml.scoring import load_model, model_vocabulary
from millrace.plans.bots import queries, selection
from millrace.plans.bots.models import BOT_TASK
from millrace.sources import schemas
from tests.brute_force import (
    count_majority_baseline_errors,
    order_by_frequency,
    filter_scorable_rows,
    usable,
    weighted_f1,
)
from tests.support import (
    collect_dicts,
    run_sql,
    read_table_rows,
    collect_sorted_tuples,
    write_rows,
)

OUTCOMES = ("tp", "fp", "fn", "tn")
SCORE_THRESHOLD = 0.87


def load_valid_sessions(data_dir):
    return usable(read_table_rows(data_dir, "session_stats"), BOT_TASK)


def approx_one_fifth(count):
    return pytest.approx(count / 5, abs=2 * math.sqrt(count))


@pytest.mark.slow
def test_select_model_saves_most_accurate_of_four_tuned_families(
    spark, tmp_path, learnable_dir
):
    results = collect_dicts(
        selection.select_model(
            spark, f"{learnable_dir}/session_stats.parquet", tmp_path / "model"
        )
    )
    session_count = len(load_valid_sessions(learnable_dir))
    assert len(results) == 4
    for row in results:
        assert (row["usable_rows"], row["test_rows"]) == (
            session_count,
            approx_one_fifth(session_count),
        )
        assert (
            row["accuracy"] == row["correct_rows"] / row["test_rows"] >= SCORE_THRESHOLD
        )
    best = max(results, key=lambda row: row["accuracy"])
    assert [row for row in results if row["is_best"]] == [best]

    saved_model = load_model(tmp_path / "model")
    assert all(
        saved_model.stages[-1].getOrDefault(name) == value
        for name, value in json.loads(best["params"]).items()
    )
    assert list(model_vocabulary(saved_model)) == ["user_type", "platform"]


@pytest.mark.slow
def test_cross_validated_families_are_compared_on_stratified_holdout(
    spark, learnable_dir
):
    results = collect_dicts(queries.bot_model_selection_cv(spark, learnable_dir))
    class_counts = Counter(row["is_bot"] for row in load_valid_sessions(learnable_dir))
    assert [row["family"] for row in results] == ["dt", "rf", "gbt"]
    for row in results:
        assert (row["tp"] + row["fn"], row["tn"] + row["fp"]) == (
            approx_one_fifth(class_counts[1]),
            approx_one_fifth(class_counts[0]),
        )
        assert row["usable_rows"] == class_counts.total()
        assert pytest.approx(weighted_f1(row)) == row["f1"] >= SCORE_THRESHOLD
    assert [row for row in results if row["is_best"]] == [
        max(results, key=lambda row: row["f1"])
    ]


def test_each_tree_param_combination_is_evaluated_on_both_folds(spark, learnable_dir):
    rows = collect_dicts(queries.bot_cv_fold_scores(spark, learnable_dir))
    session_count = len(load_valid_sessions(learnable_dir))
    mean_f1_by_params = {}
    for params in product([2, 5, 10], [10, 20, 40]):
        folds = [row for row in rows if (row["max_depth"], row["max_bins"]) == params]
        assert sorted(row["fold"] for row in folds) == [0, 1]
        assert sum(row[name] for row in folds for name in OUTCOMES) == session_count
        assert [row["mean_f1"] for row in folds] == pytest.approx(
            [fmean(map(weighted_f1, folds))] * 2
        )
        mean_f1_by_params[params] = folds[0]["mean_f1"]
    best_params = max(mean_f1_by_params, key=mean_f1_by_params.get)
    assert [(row["max_depth"], row["max_bins"]) for row in rows if row["is_best"]] == [
        best_params,
        best_params,
    ]
    assert mean_f1_by_params[best_params] >= SCORE_THRESHOLD


@pytest.mark.parametrize("tables", ["learnable_dir", "empty_dir"])
def test_predict_scores_only_complete_sessions_with_known_categories(
    spark, request, caplog, tables
):
    caplog.set_level(logging.INFO, "millrace")
    data_dir = request.getfixturevalue(tables)
    sessions = read_table_rows(data_dir, "session_stats")
    train_rows = load_valid_sessions(data_dir)
    scorable_ids = {
        row["session_id"]
        for row in filter_scorable_rows(sessions, BOT_TASK, train_rows)
    }
    actual = collect_sorted_tuples(queries.bot_predict(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (row["session_id"], row["session_id"] in scorable_ids) for row in sessions
    )
    assert all(
        prediction in ((0, 1) if scored else (None,))
        for _, scored, prediction in actual
    )
    if tables == "learnable_dir":
        predicted_bot_ids = {
            session_id for session_id, _, prediction in actual if prediction
        }
        errors = sum(
            (row["session_id"] in predicted_bot_ids) != row["is_bot"]
            for row in train_rows
        )
        assert errors <= 0.5 * count_majority_baseline_errors(
            row["is_bot"] for row in train_rows
        )
        assert (
            f"{len(predicted_bot_ids)} sessions are predicted to be bots" in caplog.text
        )


def test_daily_traffic_aggregates_predictions(spark, odd_dir):
    predictions = dict(
        collect_sorted_tuples(
            queries.bot_predict(spark, odd_dir), "session_id", "prediction"
        )
    )
    labels = {row["session_id"]: row["is_bot"] for row in load_valid_sessions(odd_dir)}
    expected = {}
    for row in read_table_rows(odd_dir, "session_stats"):
        prediction = predictions[row["session_id"]]
        label = labels.get(row["session_id"])
        counts = [
            1,
            prediction is not None,
            prediction == 1,
            label == 1,
            prediction == label == 1,
            (prediction, label) == (1, 0),
        ]
        group_key = row["started_at"] and row["started_at"].date(), row["platform"]
        expected[group_key] = tuple(np.add(expected.get(group_key, 0), counts))
    traffic = collect_dicts(queries.bot_daily_traffic(spark, odd_dir))
    for row in traffic:
        scored_count = row["scored_sessions"]
        assert row.pop("bot_share") == (
            row["predicted_bots"] / scored_count if scored_count else None
        )
    assert {
        (row.pop("session_date"), row.pop("platform")): tuple(row.values())
        for row in traffic
    } == expected


def test_higher_thresholds_flag_fewer_sessions_in_same_holdout(spark, learnable_dir):
    curve = sorted(queries.bot_threshold_curve(spark, learnable_dir).collect())
    (holdout_size,) = {sum(point[name] for name in OUTCOMES) for point in curve}
    flagged_counts = [point.tp + point.fp for point in curve]
    assert holdout_size == approx_one_fifth(len(load_valid_sessions(learnable_dir)))
    assert (
        flagged_counts == sorted(flagged_counts, reverse=True)
        and flagged_counts[0] > flagged_counts[-1]
    )
    assert curve[9].threshold == 0.5 and weighted_f1(curve[9]) >= SCORE_THRESHOLD


def test_feature_importances_are_ranked_and_sum_to_one(spark, odd_dir):
    ranks, features, importances = zip(
        *collect_sorted_tuples(queries.bot_feature_importance(spark, odd_dir))
    )
    assert (list(ranks), set(features)) == (list(range(1, 8)), set(BOT_TASK.features))
    assert features[0] == "events_per_min"
    assert list(importances) == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)


def test_logistic_fit_reaches_same_minimum_as_newtons_method(spark, learnable_dir):
    sessions = load_valid_sessions(learnable_dir)
    encoders = {
        name: order_by_frequency(row[name] for row in sessions).index
        for name in BOT_TASK.categories
    }
    design_matrix = np.array(
        [
            [1, *(encoders.get(name, float)(row[name]) for name in BOT_TASK.features)]
            for row in sessions
        ]
    )
    labels = np.array([row["is_bot"] for row in sessions])
    l2_penalty = 0.01 * design_matrix.var(axis=0, ddof=1)

    def compute_loss(weights):
        margins = design_matrix @ weights
        return (
            np.mean(np.logaddexp(0, margins) - labels * margins)
            + l2_penalty @ weights**2 / 2
        )

    newton_weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ newton_weights))
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix / len(labels) + np.diag(l2_penalty)
        newton_weights -= np.linalg.solve(
            hessian,
            design_matrix.T @ (probabilities - labels) / len(labels)
            + l2_penalty * newton_weights,
        )

    terms = collect_dicts(queries.bot_logistic_fit(spark, learnable_dir))
    assert [row["term"] for row in terms] == ["intercept", *BOT_TASK.features]
    fitted_loss = compute_loss(np.array([row["coefficient"] for row in terms]))
    assert (terms[0]["objective"], compute_loss(newton_weights)) == pytest.approx(
        (fitted_loss, fitted_loss), rel=1e-6
    )


def test_logistic_fit_returns_null_coefficients_for_single_class(
    spark, tmp_path, odd_dir
):
    bots = [row for row in load_valid_sessions(odd_dir) if row["is_bot"]]
    write_rows(tmp_path / "session_stats.parquet", schemas.SESSION_STATS, bots)
    assert (
        collect_sorted_tuples(queries.bot_logistic_fit(spark, tmp_path).drop("term"))
        == [(None, len(bots), None)] * 8
    )


@pytest.mark.parametrize("tables", ["learnable_dir", "empty_dir"])
def test_each_valid_session_matches_exactly_one_exported_rule_in_reference_engine(
    spark, tmp_path, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sessions = load_valid_sessions(data_dir)
    leaves = collect_dicts(queries.bot_tree_rules(spark, data_dir))
    write_rows(tmp_path / "usable.parquet", schemas.SESSION_STATS, sessions)
    matched_ids, errors = [], 0
    for leaf in leaves:
        matches = run_sql(
            tmp_path, f"SELECT session_id, is_bot FROM usable WHERE {leaf['rule']}"
        ).to_pydict()
        assert (leaf["sessions"], leaf["bots"]) == (
            len(matches["is_bot"]),
            sum(matches["is_bot"]),
        )
        matched_ids += matches["session_id"]
        errors += sum(label != leaf["prediction"] for label in matches["is_bot"])
    assert sorted(matched_ids) == sorted(row["session_id"] for row in sessions)
    if tables == "learnable_dir":
        assert errors <= 0.4 * count_majority_baseline_errors(
            row["is_bot"] for row in sessions
        )
