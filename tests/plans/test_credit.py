import math
from itertools import product
from statistics import fmean
from unittest.mock import patch

import pytest

from millrace.errors import NothingToLearnError
from millrace.ml.training import TrainingSet
from millrace.plans.credit import models, offers, queries
from millrace.plans.credit.models import AMOUNT_TASK, CLOSURE_TASK
from millrace.sources.parquet import read_datasets
from tests.brute_force import (
    area_under_roc,
    count_majority_baseline_errors,
    rmse,
    filter_scorable_rows,
    usable,
)
from tests.support import read_table_rows, collect_sorted_tuples


def load_train_test_split(data_dir, task):
    credit_records = read_table_rows(data_dir, "credit_records")
    train_rows = usable(credit_records, task, "train")
    test_rows = filter_scorable_rows(
        usable(credit_records, task, "test"), task, train_rows
    )
    return train_rows, sorted((row["credit_id"], row[task.label]) for row in test_rows)


@pytest.mark.slow
def test_closure_model_predicts_every_scorable_test_row(spark, learnable_dir):
    _, test_rows = load_train_test_split(learnable_dir, CLOSURE_TASK)
    actual = collect_sorted_tuples(queries.credit_closure_fit(spark, learnable_dir))
    errors = sum(label != prediction for _, label, prediction, *_ in actual)
    ((max_depth, max_bins, accuracy),) = {row[3:] for row in actual}
    assert [row[:2] for row in actual] == test_rows
    assert (
        2 <= max_depth <= 5
        and 2 <= max_bins <= 4
        and accuracy == pytest.approx(1 - errors / len(test_rows))
    )
    assert errors <= 0.75 * count_majority_baseline_errors(
        label for _, label in test_rows
    )


@pytest.mark.slow
def test_amount_model_outperforms_mean_baseline(spark, learnable_dir):
    train_rows, test_rows = load_train_test_split(learnable_dir, AMOUNT_TASK)
    train_mean = fmean(row["credit_amount"] for row in train_rows)
    actual = collect_sorted_tuples(queries.credit_amount_fit(spark, learnable_dir))
    ((max_depth, max_bins, test_rmse),) = {row[3:] for row in actual}
    assert [row[:2] for row in actual] == test_rows
    assert (
        5 <= max_depth <= 9
        and 4 <= max_bins <= 7
        and test_rmse == pytest.approx(rmse(row[1:3] for row in actual))
    )
    assert test_rmse <= 0.7 * rmse((amount, train_mean) for _, amount in test_rows)


def test_grid_search_fits_and_evaluates_all_params_on_same_split(spark, learnable_dir):
    train_size = len(load_train_test_split(learnable_dir, CLOSURE_TASK)[0])
    with patch.object(
        TrainingSet, "fit", autospec=True, side_effect=TrainingSet.fit
    ) as fit_spy:
        grid = sorted(queries.credit_grid_scores(spark, learnable_dir).collect())
    assert len(fit_spy.call_args_list) == 12
    best = max(grid, key=lambda row: row.accuracy)
    assert [row[:2] for row in grid] == list(product([2, 3, 4, 5], [2, 3, 4]))
    assert {(row.usable_rows, row.validation_rows) for row in grid} == {
        (train_size, best.validation_rows)
    }
    assert abs(best.validation_rows - train_size / 5) <= 2 * math.sqrt(train_size)
    assert [row for row in grid if row.is_best] == [best]
    assert best.correct_rows / best.validation_rows == best.accuracy >= 0.72


def test_empty_training_set_produces_no_predictions_or_saved_model(
    spark, tmp_path, empty_dir, odd_dir
):
    assert collect_sorted_tuples(queries.credit_amount_fit(spark, empty_dir)) == []
    input_paths = (
        f"{empty_dir}/credit_records.parquet",
        f"{odd_dir}/credit_records.parquet",
    )
    with pytest.raises(NothingToLearnError):
        models.train_closure_model(spark, *input_paths, tmp_path / "model")
    assert not (tmp_path / "model").exists()


def test_autolog_records_each_trial_under_parent_run(spark, learnable_dir, empty_dir):
    train_size = len(load_train_test_split(learnable_dir, CLOSURE_TASK)[0])
    parent_run, *trials = runs = sorted(
        queries.credit_search_autolog(spark, learnable_dir).collect()
    )
    assert [run.trial for run in runs] == list(range(13)) and len(
        {run.run_id for run in runs}
    ) == 13
    param_grid = product([2, 3, 4, 5], [2, 3, 4])
    assert [trial[2:7] for trial in trials] == [
        (parent_run.run_id, train_size, 20, *params) for params in param_grid
    ]
    assert parent_run[2:8] == (
        None,
        *max(trials, key=lambda trial: trial.validation_accuracy)[3:8],
    )
    assert min(parent_run[7:]) >= 0.72 and {
        trial.model_accuracy for trial in trials
    } == {None}
    assert queries.credit_search_autolog(spark, empty_dir).isEmpty()


def test_offers_predict_amount_and_closure_without_label_leakage(
    spark, tmp_path, medium_dir, monkeypatch
):
    monkeypatch.setattr(queries, "run_folder", lambda *_: str(tmp_path))
    actual = collect_sorted_tuples(queries.credit_offer_scoring(spark, medium_dir))
    offers_by_id = {
        credit_id: predictions for credit_id, scored, *predictions in actual if scored
    }
    credit_records = read_table_rows(medium_dir, "credit_records")
    train_mean = fmean(
        row["credit_amount"] for row in usable(credit_records, CLOSURE_TASK, "train")
    )
    test_offers = [
        (row, *offers_by_id[row["credit_id"]])
        for row in usable(credit_records, CLOSURE_TASK, "test")
    ]
    amount_pairs = [(row["credit_amount"], amount) for row, amount, _ in test_offers]
    assert rmse(amount_pairs) <= 0.7 * rmse(
        (amount, train_mean) for amount, _ in amount_pairs
    )
    assert (
        area_under_roc(
            [
                (row["is_credit_closed"], probability)
                for row, _, probability in test_offers
            ]
        )
        >= 0.8
    )
    assert {row[2:] for row in actual if not row[1]} == {(None, None)}

    (applicants_df,) = read_datasets(spark, medium_dir, queries.TABLE, "test")
    applicants_df.drop("credit_amount", "is_credit_closed").write.parquet(
        str(tmp_path / "applicants")
    )
    paths = (
        tmp_path / name
        for name in ("applicants", "amount_model", "closure_model", "offers")
    )
    assert collect_sorted_tuples(offers.publish_offers(spark, *paths)) == actual
