import math
from collections import Counter

import pytest

from millrace.ml.registry import ModelRegistry
from millrace.ml.tracking import RunLog
from millrace.plans.passengers import queries, survival
from millrace.plans.passengers.survival import SURVIVAL_TASK
from tests.brute_force import count_majority_baseline_errors, usable, weighted_f1
from tests.support import read_table_rows, collect_sorted_tuples

OUTCOME_NAMES = {(1, 1): "tp", (0, 1): "fp", (1, 0): "fn", (0, 0): "tn"}


def test_random_forest_is_evaluated_on_holdout_then_logged_and_registered(
    spark, tmp_path, learnable_dir
):
    passengers = usable(read_table_rows(learnable_dir, "passengers"), SURVIVAL_TASK)
    result_rows = sorted(
        survival.fit_survival_model(
            spark, f"{learnable_dir}/passengers.parquet", tmp_path
        ).collect()
    )
    assert [row[:2] for row in result_rows] == sorted(
        (row["passenger_id"], row["survived"]) for row in passengers
    )

    test_rows = [
        row for row in result_rows if row.split == "test" and row.prediction is not None
    ]
    confusion_counts = Counter(
        OUTCOME_NAMES[row.survived, row.prediction] for row in test_rows
    )
    error_count = confusion_counts["fp"] + confusion_counts["fn"]
    ((accuracy, f1),) = {(row.accuracy, row.f1) for row in result_rows}
    assert abs(len(test_rows) - len(result_rows) / 5) <= 2 * math.sqrt(len(result_rows))
    assert (accuracy, f1) == pytest.approx(
        (1 - error_count / len(test_rows), weighted_f1(confusion_counts))
    )
    assert error_count <= 0.7 * count_majority_baseline_errors(
        row.survived for row in test_rows
    )

    (run,) = RunLog(spark, tmp_path).runs().collect()
    expected_params = {
        "max_depth": "5",
        "max_bins": "32",
        "min_info_gain": "0.0",
        "stage_2_type": "VectorAssembler",
    }
    assert (
        run.metrics == {"accuracy": accuracy, "f1": f1}
        and expected_params.items() <= run.params.items()
    )
    assert collect_sorted_tuples(
        ModelRegistry(spark, tmp_path).versions(), "model_version", "model_path"
    ) == [(1, run.model_path)]


def test_autolog_records_params_metrics_and_model(spark, odd_dir):
    entries = {
        row.name: row
        for row in queries.passenger_survival_autolog(spark, odd_dir).collect()
    }
    assert entries["stage_3_numTrees"].text_value == "20"
    assert 0.5 < entries["f1"].metric_value <= 1
    assert entries["model"].kind == "artifact"


def test_empty_input_returns_no_rows_and_registers_no_model(spark, tmp_path, empty_dir):
    assert survival.fit_survival_model(
        spark, f"{empty_dir}/passengers.parquet", tmp_path
    ).isEmpty()
    assert ModelRegistry(spark, tmp_path).versions().isEmpty()
