import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from millrace.ml.evaluation import evaluate
from millrace.ml.scoring import load_model, score_rows
from millrace.ml.tracking import RunLog, autologged_run
from millrace.ml.training import Learner, fit_model
from tests.support import Stop, collect_sorted_tuples


def test_runs_are_appended_with_final_status(spark, tmp_path):
    with pytest.raises(Stop), RunLog(spark, tmp_path).start_run(
        "shapes", "nightly"
    ) as failed_run:
        failed_run.log_params({"depth": 2, "unset": None})
        raise Stop
    run_log = RunLog(spark, tmp_path)
    assert run_log.finished_run("shapes", "nightly") is None
    with run_log.start_run("shapes", "nightly") as finished_run:
        finished_run.log_metrics({"f1": 0.5, "undefined": None})

    assert collect_sorted_tuples(run_log.runs(), "status", "run_id") == [
        ("FAILED", failed_run.run_id),
        ("FINISHED", finished_run.run_id),
    ]
    assert run_log.finished_run("shapes", "nightly").run_id == finished_run.run_id
    assert collect_sorted_tuples(run_log.entries().drop("run_id")) == [
        ("depth", "param", "2", None),
        ("f1", "metric", None, 0.5),
    ]


def test_autolog_records_params_metrics_and_model(spark, tmp_path, samples, task):
    run_log = RunLog(spark, tmp_path)
    with run_log.autolog("shapes", "automatic"):
        model = fit_model(
            samples, task, Learner(DecisionTreeClassifier, {"maxDepth": 2})
        )
        metrics = evaluate(score_rows(model, samples), task)
    assert autologged_run() is None

    run = run_log.finished_run("shapes", "automatic")
    assert run.metrics == {**metrics, "training_rows": 600}
    expected = {
        "stage_0_output": "colour_index",
        "stage_2_maxDepth": "2",
        "stage_2_impurity": "gini",
    }
    assert expected.items() <= run.params.items()
    assert collect_sorted_tuples(
        score_rows(load_model(run.model_path), samples)
    ) == collect_sorted_tuples(score_rows(model, samples))
