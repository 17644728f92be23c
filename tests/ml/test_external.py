import json
import math

import pytest
from pyspark import cloudpickle

from millrace.errors import JobError
from millrace.ml import external
from tests.support import create_df, get_physical_plan, collect_sorted_tuples

TREE = {"feature": 1, "threshold": 2.0, "at_most": {"class": 0}, "above": {"class": 5}}
EXPECTED = [(1, 0.0), (2, 5.0), (3, None), (4, None)]


@pytest.fixture
def rows(spark):
    return create_df(
        spark,
        "id int, a double, b double",
        (1, 2.0, 9.0),
        (2, 2.1, 0.0),
        (3, 1.0, None),
        (4, math.inf, 1.0),
    )


def score_with_model_file(df, model_path):
    return df.select(
        "id", external.model_file_prediction(df.sparkSession, model_path, ["b", "a"])
    )


def test_json_tree_uses_given_feature_order_without_python_udf(tmp_path, rows):
    (tmp_path / "tree.json").write_text(json.dumps(TREE))
    scored_df = score_with_model_file(rows, tmp_path / "tree.json")
    assert "Python" not in get_physical_plan(scored_df)
    assert collect_sorted_tuples(scored_df) == EXPECTED


def test_pickled_model_receives_only_rows_with_finite_features(tmp_path, rows):
    class ThresholdModel:
        def predict(self, inputs):
            assert list(inputs.columns) == ["b", "a"] and inputs.map(math.isfinite).all(
                axis=None
            )
            return (inputs["a"] > 2).to_numpy() * 5

    (tmp_path / "model.pkl").write_bytes(cloudpickle.dumps(ThresholdModel()))
    for input_df in (rows, rows.coalesce(1)):
        assert (
            collect_sorted_tuples(
                score_with_model_file(input_df, tmp_path / "model.pkl")
            )
            == EXPECTED
        )


def test_rejects_model_that_is_missing_or_too_large_to_broadcast(
    tmp_path, rows, monkeypatch
):
    with pytest.raises(JobError, match="no file"):
        score_with_model_file(rows, tmp_path / "tree.json")
    (tmp_path / "tree.json").write_text(json.dumps(TREE))
    monkeypatch.setattr(external, "MAX_MODEL_BYTES", 10)
    with pytest.raises(JobError, match="larger than"):
        score_with_model_file(rows, tmp_path / "tree.json")
