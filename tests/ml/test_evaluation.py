import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

from millrace.ml.evaluation import (
    classification_metrics,
    regression_metrics,
    threshold_curve,
)
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "label double, prediction double"

# Class 2 is never predicted and class 3 never occurs as a label.
LABEL_PREDICTION_PAIRS = [
    (0, 0),
    (0, 0),
    (0, 1),
    (1, 1),
    (1, 1),
    (1, 1),
    (1, 3),
    (2, 0),
    (2, 1),
]
PAIRS_WITH_NULLS = [(None, 1), (1, None)]


def test_classification_metrics_match_mllib(spark):
    metrics = classification_metrics(
        create_df(spark, SCHEMA, *LABEL_PREDICTION_PAIRS, *PAIRS_WITH_NULLS), "label"
    ).first()
    mllib_names = {
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
    }
    for name in ("accuracy", "f1", *mllib_names):
        evaluator = MulticlassClassificationEvaluator(
            metricName=mllib_names.get(name, name)
        )
        assert metrics[name] == pytest.approx(
            evaluator.evaluate(create_df(spark, SCHEMA, *LABEL_PREDICTION_PAIRS))
        )
    assert (metrics.row_count, metrics.correct_rows, metrics.error_rate) == (
        9,
        5,
        4 / 9,
    )


def test_confusion_matrix_is_computed_per_group(spark):
    rows = [
        ("a", 1, 1),
        *[("a", 0, 1)] * 2,
        *[("a", 1, 0)] * 3,
        *[("a", 0, 0)] * 4,
        ("b", 0, 0),
    ]
    metrics_df = classification_metrics(
        create_df(spark, f"model string, {SCHEMA}", *rows), "label", by=["model"]
    )
    assert collect_sorted_tuples(metrics_df, "model", "tp", "fp", "fn", "tn") == [
        ("a", 1, 2, 3, 4),
        ("b", 0, 0, 0, 1),
    ]


def test_no_valid_rows_gives_zero_counts_and_null_metrics(spark):
    metrics = classification_metrics(
        create_df(spark, SCHEMA, *PAIRS_WITH_NULLS), "label"
    ).first()
    assert (metrics.row_count, metrics.tp, metrics.accuracy, metrics.f1) == (
        0,
        0,
        None,
        None,
    )


def test_prediction_is_positive_only_above_threshold(spark):
    df = create_df(
        spark,
        "label int, probability double",
        (0, 0.0),
        (0, 0.25),
        (0, 0.6),
        (1, 0.26),
        (1, 0.5),
        (1, 0.75),
    )
    assert collect_sorted_tuples(threshold_curve(df, "label", steps=4)) == [
        (0.25, 3, 1, 0, 2, 3 / 4, 1, 1 / 3),
        (0.5, 1, 1, 2, 2, 1 / 2, 1 / 3, 1 / 3),
        (0.75, 0, 0, 3, 3, None, 0, 0),
    ]


def test_rmse_matches_mllib(spark):
    metrics = regression_metrics(
        create_df(spark, SCHEMA, *LABEL_PREDICTION_PAIRS, *PAIRS_WITH_NULLS), "label"
    ).first()
    assert metrics == (
        9,
        pytest.approx(
            RegressionEvaluator().evaluate(
                create_df(spark, SCHEMA, *LABEL_PREDICTION_PAIRS)
            )
        ),
    )
