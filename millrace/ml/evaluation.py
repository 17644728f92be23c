"""Model metrics as aggregations. Related metrics share one scan, whereas an MLlib evaluator scans once per metric."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, explode, lit, sequence, sqrt

from millrace.ml.task import Task
from millrace.ml.tracking import autologged_run

OUTCOME_SCHEMA = "tp bigint, fp bigint, fn bigint, tn bigint"


def classification_report(
    rows: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall and F1, with ``labelled``, ``predicted`` and ``hits`` (true positive) counts.

    Rows with a null label or prediction are excluded, and undefined metrics default to 0.
    """
    y_true = col(label).cast("double")
    y_pred = col(prediction).cast("double")
    pair_counts = rows.groupBy(
        *by, y_true.alias("truth"), y_pred.alias("guess")
    ).count()
    # Give pairs with a null zero weight: a filter would be pushed down below the model and run inference twice.
    weighted_df = pair_counts.selectExpr(
        "*",
        "if(truth IS NULL OR guess IS NULL, 0, count) AS weight",
        "truth = guess AS hit",
    )
    return (
        weighted_df.unpivot([*by, "weight", "hit"], ["truth", "guess"], "side", "class")
        .groupBy(*by, "class")
        .agg(
            F.expr("sum(if(side = 'truth', weight, 0)) AS labelled"),
            F.expr("sum(if(side = 'guess', weight, 0)) AS predicted"),
            F.expr("sum(if(side = 'truth' AND hit, weight, 0)) AS hits"),
        )
        .filter("labelled + predicted > 0")
        .selectExpr(
            "*",
            "coalesce(try_divide(hits, predicted), 0) AS precision",
            "coalesce(try_divide(hits, labelled), 0) AS recall",
            "2 * hits / (labelled + predicted) AS f1",
        )
    )


def classification_metrics(
    rows: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, error rate, and the :func:`classification_report` metrics weighted by class support.

    ``tp``, ``fp``, ``fn`` and ``tn`` treat class 1 as positive. Returns one row, or one per ``by`` group.
    """
    sum_exprs = {
        "row_count": "labelled",
        "correct_rows": "hits",
        "precision_sum": "labelled * precision",
        "f1_sum": "labelled * f1",
        "tp": "if(class = 1, hits, 0)",
        "fp": "if(class = 1, predicted - hits, 0)",
        "fn": "if(class = 1, labelled - hits, 0)",
    }
    totals = [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in sum_exprs.items()
    ]
    return (
        classification_report(rows, label, prediction, by)
        .groupBy(*by)
        .agg(*totals)
        .selectExpr(
            *by,
            "row_count",
            "correct_rows",
            "try_divide(correct_rows, row_count) AS accuracy",
            "try_divide(row_count - correct_rows, row_count) AS error_rate",
            "try_divide(precision_sum, row_count) AS weighted_precision",
            "try_divide(correct_rows, row_count) AS weighted_recall",
            "try_divide(f1_sum, row_count) AS f1",
            "tp",
            "fp",
            "fn",
            "row_count - tp - fp - fn AS tn",
        )
    )


def threshold_curve(rows: DataFrame, label: str, steps: int = 20) -> DataFrame:
    """Compute metrics at evenly spaced thresholds, predicting positive when ``probability`` exceeds the threshold."""
    bucket = ceil(col("probability") * steps).alias("band")
    bucket_counts = rows.groupBy((col(label) == 1).alias("positive"), bucket).count()
    outcomes = {
        "tp": "positive AND band > step",
        "fp": "NOT positive AND band > step",
        "fn": "positive AND band <= step",
        "tn": "NOT positive AND band <= step",
    }
    return (
        bucket_counts.withColumn("step", explode(sequence(lit(1), lit(steps - 1))))
        .groupBy((col("step") / steps).alias("threshold"))
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in outcomes.items()
            )
        )
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(tp, tp + fn) AS recall",
            "try_divide(fp, fp + tn) AS false_alarm_rate",
        )
    )


def regression_metrics(
    rows: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count`` and ``rmse`` over rows with a non-null label and prediction, optionally per group."""
    error = col(label) - col(prediction)
    return rows.groupBy(*by).agg(
        count(error).alias("row_count"), sqrt(avg(error * error)).alias("rmse")
    )


def task_metrics(
    predictions: DataFrame, task: Task, by: Sequence[str] = ()
) -> DataFrame:
    """Compute classification or regression metrics, depending on the task."""
    metrics_fn = classification_metrics if task.classes else regression_metrics
    return metrics_fn(predictions, task.label, by=by)


def evaluate(predictions: DataFrame, task: Task) -> dict:
    """Return :func:`task_metrics` as a dict and log it to the active autolog run, if any."""
    metrics = task_metrics(predictions, task).first().asDict()
    if run := autologged_run():
        run.log_metrics(metrics)
    return metrics
