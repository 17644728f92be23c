"""Hyperparameter search for the repayment random forest, tracked by autologging and reported from the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from millrace.ml import search
from millrace.ml.evaluation import evaluate
from millrace.ml.scoring import score_labelled
from millrace.ml.tracking import RunLog
from millrace.ml.training import build_training_set
from millrace.plans.credit.models import CLOSURE_FOREST_FAMILY, CLOSURE_TASK
from millrace.sources.parquet import read_parquet


def tune_with_autologging(train_df: DataFrame, tracking_dir: str) -> DataFrame:
    """Tune the repayment model and return one row per logged run, or an empty DataFrame if no rows are usable.

    Trial 0 is the parent run and includes the training accuracy of its reloaded model.
    """
    run_log = RunLog(train_df.sparkSession, tracking_dir)
    parent_run_id = None
    accuracy = None
    if not CLOSURE_TASK.usable(train_df).isEmpty():
        folds = search.validation_fold(CLOSURE_TASK)
        with run_log.autolog(CLOSURE_FOREST_FAMILY.name) as run:
            search.tune(
                build_training_set(train_df, CLOSURE_TASK),
                [CLOSURE_FOREST_FAMILY],
                folds,
                "accuracy",
            )
        parent_run_id = run.run_id
        accuracy = evaluate(
            score_labelled(run_log.load_model(parent_run_id), train_df, CLOSURE_TASK),
            CLOSURE_TASK,
        )["accuracy"]

    params = col("params")
    metrics = col("metrics")
    is_parent_run = col("run_id") == parent_run_id
    runs = run_log.runs().filter(
        is_parent_run | (params["parent_run_id"] == parent_run_id)
    )
    return runs.select(
        coalesce(params["trial"].cast("int"), lit(0)).alias("trial"),
        "run_id",
        params["parent_run_id"].alias("parent_run_id"),
        metrics["training_rows"].cast("bigint").alias("usable_rows"),
        *(
            params[name].cast("int").alias(name)
            for name in ("num_trees", "max_depth", "max_bins")
        ),
        metrics["validation_accuracy"].alias("validation_accuracy"),
        when(is_parent_run, lit(accuracy).cast("double")).alias("model_accuracy"),
    )


def log_closure_search(
    spark: SparkSession, train_path: str, tracking_dir: str
) -> DataFrame:
    """Tune the repayment model, logging each trial as a child run and the best model under the parent run."""
    return tune_with_autologging(
        read_parquet(spark, train_path, CLOSURE_TASK.columns), tracking_dir
    )
