"""Accident model diagnostics: input validation, learning curve and calibration."""

from collections import Counter

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from millrace.ml.nested import with_staged_predictions
from millrace.ml.scoring import can_score, score_labelled
from millrace.ml.task import Task
from millrace.ml.training import fit_model
from millrace.plans.insurance.models import ACCIDENT_TASK, SHALLOW_BOOSTING
from millrace.sources.local import local_frame
from millrace.sources.workspace import checkpoint

CURVE_SCHEMA = "round int, train_rows bigint, test_rows bigint, train_errors bigint, test_errors bigint, is_best boolean"


def check_feature_coverage(df: DataFrame, task: Task = ACCIDENT_TASK) -> DataFrame:
    """Count nulls and values not covered by the ``train`` dataset, per dataset and feature.

    A categorical value is covered if it appears in the training data, and a numeric value if it is within the training
    range. The input is scanned once to compute value counts, which all later steps reuse.
    """
    feature_structs = [
        struct(
            lit(name).alias("column_name"),
            (col(name) if name in task.categories else lit(None))
            .cast("string")
            .alias("category"),
            (lit(None) if name in task.categories else col(name))
            .cast("double")
            .alias("number"),
        )
        for name in task.features
    ]
    unpivoted_df = df.select("dataset", inline(array(*feature_structs)))
    counts_df = checkpoint(
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .withColumn("slot", struct("column_name", "category"))
    )

    number = col("number")
    is_null = col("category").isNull() & col("number").isNull()
    train_coverage_df = (
        counts_df.filter((col("dataset") == "train") & ~is_null)
        .groupBy("slot")
        .agg(
            lit(True).alias("in_training"),
            F.min(number).alias("least"),
            F.max(number).alias("greatest"),
        )
    )
    is_unseen = ~is_null & (
        col("in_training").isNull() | ~number.between(col("least"), col("greatest"))
    )
    return (
        counts_df.join(train_coverage_df, "slot", "left")
        .groupBy("dataset", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            F.sum(when(is_unseen, col("count")).otherwise(0)).alias("unseen_count"),
        )
        .withColumn("passed", (col("null_count") == 0) & (col("unseen_count") == 0))
    )


def compute_boosting_curve(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Count training and test errors after each boosting iteration, using one fit and one pass over distinct rows."""
    model = fit_model(train_df, ACCIDENT_TASK, SHALLOW_BOOSTING)
    *encoders, booster = model.stages
    combined_df = train_df.withColumn("part", lit("train")).unionByName(
        test_df.withColumn("part", lit("test"))
    )
    distinct_df = (
        ACCIDENT_TASK.usable(combined_df)
        .groupBy("part", *ACCIDENT_TASK.features, ACCIDENT_TASK.label)
        .count()
    )
    features_df = (
        PipelineModel(encoders).transform(distinct_df).filter(can_score(model))
    )

    stages = {
        f"after_{num_trees}": num_trees
        for num_trees in range(1, booster.getNumTrees + 1)
    }
    error_aggs = [
        expr(f"sum(count * int({stage} != {ACCIDENT_TASK.label})) AS {stage}")
        for stage in stages
    ]
    totals_by_split = {"train": Counter(), "test": Counter()}
    predictions_df = with_staged_predictions(booster, features_df, stages)
    for split, *counts in (
        predictions_df.groupBy("part").agg(F.sum("count"), *error_aggs).collect()
    ):
        totals_by_split[split].update(dict(zip(["rows", *stages], counts)))

    best_stage = min(stages, key=lambda stage: totals_by_split["test"][stage])
    points = [
        {
            "round": num_trees,
            **{
                f"{split}_rows": totals["rows"]
                for split, totals in totals_by_split.items()
            },
            **{
                f"{split}_errors": totals[stage]
                for split, totals in totals_by_split.items()
            },
            "is_best": stage == best_stage,
        }
        for stage, num_trees in stages.items()
    ]
    return local_frame(train_df.sparkSession, points, CURVE_SCHEMA)


def compute_segment_risk(model: PipelineModel | None, test_df: DataFrame) -> DataFrame:
    """Compute observed and predicted accident rates and model accuracy by sex and car class."""
    label = col(ACCIDENT_TASK.label)
    correct_count = count_if(col("prediction") == label)
    return (
        score_labelled(model, test_df, ACCIDENT_TASK, probability=True)
        .groupBy(*ACCIDENT_TASK.categories)
        .agg(
            count("*").alias("drivers"),
            count_if(label == 1).alias("accidents"),
            avg(label).alias("observed_rate"),
            avg("probability").alias("predicted_rate"),
            correct_count.alias("correct_rows"),
            (correct_count / count("*")).alias("accuracy"),
        )
    )
