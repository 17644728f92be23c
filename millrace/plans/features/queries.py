"""Feature preparation jobs that run on a data directory containing the models' input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.operators.categories import (
    label_counts,
    index_labels,
    with_category_codes,
)
from millrace.operators.splits import random_split, stratified_split
from millrace.plans.bots.models import BOT_TASK
from millrace.plans.credit.models import CLOSURE_TASK
from millrace.plans.insurance.models import ACCIDENT_TASK
from millrace.plans.passengers.survival import SURVIVAL_TASK
from millrace.sources.parquet import read_table

CATEGORY_COLUMNS = {
    "session_stats": BOT_TASK.categories,
    "insured_drivers": ACCIDENT_TASK.categories,
    "credit_records": CLOSURE_TASK.categories,
    "passengers": SURVIVAL_TASK.categories,
    "flowers": ("species",),
}


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a frequency-ordered index for each categorical column used by the models."""
    counts = [
        label_counts(read_table(spark, data_dir, table), columns).select(
            lit(table).alias("source_table"), "*"
        )
        for table, columns in CATEGORY_COLUMNS.items()
    ]
    return index_labels(
        reduce(DataFrame.unionByName, counts), ["source_table", "column_name"]
    )


def session_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build session feature vectors for the bot models, fitting category indices on all sessions."""
    sessions = with_category_codes(
        read_table(spark, data_dir, "session_stats"), BOT_TASK.categories
    )
    return sessions.select(
        "session_id", BOT_TASK.feature_array().alias("features"), "is_bot"
    )


def credit_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build credit feature vectors for the repayment model, fitting category indices on the training set only."""
    credits = read_table(spark, data_dir, "credit_records")
    encoded = with_category_codes(
        credits,
        CLOSURE_TASK.categories,
        learn_from=credits.filter(col("dataset") == "train"),
    )
    return encoded.select(
        "credit_id",
        "dataset",
        "sex_index",
        col("married").cast("int").alias("is_married"),
        CLOSURE_TASK.feature_array().alias("features"),
        "is_credit_closed",
    )


def passengers_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of all passengers."""
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", "survived"
    )
    return random_split(passengers, ["passenger_id"])


def sessions_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80/20 train/test split of the labelled sessions, stratified by ``is_bot``."""
    sessions = read_table(spark, data_dir, "session_stats").select(
        "session_id", "is_bot"
    )
    return stratified_split(sessions, ["session_id"], "is_bot")
