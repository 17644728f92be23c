import math

import pytest
from pyspark.sql.functions import col, corr, count, count_if

from millrace.operators.splits import random_split, stratified_split, uniform_draw
from tests.support import collect_sorted_tuples


def test_split_sizes_are_proportional_to_weights(spark):
    split_df = random_split(
        spark.range(40_000),
        ["id"],
        {"train": 6, "unused": 0, "validation": 3, "test": 1},
    )
    sizes = dict(collect_sorted_tuples(split_df.groupBy("split").count()))
    assert sizes == pytest.approx(
        {"train": 24_000, "validation": 12_000, "test": 4_000}, abs=400
    )


def test_random_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500)
    assert collect_sorted_tuples(random_split(df, ["id"])) == collect_sorted_tuples(
        random_split(df.repartition(3), ["id"])
    )
    assert collect_sorted_tuples(random_split(df, ["id"])) != collect_sorted_tuples(
        random_split(df, ["id"], seed=1)
    )


def test_stratified_split_splits_listed_classes_and_drops_others(spark):
    label_expr = "CASE WHEN id % 50 = 0 THEN 1 WHEN id % 50 = 1 THEN 2 WHEN id % 50 > 2 THEN 0 END AS label"
    split_df = stratified_split(
        spark.range(50_000).selectExpr("id", label_expr), ["id"], "label"
    )
    counts = collect_sorted_tuples(
        split_df.groupBy("label").agg(count("*"), count_if(col("split") == "test"))
    )
    assert [(label, class_size) for label, class_size, _ in counts] == [
        (0, 47_000),
        (1, 1_000),
    ]
    assert all(
        abs(test_size - class_size / 5) <= 2 * math.sqrt(class_size)
        for _, class_size, test_size in counts
    )


def test_uniform_draws_with_different_salts_are_independent(spark):
    draws = [uniform_draw(["id"], 42, salt) for salt in ("split", "validation")]
    assert abs(spark.range(40_000).agg(corr(*draws)).first()[0]) < 0.02


@pytest.mark.parametrize(
    "shares", [{}, {"train": 0, "test": 0}, {"train": 2, "test": -1}]
)
def test_random_split_rejects_invalid_weights(spark, shares):
    with pytest.raises(ValueError):
        random_split(spark.range(1), ["id"], shares)
