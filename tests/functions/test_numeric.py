import math
from statistics import correlation as pearson

import pytest
from pyspark.sql.functions import col

from millrace.functions.numeric import (
    correlation,
    is_finite,
    partial_mean_aggs,
    merged_mean,
)
from tests.support import create_df, collect_sorted_tuples


def test_is_finite_rejects_nan_infinity_and_null(spark):
    df = create_df(
        spark, "x double", [-1e308], [0.0], [math.nan], [math.inf], [-math.inf], [None]
    )
    assert [finite for (finite,) in df.select(is_finite(col("x"))).collect()] == [
        True
    ] * 2 + [False] * 4


def test_correlation_uses_complete_pairs_and_is_null_where_undefined(spark):
    groups = {
        "varied": [(1, 2), (2, 5), (4, 6), (900, None), (None, 900)],
        "constant": [(1, 3), (2, 3), (None, 4)],
        "single": [(1, 2)],
    }
    df = create_df(
        spark,
        "name string, x int, y int",
        *((name, *pair) for name in groups for pair in groups[name])
    )
    actual = dict(
        collect_sorted_tuples(df.groupBy("name").agg(correlation(col("x"), col("y"))))
    )
    assert actual == {
        "varied": pytest.approx(pearson([1, 2, 4], [2, 5, 6])),
        "constant": None,
        "single": None,
    }


def test_merged_mean_weights_groups_by_non_null_count(spark):
    df = create_df(
        spark, "part int, x int", (1, 1), (1, 2), (1, None), (2, 9), (3, None)
    )
    assert df.groupBy("part").agg(*partial_mean_aggs("x")).agg(
        merged_mean("x")
    ).first() == (4.0,)
