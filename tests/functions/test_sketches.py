import pytest
from pyspark.sql.functions import col

from millrace.functions.sketches import (
    QUANTILE_RANK_ERROR,
    distinct_estimate,
    distinct_sketch,
    quantile_estimates,
)
from tests.support import create_df


def estimate_distinct_count(df):
    return df.agg(distinct_estimate(distinct_sketch(col("id"), 13))).first()[0]


@pytest.mark.parametrize("count", [500, 100_000])
def test_distinct_estimate_is_within_tolerance_and_ignores_duplicates_order_and_partitioning(
    spark, count
):
    baseline = estimate_distinct_count(spark.range(count, numPartitions=1))
    assert baseline == pytest.approx(count, rel=0.05)
    assert (
        estimate_distinct_count(
            spark.range(count - 1, -1, -1, 7).union(spark.range(count, numPartitions=3))
        )
        == baseline
    )


def test_distinct_estimate_counts_empty_string_but_not_null(spark):
    assert estimate_distinct_count(create_df(spark, "id string", [""], [None])) == 1
    assert estimate_distinct_count(create_df(spark, "id string", [None])) == 0


def test_quantile_estimates_are_within_rank_error_bound(spark):
    actual = (
        spark.range(200_000, numPartitions=8)
        .agg(*quantile_estimates("id", {"p50": 0.5, "p99": 0.99}))
        .first()
    )
    assert actual == pytest.approx(
        (100_000, 198_000), abs=200_000 * QUANTILE_RANK_ERROR + 1
    )
