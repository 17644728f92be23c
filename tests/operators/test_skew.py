import pytest
from pyspark.sql.functions import col, spark_partition_id

from millrace.operators.skew import MAX_BROADCAST_BYTES, join_summary
from tests.support import count_shuffles, collect_sorted_tuples


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where a third of the rows share a hot key and a third have a null key.

    AQE and automatic broadcast joins are disabled so that Spark does not mask the skew.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 500 END AS key"
    return session.range(3000, numPartitions=16).selectExpr("id", key_expr)


@pytest.mark.parametrize("budget", [0, 1000, MAX_BROADCAST_BYTES])
def test_join_summary_matches_plain_left_join(rows, budget):
    summary_df = rows.filter(col("id") < 900).groupBy("key").count()
    expected_df = rows.join(summary_df, "key", "left")
    assert collect_sorted_tuples(
        join_summary(rows, summary_df, "key", "count", budget)
    ) == collect_sorted_tuples(expected_df, "id", "key", "count")


def test_summary_within_broadcast_limit_avoids_shuffle(rows):
    assert (
        count_shuffles(join_summary(rows, rows.groupBy("key").count(), "key", "count"))
        == 0
    )


def test_hot_and_null_keys_are_spread_across_partitions_above_broadcast_limit(rows):
    joined_df = join_summary(
        rows, rows.groupBy("key").count(), "key", "count", max_broadcast_bytes=1000
    )
    assert count_shuffles(joined_df) == 2
    max_partition_rows = max(
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    )
    assert max_partition_rows < 1000
