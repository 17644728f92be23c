from datetime import date

import pytest
from pyspark.sql.functions import col

from millrace.operators.merging import (
    append_new,
    pending_loads,
    refresh_summary,
    upsert,
)
from millrace.operators.ranking import latest_per_key
from millrace.sources.versioned import VersionedTable
from tests.support import create_df, collect_sorted_tuples

SCHEMA = "id int, region string, revision int"


def newest(rows):
    return latest_per_key(rows, ["id"], ["revision"])


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, tmp_path / "table", SCHEMA, partition_by=col("region")
    )
    versioned_table.commit(
        create_df(
            spark,
            SCHEMA,
            (1, "north", 1),
            (2, "south", 2),
            (3, "west", 1),
            (4, None, 1),
        )
    )
    return versioned_table


def test_upsert_moves_rows_between_partitions_and_skips_unaffected_partitions(
    spark, table
):
    original_west_dir = table.version.folders["west"]
    updates_df = create_df(
        spark, SCHEMA, (1, "east", 2), (2, "east", 1), (4, "east", 2), (5, "south", 1)
    )
    for _ in range(2):
        upsert(table, updates_df, "id", newest)
        expected = [
            (1, "east", 2),
            (2, "south", 2),
            (3, "west", 1),
            (4, "east", 2),
            (5, "south", 1),
        ]
        assert collect_sorted_tuples(table.read()) == expected
    assert table.partitions == {"east", "south", "west"}
    assert table.version.folders["west"] == original_west_dir


@pytest.mark.parametrize(
    ("origin", "added"),
    [(None, [(9, "north")]), ("region", [(1, "east"), (9, "north")])],
)
def test_append_new_skips_existing_keys(spark, table, origin, added):
    incoming_df = create_df(
        spark, SCHEMA, (1, "north", 7), (1, "east", 7), (9, "north", 7)
    )
    append_new(table, incoming_df, "id", origin and incoming_df.select(origin))
    assert (
        collect_sorted_tuples(table.read().filter("revision = 7"), "id", "region")
        == added
    )


def test_loaded_period_is_pending_again_only_after_new_rows_arrive(spark, table):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    feed_df = create_df(spark, "day date, id int", (second_day, 2), (first_day, 1))
    pending = pending_loads(table, feed_df, col("day"), ["id"])
    assert list(pending) == [first_day, second_day]
    table.commit(create_df(spark, SCHEMA), notes=pending[first_day])
    assert list(pending_loads(table, feed_df, col("day"), ["id"])) == [second_day]
    updated_feed_df = feed_df.union(
        create_df(spark, "day date, id int", (first_day, 3))
    )
    assert list(pending_loads(table, updated_feed_df, col("day"), ["id"])) == [
        first_day,
        second_day,
    ]


def test_refresh_summary_recomputes_only_changed_partitions(spark, tmp_path, table):
    summary = VersionedTable(
        spark,
        tmp_path / "summary",
        "region string, count bigint",
        partition_by=col("region"),
    )

    def refresh():
        return refresh_summary(
            summary, table, lambda rows: rows.groupBy("region").count()
        )

    assert refresh() == table.partitions
    upsert(table, create_df(spark, SCHEMA, (1, "south", 2)), "id", newest)
    assert refresh() == {"north", "south"}
    assert refresh() == set()
    assert collect_sorted_tuples(summary.read()) == [
        (None, 1),
        ("south", 2),
        ("west", 1),
    ]
