"""Test that streaming jobs match batch results regardless of arrival order or where they are interrupted."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace.errors import JobError
from millrace.ml.scoring import load_model, score_rows
from millrace.plans.bots.detection import train_forest
from millrace.plans.locations.queries import location_crawl_audit
from millrace.plans.taxi.queries import taxi_rejected_lines
from millrace.sources import schemas
from millrace.sources.parquet import read_table
from millrace.sources.versioned import VersionedTable
from millrace.sql_definitions import load_sql_definition
from millrace.streaming import bots, flights, locations, queries, taxi, users
from tests.support import (
    Stop,
    assert_same_rows,
    count_rows_read,
    run_sql,
    read_table_rows,
    collect_sorted_tuples,
    write_rows,
)


@pytest.fixture
def land(tmp_path, odd_dir):
    """Provide a helper that splits a table into three parts, writes the selected ones and returns the landing directory."""

    def write_parts(table_name: str, *parts: int) -> Path:
        arrow_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        (tmp_path / "landing").mkdir(exist_ok=True)
        for part in parts:
            pq.write_table(arrow_table[part::3], tmp_path / f"landing/{part}.parquet")
        return tmp_path / "landing"

    return write_parts


@pytest.fixture
def follow_with_stops(spark, tmp_path, odd_dir, land, monkeypatch):
    """Provide a helper that streams one file per batch, fails right after two chosen commits and checks the final result."""
    original_commit = VersionedTable.commit
    commits = []

    def run_with_restarts(
        query, job, table_name: str, *extra_inputs: str, stops: tuple[int, int] = (2, 3)
    ) -> None:
        def commit_with_injected_failure(*args, **kwargs):
            commits.append(original_commit(*args, **kwargs))
            if len(commits) in stops:
                raise Stop

        def run_stream(*parts: int):
            return job(
                spark,
                land(table_name, *parts),
                *extra_inputs,
                output_dir=tmp_path,
                files_per_batch=1,
            )

        monkeypatch.setattr(VersionedTable, "commit", commit_with_injected_failure)
        for new_parts in ([0, 1], []):
            with pytest.raises(StreamingQueryException, match="Stop"):
                run_stream(*new_parts)
        assert_same_rows(run_stream(2), run_sql(odd_dir, load_sql_definition(query)))

    return run_with_restarts


def test_tips_and_rejected_lines_match_batch_after_restarts(
    spark, tmp_path, odd_dir, follow_with_stops
):
    follow_with_stops(queries.stream_taxi_tips, taxi.follow_tips, "taxi_lines")
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert_same_rows(
        rejects_df, run_sql(odd_dir, load_sql_definition(taxi_rejected_lines))
    )


@pytest.mark.parametrize("stops", [(1, 3), (3, 7)])
def test_carrier_dashboard_matches_batch_after_restarts(
    odd_dir, follow_with_stops, stops
):
    job = flights.follow_carrier_dashboard
    airlines_path = f"{odd_dir}/airlines.parquet"
    follow_with_stops(
        queries.stream_carrier_dashboard, job, "flights", airlines_path, stops=stops
    )


def test_delay_windows_match_batch_and_quarantine_late_and_undated_rows(
    spark, tmp_path, odd_dir, follow_with_stops
):
    long_watermark_job = partial(flights.follow_airport_delays, disorder_days=4_000_000)
    follow_with_stops(
        queries.stream_airport_delay_windows, long_watermark_job, "flights"
    )
    timestamps = [
        (row["scheduled_departure"], row["loaded_at"])
        for row in read_table_rows(odd_dir, "flights")
    ]
    lags = [loaded_at - departure for departure, loaded_at in timestamps if departure]
    expected = [
        ("late", sum(lag > timedelta(hours=48) for lag in lags)),
        ("undated", len(timestamps) - len(lags)),
    ]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "set_aside")).groupBy("reason").count()
        )
        == expected
    )


def test_watermark_keeps_in_order_rows_and_raises_on_dropped_rows(spark, tmp_path):
    def run_stream(*reports):
        rows = [
            {
                "flight_id": flight_id,
                "scheduled_departure": timestamp,
                "loaded_at": timestamp,
            }
            for flight_id, timestamp in reports
        ]
        write_rows(
            tmp_path / f"landing/{reports[-1][0]}.parquet", schemas.FLIGHTS, rows
        )
        return collect_sorted_tuples(
            flights.follow_airport_delays(
                spark, tmp_path / "landing", tmp_path, disorder_days=0
            ),
            "reports",
        )

    # The first timestamp falls in a DST gap in the session time zone and resolves to the second.
    in_dst_gap = datetime(2023, 3, 12, 2, 30)
    after_dst_gap = datetime(2023, 3, 12, 3, 30)
    assert run_stream(
        (1, datetime(1900, 1, 1)), (2, in_dst_gap), (2, after_dst_gap)
    ) == [(1,), (2,)]
    assert run_stream((2, after_dst_gap), (3, after_dst_gap)) == [(1,), (3,)]
    assert run_stream((3, after_dst_gap), (4, after_dst_gap)) == [(1,), (4,)]
    with pytest.raises(JobError, match="1 rows came too far out of order"):
        run_stream((5, in_dst_gap))


@pytest.mark.parametrize(
    "job",
    [
        flights.follow_carrier_dashboard,
        flights.follow_airport_delays,
        users.follow_user_quality,
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, odd_dir, job):
    extra_inputs = (
        [f"{odd_dir}/airlines.parquet"]
        if job is flights.follow_carrier_dashboard
        else []
    )
    schema = schemas.SHOP_USERS if job is users.follow_user_quality else schemas.FLIGHTS
    rows_read = []
    for month in range(1, 5):
        timestamps = dict.fromkeys(
            ["scheduled_departure", "loaded_at"], datetime(2023, month, 1)
        )
        rows = [
            {"flight_id": 1000 * month + i, "id": 10 * i + month, **timestamps}
            for i in range(1000)
        ]
        landing_dir = Path(
            write_rows(tmp_path / f"landing/{month}.parquet", schema, rows)
        ).parent
        rows_read.append(
            count_rows_read(
                spark, partial(job, spark, landing_dir, *extra_inputs, tmp_path)
            )
        )
    assert 1000 <= rows_read[-1] < rows_read[1] + 100


def test_location_catalog_and_unreadable_responses_match_batch_after_restarts(
    spark, tmp_path, odd_dir, follow_with_stops
):
    follow_with_stops(
        queries.stream_location_upsert, locations.follow_locations, "location_pages"
    )
    audit = run_sql(odd_dir, load_sql_definition(location_crawl_audit)).to_pydict()
    assert spark.read.parquet(str(tmp_path / "unreadable")).count() == sum(
        audit["failed"] + audit["broken"]
    )
    assert set(
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "rejects")), "name")
    ) == {("x" * 101,)}


def test_user_quality_matches_batch_after_restarts(follow_with_stops):
    follow_with_stops(
        queries.stream_users_quality,
        users.follow_user_quality,
        "shop_users",
        stops=(1, 2),
    )


def test_streaming_predictions_match_batch(spark, tmp_path, odd_dir, land):
    train_forest(spark, f"{odd_dir}/session_stats.parquet", tmp_path / "model")
    for new_parts in ([2, 0], [], [1]):
        streamed_df = bots.follow_sessions(
            spark, land("session_stats", *new_parts), tmp_path / "model", tmp_path, 1
        )
    batch_df = score_rows(
        load_model(tmp_path / "model"), read_table(spark, odd_dir, "session_stats")
    )
    assert collect_sorted_tuples(streamed_df) == collect_sorted_tuples(
        batch_df, *streamed_df.columns
    )
    assert collect_sorted_tuples(streamed_df) == collect_sorted_tuples(
        queries.stream_bot_scoring(spark, odd_dir)
    )
