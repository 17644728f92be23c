import json
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from millrace.errors import EmptyInputError, MissingColumnsError
from millrace.plans.flights import (
    delay_model,
    feed_checks,
    operations,
    publishing,
    queries,
    reports,
    store,
)
from millrace.sources import schemas
from millrace.sources.files import StoragePath
from millrace.sources.parquet import read_table, read_tables, get_table_paths
from millrace.sources.versioned import VersionedTable, read_versioned
from millrace.sql_definitions import load_sql_definition
from tests.brute_force import area_under_roc, solve_page_rank
from tests.support import (
    Stop,
    assert_same_rows,
    data_files,
    create_df,
    has_group_limit_before_shuffle,
    get_physical_plan,
    run_sql,
    count_shuffles,
    get_shuffled_columns,
    raise_on_nth_call,
    read_table_rows,
    collect_sorted_tuples,
    write_rows,
)


def make_flight(flight_id: int, month: int, loaded_in: int, **fields) -> dict:
    timestamps = {
        "scheduled_departure": datetime(2023, month, 5),
        "loaded_at": datetime(2023, loaded_in, 6),
    }
    return {"flight_id": flight_id, "airline": "AA", **timestamps, **fields}


@pytest.fixture
def inputs(odd_dir):
    return get_table_paths(odd_dir, *queries.ALL_TABLES)


def test_reports_use_predicate_pushdown_column_pruning_and_top_k(spark, small_dir):
    long_delay_plan = get_physical_plan(
        reports.long_delay_stats(read_table(spark, small_dir, "flights"))
    )
    assert "GreaterThan(departure_delay,1000)" in long_delay_plan
    assert (
        "ReadSchema: struct<day_of_week:int,origin_airport:string,departure_delay:int>"
        in long_delay_plan
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        reports.top_routes(read_table(spark, small_dir, "flights"))
    )


def test_flight_dashboard_avoids_shuffle(spark, small_dir):
    assert (
        count_shuffles(
            reports.flight_dashboard(
                *read_tables(spark, small_dir, *queries.ALL_TABLES)
            )
        )
        == 0
    )


def test_utilization_drops_time_of_day_and_flags_before_shuffle(spark, small_dir):
    utilization_df = queries.aircraft_utilization(spark, small_dir)
    dedup_shuffle_columns, _ = get_shuffled_columns(utilization_df)
    assert set(dedup_shuffle_columns) == {
        "flight_id",
        "loaded_at",
        "tail_number",
        "day",
        "air_minutes",
        "miles",
    }
    assert dedup_shuffle_columns["day"] == "date"
    assert has_group_limit_before_shuffle(utilization_df)


def test_utilization_counts_only_latest_versions_even_with_nulls(spark, tmp_path):
    base_fields = {
        "tail_number": "N1",
        "air_time": 10,
        "distance": 100,
        "diverted": 0,
        "cancelled": 0,
    }
    corrections = [
        *({name: None} for name in [*base_fields, "scheduled_departure"]),
        {"scheduled_departure": datetime(2023, 1, 31, 23, 59, 59), "air_time": -3},
        {
            "scheduled_departure": datetime(2023, 2, 1),
            "air_time": None,
            "distance": None,
        },
        {"tail_number": "", "cancelled": 1},
    ]
    feed = [
        make_flight(None, 3, 3, **base_fields),
        make_flight(None, 4, 4, **base_fields),
        make_flight(0, 5, 5, **base_fields, loaded_at=None),
    ]
    for flight_id, correction in enumerate(corrections):
        feed += [
            make_flight(flight_id, 1, 1, **base_fields),
            *[make_flight(flight_id, 1, 2, **base_fields | correction)] * 2,
        ]
    write_rows(tmp_path / "flights.parquet", schemas.FLIGHTS, feed)
    assert collect_sorted_tuples(queries.aircraft_utilization(spark, tmp_path)) == [
        ("", "2023-01", 1, 0, 0, 0, 0),
        ("N1", "2023-01", 5, 3, 7, 200, 2),
        ("N1", "2023-02", 1, 1, 0, 0, 1),
        ("N1", "2023-04", 1, 1, 10, 100, 1),
    ]


def test_route_map_shuffles_flight_codes_as_single_string(spark, small_dir):
    routes_df = queries.route_map(spark, small_dir)
    assert set(get_shuffled_columns(routes_df)[0]) == {
        "flight_id",
        "loaded_at",
        "codes",
        "air_time",
    }
    assert has_group_limit_before_shuffle(routes_df)


def test_route_map_avoids_code_collisions_and_applies_corrections(spark, tmp_path):
    def make_leg(flight_id, origin, destination, airline, air_time=None, loaded_in=1):
        route = {"origin_airport": origin, "destination_airport": destination}
        return make_flight(
            flight_id, 1, loaded_in, **route, airline=airline, air_time=air_time
        )

    # These codes are synthetic edge cases, not real IATA codes.
    airports = [(code, 1.0, None) for code in ("A", "C", "A|B", "B|C", "")]
    feed = [
        *[make_leg(1, "A|B", "C", "^b", 10)] * 2,
        make_leg(2, "A|B", "C", "|", 20),
        make_leg(3, "A", "B|C", None),
        make_leg(4, "", "A", ""),
        make_leg(5, "", "A", None, 30),
        make_leg(6, None, "A", "X"),
        make_leg(7, "A ", "c", "X"),
        make_leg(8, "A", "C", "X"),
        make_leg(8, "A", None, "X", loaded_in=2),
        make_leg(None, "A", "C", "X"),
        make_leg(None, "C", "A", "|", loaded_in=2),
        make_leg(9, "C", "A", "a"),
    ]
    flights_df = spark.read.parquet(
        write_rows(tmp_path / "flights.parquet", schemas.FLIGHTS, feed)
    )
    routes_df = operations.build_route_map(
        flights_df,
        create_df(
            spark, "iata_code string, latitude double, longitude double", *airports
        ),
    )
    assert [row[:2] + row[6:] for row in collect_sorted_tuples(routes_df)] == [
        ("", "A", 2, 1, "", 30.0),
        ("A", "B|C", 1, 0, None, None),
        ("A|B", "C", 2, 2, "^b", 15.0),
        ("C", "A", 2, 2, "a", None),
    ]


def test_carrier_dashboard_accepts_uppercase_columns_and_does_not_overwrite_output(
    spark, tmp_path, odd_dir
):
    for table in ("flights", "airlines"):
        df = read_table(spark, odd_dir, table)
        df.toDF(*map(str.upper, df.columns)).write.parquet(str(tmp_path / table))
    paths = [tmp_path / name for name in ("flights", "airlines", "result")]
    published_df = publishing.publish_carrier_dashboard(spark, *paths)
    (output_file,) = data_files(tmp_path / "result")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        publishing.publish_carrier_dashboard(spark, *paths)
    assert output_file.exists()
    assert_same_rows(
        published_df, run_sql(odd_dir, load_sql_definition(queries.carrier_dashboard))
    )


def test_nothing_is_published_if_any_input_lacks_a_column(spark, tmp_path, inputs):
    airports_path = write_rows(
        tmp_path / "airports.parquet", "iata_code string, airport string", []
    )
    with pytest.raises(MissingColumnsError, match="country"):
        publishing.publish_all_reports(
            spark, *inputs[:2], airports_path, tmp_path / "reports"
        )
    assert not (tmp_path / "reports").exists()


def test_restarted_run_recomputes_only_incomplete_report(
    spark, tmp_path, odd_dir, inputs, monkeypatch
):
    raise_on_nth_call(monkeypatch, StoragePath, "publish", 3)
    with pytest.raises(Stop):
        publishing.publish_all_reports(spark, *inputs, tmp_path)
    completed_dirs = [
        marker.parent for marker in tmp_path.glob(f"*/{publishing.COMPLETION_MARKER}")
    ]
    original_files = list(map(data_files, completed_dirs))
    assert len(completed_dirs) == 4

    counts_df = publishing.publish_all_reports(spark, *inputs, tmp_path)
    assert list(map(data_files, completed_dirs)) == original_files
    assert_same_rows(
        counts_df, run_sql(odd_dir, load_sql_definition(queries.flight_reports_run))
    )


def test_reports_are_recomputed_when_inputs_change(spark, tmp_path, inputs, empty_dir):
    publishing.publish_all_reports(spark, *inputs, tmp_path)
    counts_df = publishing.publish_all_reports(
        spark, f"{empty_dir}/flights.parquet", *inputs[1:], tmp_path
    )
    assert collect_sorted_tuples(counts_df, "row_count") == [(0,)] * 5


def test_feed_checks_load_rules_from_file(spark, tmp_path, odd_dir, inputs):
    (tmp_path / "rules.json").write_text(
        json.dumps([{"kind": "row", "name": "near", "broken_when": "distance > 9"}])
    )
    feed_checks.publish_feed_checks(
        spark, *inputs, tmp_path / "report", tmp_path / "rules.json"
    )
    expected_violations = sum(
        (row["distance"] or 0) > 9 for row in read_table_rows(odd_dir, "flights")
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "report")), "rule", "violations"
    ) == [("near", expected_violations)]


def test_load_handles_out_of_order_and_duplicate_batches(spark, tmp_path, odd_dir):
    feed = sorted(read_table_rows(odd_dir, "flights"), key=lambda row: row["loaded_at"])
    for batch_index, batch in enumerate(
        [feed[250:], feed[:100], feed[100:250], feed[:100]]
    ):
        path = write_rows(tmp_path / f"{batch_index}.parquet", schemas.FLIGHTS, batch)
        current_df = store.load_delivery(spark, path, tmp_path / "table")
    assert_same_rows(
        current_df, run_sql(odd_dir, load_sql_definition(queries.flights_latest_upsert))
    )


def test_load_rejects_empty_batch(spark, tmp_path, empty_dir):
    with pytest.raises(EmptyInputError):
        store.load_delivery(spark, f"{empty_dir}/flights.parquet", tmp_path / "table")
    assert not (tmp_path / "table").exists()


def test_backfill_resumes_after_failure_and_skips_loaded_batches(
    spark, tmp_path, monkeypatch
):
    feed_dir = tmp_path / "feed"
    table_path = tmp_path / "table"
    write_rows(
        feed_dir / "january.parquet",
        schemas.FLIGHTS,
        [make_flight(1, 1, 1, air_time=50), make_flight(2, 1, 1, air_time=60)],
    )
    store.load_deliveries(spark, feed_dir, table_path)
    write_rows(feed_dir / "march.parquet", schemas.FLIGHTS, [make_flight(1, 2, 3)])
    raise_on_nth_call(monkeypatch, StoragePath, "publish", 1)
    with pytest.raises(Stop):
        store.load_deliveries(spark, feed_dir, table_path)
    assert collect_sorted_tuples(
        read_versioned(spark, table_path), "flight_id", "air_time"
    ) == [(1, 50), (2, 60)]

    for _ in range(2):
        assert collect_sorted_tuples(
            store.load_deliveries(spark, feed_dir, table_path), "flight_id", "air_time"
        ) == [(1, None), (2, 60)]
    assert store.open_flight_table(spark, table_path).version.number == 2


def test_refresh_overwrites_affected_months_even_after_failure(
    spark, tmp_path, inputs, monkeypatch
):
    def refresh(*flights):
        batch_path = write_rows(
            tmp_path / f"{len(flights)}.parquet", schemas.FLIGHTS, flights
        )
        store.publish_monthly_report(
            spark, batch_path, inputs[1], tmp_path / "state", tmp_path / "report"
        )
        return VersionedTable(spark, tmp_path / "report", store.MONTHLY_REPORT_SCHEMA)

    before = refresh(make_flight(1, 1, 1), make_flight(2, 2, 2), make_flight(3, 3, 3))
    raise_on_nth_call(monkeypatch, StoragePath, "publish", 2)
    with pytest.raises(Stop):
        refresh(make_flight(2, 3, 4))
    after = refresh(make_flight(2, 3, 4))
    assert collect_sorted_tuples(after.read(), "month", "flight_count") == [
        ("2023-01", 1),
        ("2023-03", 2),
    ]
    assert after.version.folders["2023-01-01"] == before.version.folders["2023-01-01"]


def test_airport_scores_match_reference_page_rank(spark, learnable_dir):
    airports = [row["iata_code"] for row in read_table_rows(learnable_dir, "airports")]
    operated_flights = [
        row
        for row in read_table_rows(learnable_dir, "flights")
        if row["cancelled"] == 0
    ]
    route_counts = Counter(
        (row["origin_airport"], row["destination_airport"]) for row in operated_flights
    )
    edges = [
        (*route, flight_count)
        for route, flight_count in route_counts.items()
        if set(route) <= set(airports)
    ]
    scores = solve_page_rank(airports, edges)
    departures = {
        code: sum(flight_count for origin, _, flight_count in edges if origin == code)
        for code in airports
    }
    expected = [
        (code, departures[code], pytest.approx(scores[code], rel=1e-8))
        for code in sorted(airports)
    ]
    assert collect_sorted_tuples(queries.airport_rank(spark, learnable_dir)) == expected


@pytest.mark.parametrize("tables", ["learnable_dir", "empty_dir"])
def test_delay_model_scores_every_valid_flight_from_cutoff_date(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    latest_rows = run_sql(
        data_dir, load_sql_definition(queries.flights_latest_upsert)
    ).to_pylist()
    valid_rows = [
        row
        for row in latest_rows
        if None not in (row["scheduled_departure"], row["departure_delay"])
    ]
    test_rows = [
        row for row in valid_rows if row["scheduled_departure"] >= datetime(2023, 10, 1)
    ]
    predictions = collect_sorted_tuples(queries.flight_delay_fit(spark, data_dir))
    assert [row[:2] for row in predictions] == sorted(
        (row["flight_id"], row["departure_delay"] > 15) for row in test_rows
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    if tables == "learnable_dir":
        assert area_under_roc([row[1:] for row in predictions]) >= 0.65


def test_delay_model_handles_high_cardinality_origin_codes(spark, tmp_path):
    spark.range(250_100).selectExpr(
        "id AS flight_id",
        "make_timestamp_ntz(2023, if(id < 250000, 1, 11), 1, int(id % 2), 0, 0) AS scheduled_departure",
        "scheduled_departure AS loaded_at",
        "1 AS day_of_week",
        "'AA' AS airline",
        "string(id) AS origin_airport",
        "int(id % 2 * 60) AS departure_delay",
    ).write.parquet(str(tmp_path / "flights"))
    predictions = collect_sorted_tuples(
        delay_model.fit_delay_model(
            spark, tmp_path / "flights", tmp_path / "model", date(2023, 10, 1)
        )
    )
    assert [round(probability) for *_, probability in predictions] == [0, 1] * 50
