import json
import os
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import expr

from millrace.errors import EmptyInputError
from millrace.plans.locations import (
    catalog,
    queries,
    reports,
    responses,
    snapshots,
    top_table,
)
from millrace.sources import schemas
from millrace.sources.files import StoragePath
from millrace.sources.versioned import read_versioned
from millrace.sql_definitions import load_sql_definition
from tests.odd_tables import make_location, make_page
from tests.support import (
    Stop,
    assert_same_rows,
    has_group_limit_before_shuffle,
    run_sql,
    count_shuffles,
    get_shuffled_columns,
    raise_on_nth_call,
    collect_sorted_tuples,
    write_rows,
)

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 6, day, 12) for day in (3, 4, 5))
OVERLONG_TEXT = "x" * 101


def test_quarantines_unreadable_responses_and_skips_invalid_entries(spark, tmp_path):
    valid_body = make_page(0, MONDAY, make_location(9))["body"]
    # These corrupt response bodies are synthetic.
    bodies = [
        valid_body[:-2],
        valid_body + " and more",
        valid_body.replace('"', "'"),
        valid_body.replace("9,", "NaN,"),
        "[]",
        None,
    ]
    pages = [
        make_page(
            1,
            MONDAY,
            make_location("1"),
            7,
            make_location(2, 2, name='a "b"\n', extra=[1]),
            make_location(3) | {"residents": {}},
        ),
        make_page(2, MONDAY, make_location(9), status_code=503),
        *(make_page(3 + i, MONDAY, body=body) for i, body in enumerate(bodies)),
    ]
    path = write_rows(tmp_path / "pages.parquet", schemas.LOCATION_PAGES, pages)
    entries_df = reports.publish_entries(
        spark, path, tmp_path / "entries", tmp_path / "unreadable"
    )
    assert collect_sorted_tuples(entries_df) == [
        (1, 2, MONDAY.date(), 2, 'a "b"\n', "Planet", "Near", 2)
    ]
    unreadable_rows = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "unreadable")), "page_id", "outcome", "body"
    )
    assert [row[1:] for row in unreadable_rows] == [
        ("failed", valid_body),
        *(("broken", body) for body in bodies),
    ]


def test_daily_loads_upsert_top_locations_and_report_rejects_and_empty_input(
    spark, tmp_path, caplog
):
    pages = [
        make_page(
            1, MONDAY, make_location(1, 9), make_location(2, 2), make_location(3, 2)
        ),
        make_page(
            2, MONDAY, make_location(4, 2), make_location(5, 2), make_location(1, 0)
        ),
        make_page(
            3,
            TUESDAY,
            make_location(2, 5),
            make_location(6, 4, name=OVERLONG_TEXT),
            make_location(7, 3),
            make_location(8, 2),
        ),
        make_page(4, WEDNESDAY, status_code=500),
    ]
    path = write_rows(tmp_path / "pages.parquet", schemas.LOCATION_PAGES, pages)
    table_path = tmp_path / "table"
    for run_time in (MONDAY, TUESDAY, MONDAY):
        top_table.load_top_three(spark, path, table_path, run_time.date())
    with pytest.raises(EmptyInputError, match="2024-06-05"):
        top_table.load_top_three(spark, path, table_path, WEDNESDAY.date())
    assert collect_sorted_tuples(
        read_versioned(spark, table_path), "id", "resident_cnt"
    ) == [("2", 5), ("3", 2), ("4", 2), ("7", 3)]
    assert "Rejected location 6 of 2024-06-04" in caplog.text


def test_reads_responses_from_landed_json_files(spark, tmp_path):
    (tmp_path / "landed/later").mkdir(parents=True)
    for name, fetched_at, location_id in [
        ("page_1", MONDAY, 1),
        ("later/page_2", MONDAY, 2),
        ("page_3", TUESDAY, 3),
    ]:
        file = tmp_path / f"landed/{name}.json"
        file.write_text(
            json.dumps({"results": [make_location(location_id, 1)]}, indent=2)
        )
        os.utime(file, (fetched_at.replace(tzinfo=UTC).timestamp(),) * 2)
    result_df = top_table.load_top_three(
        spark, tmp_path / "landed", tmp_path / "table", MONDAY.date(), json_files=True
    )
    assert collect_sorted_tuples(result_df, "id", "name") == [
        ("1", "Place 1"),
        ("2", "Place 2"),
    ]


@pytest.mark.parametrize(
    "query", [queries.locations_top_three_load, queries.locations_catalog_upsert]
)
def test_interrupted_backfill_resumes_with_same_result(
    spark, tmp_path, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(queries, "run_folder", lambda *_: str(tmp_path))
    raise_on_nth_call(monkeypatch, StoragePath, "publish", 4)
    with pytest.raises(Stop):
        query(spark, odd_dir)
    assert_same_rows(
        query(spark, odd_dir), run_sql(odd_dir, load_sql_definition(query))
    )


@pytest.mark.parametrize(
    "query", [queries.locations_top_three_load, queries.locations_catalog_upsert]
)
def test_loads_sentinel_dates_as_regular_dates(spark, tmp_path, query):
    timestamps = [datetime.min, datetime(1582, 10, 10), datetime.max]
    pages = [
        make_page(i, timestamp, make_location(i, 1))
        for i, timestamp in enumerate(timestamps)
    ]
    write_rows(tmp_path / "location_pages.parquet", schemas.LOCATION_PAGES, pages)
    assert_same_rows(
        query(spark, tmp_path), run_sql(tmp_path, load_sql_definition(query))
    )


def test_loads_late_arriving_response_without_overwriting_newer_rows(spark, tmp_path):
    def load_response(response):
        write_rows(
            tmp_path / f"pages/{response['page_id']}.parquet",
            schemas.LOCATION_PAGES,
            [response],
        )
        return catalog.load_catalog(
            spark, tmp_path / "pages", tmp_path / "catalog", tmp_path / "rejects"
        )

    load_response(
        make_page(
            1,
            TUESDAY,
            make_location(1, 5, name=None),
            make_location(2, type=OVERLONG_TEXT),
        )
    )
    catalog_df = load_response(
        make_page(
            2,
            MONDAY,
            make_location(1, 1),
            make_location(2, 1),
            make_location(3, name=OVERLONG_TEXT),
        )
    )
    assert collect_sorted_tuples(
        catalog_df, "id", "name", "resident_cnt", "first_seen", "last_seen"
    ) == [
        ("1", None, 5, date(2024, 6, 3), date(2024, 6, 4)),
        ("2", "Place 2", 1, date(2024, 6, 3), date(2024, 6, 3)),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rejects")), "location_id"
    ) == [(2,), (3,)]


def test_body_must_be_single_json_value_and_entries_must_be_objects(spark, tmp_path):
    valid_body = make_page(0, MONDAY, make_location(9))["body"]
    serialized_location = json.dumps(make_location(8))
    # These corrupt response bodies are synthetic.
    bodies = [
        valid_body + suffix
        for suffix in (',"x":1', ',"whole":true} junk', "] junk", f",{valid_body}")
    ]
    pages = [make_page(i, MONDAY, body=body) for i, body in enumerate(bodies)]
    pages.append(
        make_page(
            7,
            MONDAY,
            serialized_location,
            [make_location(6)],
            make_location(5, name='\\"'),
        )
    )
    path = write_rows(tmp_path / "pages.parquet", schemas.LOCATION_PAGES, pages)
    entries_df = reports.publish_entries(
        spark, path, tmp_path / "entries", tmp_path / "unreadable"
    )
    assert collect_sorted_tuples(entries_df, "position", "location_id", "name") == [
        (2, 5, '\\"')
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "unreadable")), "outcome"
    ) == [("broken",)] * len(bodies)


def test_files_landed_together_are_ordered_by_page_number(spark, tmp_path):
    for i in range(1, 13):
        (tmp_path / f"page_{i}.json").write_text("{}")
    pages = collect_sorted_tuples(
        responses.read_pages(spark, tmp_path, json_files=True), "page_id", "page_no"
    )
    assert [page_no for _, page_no in pages] == list(range(1, 13))


def test_single_page_upsert_rewrites_under_one_percent_of_large_catalog(
    spark, tmp_path
):
    path = write_rows(
        tmp_path / "pages.parquet",
        schemas.LOCATION_PAGES,
        [make_page(1, MONDAY, make_location(0))],
    )
    entry_df = responses.explode_entries(
        responses.parse_responses(responses.read_pages(spark, path))
    )
    table = catalog.open_catalog(spark, tmp_path / "catalog")
    catalog.upsert_entries(
        table, entry_df.withColumn("location_id", expr("explode(sequence(1L, 400000))"))
    )
    version_before = table.version.number
    catalog.upsert_entries(
        table,
        entry_df.withColumn("location_id", expr("explode(sequence(5110L, 5129))")),
    )
    assert (
        table.read(table.changed_since(version_before)).count()
        < table.read().count() / 100
        == 4000
    )


def test_listings_use_latest_readable_pages_and_overwrite_only_loaded_dates(
    spark, tmp_path
):
    def load_files(folder, files):
        (tmp_path / folder).mkdir()
        for name, results in files.items():
            (tmp_path / folder / f"{name}.json").write_text(
                json.dumps({"results": results}, indent=1)
            )
        listings_df = snapshots.load_listings(
            spark, tmp_path / folder, tmp_path / "listings", tmp_path / "unreadable"
        )
        return [
            (crawl_date.day, *rest)
            for crawl_date, *rest in collect_sorted_tuples(
                listings_df, "crawl_date", "listing_no", "location_id"
            )
        ]

    files = {
        "2024-06-03_09-00-00_10_1": [
            make_location(1),
            make_location(None),
            make_location(1),
        ],
        "2024-06-03_09-00-00.5_9_2": [make_location(2)],
        "2024-06-03_09-00-00_9_3": [make_location(3)],
        "2024-06-03_10-00-00_9_4": None,
        "2024-06-04_09-00-00_1_5": [make_location(5)],
        "misnamed": [make_location(6)],
    }
    assert load_files("first", files) == [(3, 1, 2), (3, 2, 1), (3, 3, 1), (4, 1, 5)]
    assert spark.read.parquet(str(tmp_path / "unreadable")).count() == 2
    assert load_files("again", {"2024-06-03_11-00-00_1_6": []}) == [(4, 1, 5)]


def test_resident_sets_are_shuffled_as_strings_after_group_limit(spark, small_dir):
    changes_df = queries.location_resident_changes(spark, small_dir)
    assert {
        columns["residents"]
        for columns in get_shuffled_columns(changes_df)
        if "residents" in columns
    } == {"string"}
    assert has_group_limit_before_shuffle(changes_df)


def test_resident_changes_compare_strings_exactly_and_keep_last_entry_per_id(
    spark, tmp_path
):
    def make_entry(location_id, *residents):
        return make_location(location_id) | {"residents": list(residents)}

    # These edge-case resident names are synthetic.
    edge_case_names = [
        "",
        " ",
        "null",
        "a",
        "A",
        "a ",
        "|",
        "^",
        "^b",
        "\n",
        "\0",
        "\\",
        "é",
        "e\u0301",
        "😀",
    ]
    monday_entries = [
        make_entry(1, *edge_case_names),
        make_entry(2, "a", "b"),
        make_entry(3, None),
        make_entry(4, "a"),
        make_entry(5, "a|b"),
        make_entry(None, "a"),
    ]
    tuesday_entries = [
        make_entry(1),
        make_entry(2, "b", None, "a", "a"),
        make_entry(3, "null", ""),
        make_entry(4, "b"),
        make_entry(4, "a"),
        make_entry(None),
    ]
    pages = [
        make_page(1, None, make_entry(1, *edge_case_names[::2])),
        make_page(2, MONDAY, *monday_entries),
        *[make_page(3, TUESDAY, *tuesday_entries)] * 2,
        make_page(
            4,
            WEDNESDAY,
            make_entry(1, None),
            make_entry(5, "a", "b"),
            make_location(2) | {"residents": None},
        ),
    ]
    write_rows(tmp_path / "location_pages.parquet", schemas.LOCATION_PAGES, pages)
    assert collect_sorted_tuples(
        queries.location_resident_changes(spark, tmp_path)
    ) == [
        (1, MONDAY.date(), None, 7, 0, 15),
        (1, TUESDAY.date(), MONDAY.date(), 0, 15, 0),
        (3, TUESDAY.date(), MONDAY.date(), 2, 0, 2),
        (5, WEDNESDAY.date(), MONDAY.date(), 2, 1, 2),
    ]


def test_resident_changes_repartition_pages_only_when_input_is_skewed(spark, tmp_path):
    def write_pages(name, pages):
        write_rows(
            tmp_path / f"location_pages.parquet/{name}.parquet",
            schemas.LOCATION_PAGES,
            pages,
        )

    def assert_plan_and_result(shuffles):
        changes_df = queries.location_resident_changes(spark, tmp_path)
        assert count_shuffles(changes_df) == shuffles
        assert has_group_limit_before_shuffle(changes_df)
        assert_same_rows(
            changes_df,
            run_sql(tmp_path, load_sql_definition(queries.location_resident_changes)),
        )

    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    num_files = 2 * spark.sparkContext.defaultParallelism
    for i in range(num_files):
        entries = [
            make_location(1, i),
            make_location(None, 1),
            make_location(i // 2, i % 3),
        ]
        write_pages(
            i,
            [
                make_page(i, (MONDAY, TUESDAY)[i % 2], *entries),
                make_page(-1 - i, MONDAY, body=None),
            ],
        )
    assert_plan_and_result(shuffles=2)
    write_pages(
        "large",
        [
            make_page(i, WEDNESDAY, make_location(i))
            for i in range(num_files, 200 * num_files)
        ],
    )
    assert_plan_and_result(shuffles=3)
