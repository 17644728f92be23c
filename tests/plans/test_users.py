from datetime import datetime

import pytest

from millrace.errors import ChecksFailedError
from millrace.plans.users import cleaning, monitoring
from millrace.sources import schemas
from tests.support import (
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
    write_rows,
)


def make_batch_with_names(day: int, non_null_count: int) -> list[dict]:
    return [
        {
            "loaded_at": datetime(2024, 5, day),
            "name": "n" if i < non_null_count else None,
        }
        for i in range(10)
    ]


def test_distinct_rows_are_published_or_quarantined_with_card_numbers_masked(
    spark, tmp_path, odd_dir
):
    valid_df = cleaning.publish_clean_users(
        spark, f"{odd_dir}/shop_users.parquet", tmp_path / "ok", tmp_path / "bad"
    )
    quarantined_rows = collect_dicts(spark.read.parquet(str(tmp_path / "bad")))
    assert valid_df.count() + len(quarantined_rows) == len(
        {tuple(row.values()) for row in read_table_rows(odd_dir, "shop_users")}
    )
    assert all(row["violations"] for row in quarantined_rows)
    for row in collect_dicts(valid_df) + quarantined_rows:
        assert "card_number" not in row and (
            row["hidden"] is None or "XXXXXXXX" in row["hidden"]
        )


def test_fail_on_error_raises_after_writing_reports(spark, tmp_path, odd_dir):
    with pytest.raises(ChecksFailedError, match="Size"):
        monitoring.publish_checks(
            spark, f"{odd_dir}/shop_users.parquet", tmp_path, fail_on_error=True
        )
    assert spark.read.parquet(str(tmp_path / "checks")).count() == 9
    assert spark.read.parquet(str(tmp_path / "metrics")).columns == [
        "entity",
        "instance",
        "name",
        "value",
    ]


def test_history_alerts_on_completeness_drop_over_threshold_and_overwrites_reprocessed_dates(
    spark, tmp_path
):
    def update_history(name, rows):
        path = write_rows(tmp_path / f"{name}.parquet", schemas.SHOP_USERS, rows)
        history_df = monitoring.update_history(
            spark, path, tmp_path / "history", columns=["name"]
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                history_df,
                "load_date",
                "completeness",
                "previous_completeness",
                "alert",
            )
        ]

    initial_history = update_history(
        "first",
        make_batch_with_names(1, 8)
        + make_batch_with_names(3, 7)
        + make_batch_with_names(9, 5),
    )
    assert initial_history == [(0.8, None, False), (0.7, 0.8, False), (0.5, 0.7, True)]
    assert update_history("again", make_batch_with_names(3, 6)) == [
        (0.8, None, False),
        (0.6, 0.8, True),
        (0.5, 0.6, False),
    ]
