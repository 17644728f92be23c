from datetime import datetime

from millrace.plans.users.suggested_rules import derive_rules, verify_loads
from tests.support import collect_sorted_tuples, write_rows

SCHEMA = "day int, value string, loaded_at timestamp_ntz"


def make_batch(load_day, numbers, texts):
    return [
        {"day": number, "value": text, "loaded_at": datetime(2024, 5, load_day)}
        for number, text in zip(numbers, texts)
    ]


def test_stores_rules_derived_from_baseline_and_validates_later_loads(spark, tmp_path):
    baseline_rows = make_batch(1, range(10), ["b"] * 5 + [""] * 5) + make_batch(
        3, [-1, -1, *range(8)], ["b"] * 6 + ["B", *[None] * 3]
    )
    later_rows = make_batch(4, [1, 2, 3, None], ["b", "", None, "B"]) + make_batch(
        9, [-5, -5, -5, 1], "xxxx"
    )
    expected = [
        ("day", "complete", None, 1.0, 8, 1, ["2024-05-04"]),
        ("day", "non_negative", None, 0.9, 8, 3, ["2024-05-09"]),
        ("day", "unique", None, 0.9, 8, 3, ["2024-05-09"]),
        ("value", "allowed", ["", "b"], 0.95, 8, 5, ["2024-05-09"]),
    ]
    all_loads_path = write_rows(
        tmp_path / "all.parquet", SCHEMA, later_rows + baseline_rows
    )
    assert (
        collect_sorted_tuples(
            derive_rules(spark, all_loads_path, tmp_path / "rules", baseline_days=2)
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            verify_loads(
                spark,
                write_rows(tmp_path / "new", SCHEMA, later_rows),
                tmp_path / "rules",
            )
        )
        == expected
    )
    assert {
        row[4:6]
        for row in collect_sorted_tuples(
            derive_rules(spark, all_loads_path, tmp_path / "rules")
        )
    } == {(0, 0)}


def test_suggests_no_rules_for_empty_table(spark, tmp_path):
    assert derive_rules(
        spark, write_rows(tmp_path / "none.parquet", SCHEMA, []), tmp_path / "rules"
    ).isEmpty()
