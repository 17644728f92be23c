import math

from millrace.plans.features import queries
from tests.support import read_table_rows, collect_sorted_tuples


def assert_holdout_fraction(splits):
    assert set(splits) <= {"train", "test"}
    assert abs(splits.count("test") - len(splits) / 5) <= 2 * math.sqrt(len(splits))


def test_passenger_split_is_uniform_across_ids_and_classes(spark, odd_dir):
    passengers = sorted(
        read_table_rows(odd_dir, "passengers"), key=lambda row: row["passenger_id"]
    )
    actual = collect_sorted_tuples(queries.passengers_random_split(spark, odd_dir))
    assert [row[:2] for row in actual] == [
        (row["passenger_id"], row["survived"]) for row in passengers
    ]
    splits = [split for *_, split in actual]
    splits_by_class = [
        [split for split, row in zip(splits, passengers) if row["pclass"] == pclass]
        for pclass in (1, 2, 3)
    ]
    for subset in (
        splits,
        splits[: len(splits) // 2],
        splits[len(splits) // 2 :],
        *splits_by_class,
    ):
        assert_holdout_fraction(subset)


def test_session_split_is_stratified_and_covers_all_labelled_rows(spark, odd_dir):
    session_labels = [
        (row["session_id"], row["is_bot"])
        for row in read_table_rows(odd_dir, "session_stats")
    ]
    actual = collect_sorted_tuples(queries.sessions_stratified_split(spark, odd_dir))
    assert [row[:2] for row in actual] == sorted(
        row for row in session_labels if row[1] in (0, 1)
    )
    for class_label in (0, 1):
        assert_holdout_fraction(
            [split for _, label, split in actual if label == class_label]
        )
