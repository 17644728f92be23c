from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from millrace.functions.dates import in_periods, iso_weekday, month_label
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
    write_rows,
)

TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 1, 31, 23, 59, 59),
    datetime(2023, 2, 1),
    datetime(2023, 3, 1, 12),
    datetime.max,
]


def test_month_label_and_iso_weekday_ignore_session_time_zone(spark):
    df = create_df(spark, "at timestamp_ntz", *([ts] for ts in TIMESTAMPS))
    result_df = df.select("at", month_label("at"), iso_weekday("at"))
    assert collect_sorted_tuples(result_df) == [
        (ts, f"{ts:%Y-%m}", ts.isoweekday()) for ts in TIMESTAMPS
    ]


@pytest.mark.parametrize(
    ("starts", "unit", "kept"),
    [
        ([date(2023, 1, 1), date(2023, 3, 1)], "month", [1, 2, 4]),
        ([date(2023, 1, 1), date(2023, 3, 1)], "day", [1, 4]),
        ([date.max], "day", [5]),
    ],
)
def test_in_periods_filters_exactly_and_pushes_down_range_predicate(
    spark, tmp_path, starts, unit, kept
):
    path = write_rows(
        tmp_path / "moments.parquet",
        "at timestamp_ntz",
        [{"at": ts} for ts in TIMESTAMPS],
    )
    result_df = spark.read.parquet(path).filter(in_periods(col("at"), starts, unit))
    assert "GreaterThanOrEqual(at," in get_physical_plan(
        result_df
    ) and "LessThan(at," in get_physical_plan(result_df)
    assert collect_sorted_tuples(result_df) == [(TIMESTAMPS[index],) for index in kept]
