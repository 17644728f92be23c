import csv
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from millrace.functions import parsing
from tests.support import collect_dicts, create_df

# The malformed inputs are synthetic test data.
EXPECTED = {
    parsing.parse_int: {
        **{"1": 1, " 01 ": 1, "+7": 7, "-2147483648": -(2**31)},
        **dict.fromkeys(
            ["2147483648", "1.0", "1e1", "2_0", "1\n", "\t1", "١", "-", "", None]
        ),
    },
    parsing.parse_finite: {
        **{"2.50": 2.5, " -1 ": -1.0, "1e1": 10.0, ".5": 0.5, "5.": 5.0, "+1E-2": 0.01},
        **dict.fromkeys(
            ["1e999", "nan", "Infinity", "1d", "0x1p3", "1,5", ".", "1e", "", None]
        ),
    },
    parsing.parse_timestamp: {
        "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
        "2020-1-5 1:2:3": datetime(2020, 1, 5, 1, 2, 3),
        "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
        **dict.fromkeys(
            [
                "2021-02-29 00:00:00",
                "2020-01-05 24:00:00",
                "2020-01-05 23:59:60",
                "0000-01-05 10:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2020-01-05T10:00:00",
                "2020-01-05 10:00:00.1",
                " 2020-01-05 10:00:00",
                "2020-01-05",
                None,
            ]
        ),
    },
    parsing.parse_duration_seconds: {
        **{"850ms": 0.85, "41.3s": 41.3, "7.5min": 450.0, "1.2h": 4320.0, "0s": 0.0},
        **dict.fromkeys(
            ["1.s", ".5s", "5 s", "5S", "5m", "-1s", "5s\n", "9" * 400 + "h", "", None]
        ),
    },
}


@pytest.mark.parametrize("parse", EXPECTED, ids=lambda parse: parse.__name__)
def test_parsers_are_strict_and_return_null_for_malformed_input(spark, parse):
    df = create_df(spark, "text string", *([text] for text in EXPECTED[parse]))
    parsed_rows = collect_dicts(df.withColumn("value", parse(col("text"))))
    assert {row["text"]: row["value"] for row in parsed_rows} == EXPECTED[parse]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text('a, "\\', min_size=1, max_size=12), min_size=50, max_size=100))
def test_csv_parsing_matches_standard_library(spark, lines):
    fields = parsing.split_csv(col("line"))
    unquoted = transform(fields, lambda _, index: parsing.csv_field(fields, index))
    parsed_df = create_df(spark, "line string", *([line] for line in lines)).select(
        unquoted.alias("fields")
    )
    assert [row["fields"] for row in collect_dicts(parsed_df)] == [
        next(csv.reader([line])) for line in lines
    ]


def test_csv_field_preserves_empty_string_and_returns_null_when_out_of_range(spark):
    fields = parsing.split_csv(lit("a,"))
    assert spark.range(1).select(
        parsing.csv_field(fields, 1), parsing.csv_field(fields, 2)
    ).first() == ("", None)
