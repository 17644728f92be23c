import duckdb
import pytest
from pyspark.sql.functions import col, expr

from millrace.functions.logic import decode, matching_condition_names, sql_text
from tests.support import create_df, collect_sorted_tuples


@pytest.mark.parametrize(
    "text",
    ["plain", "", "it's", "back\\n\\", "'; --", "two\nlines", "${spark.app.name}"],
)
def test_sql_text_round_trips_in_spark_and_duckdb(spark, text):
    assert spark.range(1).select(expr(sql_text(text))).first() == (text,)
    assert duckdb.sql(f"SELECT {sql_text(text)}").fetchall() == [(text,)]


def test_unknown_codes_decode_to_null_and_null_conditions_do_not_match(spark):
    code = col("code")
    df = create_df(spark, "code int", [None], [1], [3])
    result_df = df.select(
        code,
        decode(code, {1: "one"}),
        matching_condition_names({"odd": code % 2 == 1, "large": code > 2}),
    )
    assert collect_sorted_tuples(result_df) == [
        (None, None, []),
        (1, "one", ["odd"]),
        (3, None, ["odd", "large"]),
    ]
