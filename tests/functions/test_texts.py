from itertools import product

from pyspark.sql import functions as F

from millrace.functions.texts import (
    concat_columns,
    concat_list,
    split_columns,
    split_list,
)
from tests.support import create_df, collect_sorted_tuples

# Synthetic data: all strings of up to three separator and escape characters.
TEXTS = [
    "".join(chars) for length in range(4) for chars in product("|^bc", repeat=length)
]


def test_list_round_trip_preserves_equality_and_drops_only_nulls(spark):
    lists = [[], [None], [None, *TEXTS], *([text, None] for text in TEXTS)]
    df = create_df(spark, "id int, texts array<string>", *enumerate(lists))
    restored_df = df.withColumn("texts", split_list(concat_list(F.col("texts"))))
    empty, only_null, all_texts, *singletons = (
        texts for _, texts in collect_sorted_tuples(restored_df)
    )
    assert empty == only_null == []
    assert len(set(all_texts)) == len(TEXTS)
    assert singletons == [[text] for text in all_texts]


def test_column_round_trip_preserves_bytes(spark):
    # The last value is a synthetic truncated UTF-8 sequence.
    values = [
        None,
        *(text.encode() for text in [*TEXTS, " ", "é"] if len(text) < 3),
        b"\xe2\x82",
    ]
    names = ["first", "second", "third"]
    raw_df = create_df(
        spark, "first binary, second binary, third binary", *product(values, repeat=3)
    )
    key_df = raw_df.select(*(raw_df[name].cast("string") for name in names)).select(
        concat_columns(names).alias("key")
    )
    restored_cols = split_columns(F.col("key"), names)
    assert collect_sorted_tuples(
        key_df.select(
            *(col.cast("binary").alias(name) for name, col in restored_cols.items())
        )
    ) == collect_sorted_tuples(raw_df)
