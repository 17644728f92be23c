import pytest
from pyspark.ml.feature import StringIndexer

from millrace.operators.categories import collect_vocabularies, with_category_codes
from tests.support import create_df, collect_sorted_tuples


@pytest.mark.parametrize("max_labels", [100, 1], ids=["broadcast", "shuffled"])
def test_encodes_by_frequency_then_code_point_and_maps_unseen_values_to_null(
    spark, max_labels
):
    train_df = create_df(
        spark,
        "kind string",
        ["z"],
        ["z"],
        ["\U0001f600"],
        ["～"],
        [""],
        [None],
        [None],
        [None],
    )
    df = train_df.union(create_df(spark, "kind string", ["unseen"]))
    encoded_rows = collect_sorted_tuples(
        with_category_codes(df, ["kind"], learn_from=train_df, max_labels=max_labels)
    )
    assert len(encoded_rows) == 9
    assert dict(encoded_rows) == {
        "z": 0,
        "": 1,
        "～": 2,
        "\U0001f600": 3,
        None: None,
        "unseen": None,
    }


def test_label_order_matches_mllib(spark):
    df = create_df(spark, "kind string", *"mississippi river")
    assert (
        list(collect_vocabularies(df, ["kind"])["kind"])
        == StringIndexer(inputCol="kind").fit(df).labels
    )
