import pytest
from pyspark.sql.functions import col

from millrace.functions.masking import mask_card, mask_card_with_pandas
from tests.support import create_df, collect_sorted_tuples

# These card numbers are synthetic test data.
MASKING_CASES = {
    "0000111122223333": "0000XXXXXXXX3333",
    "0000 1111 2222 3333": "0000XXXXXXXX22 3333",
    "000011112222": "0000XXXXXXXX",
    "000": "000XXXXXXXX",
    "\U0001f600000111122223": "\U0001f600000XXXXXXXX3",
    "": "XXXXXXXX",
    None: None,
}


@pytest.mark.parametrize("mask", [mask_card, mask_card_with_pandas])
def test_masks_characters_five_to_twelve(spark, mask):
    cards_df = create_df(
        spark, "number string", *([number] for number in MASKING_CASES)
    )
    assert (
        dict(collect_sorted_tuples(cards_df.withColumn("hidden", mask(col("number")))))
        == MASKING_CASES
    )
