"""Masking of payment card numbers."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, overlay, pandas_udf

# Keep the first four characters visible and replace the next eight with the mask.
VISIBLE_PREFIX = 4
MASK = "XXXXXXXX"


def mask_card(number: Column) -> Column:
    """Mask characters 5 to 12. Shorter values also get the full mask to avoid revealing their length."""
    return overlay(number, lit(MASK), VISIBLE_PREFIX + 1, len(MASK))


def mask_card_with_pandas(number: Column) -> Column:
    """Apply the same masking as :func:`mask_card` using a pandas UDF.

    This is several times slower. Extend it when a masking rule is too complex for SQL expressions.
    """

    @pandas_udf("string")
    def masked(card_numbers: pd.Series) -> pd.Series:
        text = card_numbers.astype("string")
        return text.str[:VISIBLE_PREFIX] + MASK + text.str[VISIBLE_PREFIX + len(MASK) :]

    return masked(number)
