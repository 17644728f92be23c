"""Encode multiple strings as one delimited string.

Spark pads each string and stores its offset, so a single string is cheaper to sort and shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    replace,
    split,
    substring_index,
    transform,
    when,
)


def _escape_text(text: Column) -> Column:
    """Reversibly escape a string so that it is non-empty and contains no ``|`` delimiter."""
    escaped = replace(replace(text, lit("^"), lit("^c")), lit("|"), lit("^b"))
    return when(text == "", "^").otherwise(escaped)


def _unescape_text(text: Column) -> Column:
    unescaped = replace(replace(text, lit("^b"), lit("|")), lit("^c"), lit("^"))
    return when(text == "^", "").otherwise(unescaped)


def concat_columns(col_names: Sequence[str]) -> Column:
    """Concatenate string columns into a delimited string such as ``JFK|LAX|AA``. Nulls become empty fields."""
    return concat_ws(
        "|", *(coalesce(_escape_text(col(name)), lit("")) for name in col_names)
    )


def split_columns(encoded: Column, col_names: Sequence[str]) -> dict[str, Column]:
    """Restore the original column values from the output of :func:`concat_columns`."""

    def extract_field(position: int) -> Column:
        field = substring_index(substring_index(encoded, "|", position), "|", -1)
        return when(field != "", _unescape_text(field))

    return {name: extract_field(position) for position, name in enumerate(col_names, 1)}


def concat_list(values: Column) -> Column:
    """Concatenate the non-null elements of a string array into a delimited string."""
    # Most arrays need no escaping, and checking the whole array once is cheaper than escaping each element.
    all_chars = concat_ws("", values)
    needs_escaping = (
        array_contains(values, "") | all_chars.contains("^") | all_chars.contains("|")
    )
    return concat_ws(
        "|", when(needs_escaping, transform(values, _escape_text)).otherwise(values)
    )


def split_list(encoded: Column) -> Column:
    """Split the output of :func:`concat_list` into an array. Elements stay escaped, which preserves equality."""
    return array_remove(split(encoded, r"\|"), "")
