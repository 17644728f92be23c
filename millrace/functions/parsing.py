"""Strict parsers for raw strings. Malformed input returns null and never fails a job.

Spark's casts are lenient (``'1d'`` is a valid double, ``'2020-01-05T10'`` a valid timestamp), so every cast here is
guarded by a regex that defines the accepted format.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

from millrace.functions.logic import decode
from millrace.functions.numeric import finite_or_null

_INTEGER = r"\A *+[+-]?\d++ *+\z"
_NUMBER = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"
_DURATION = r"\A(\d++(?:\.\d++)?)(ms|s|min|h)\z"
_MILLISECONDS_PER_UNIT = {"ms": 1, "s": 1_000, "min": 60_000, "h": 3_600_000}

_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_COMMA_AND_FIELD = rf',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'


def split_csv(line: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Use :func:`csv_field` to extract the values.

    Unlike ``from_csv``, this preserves the field count, which distinguishes truncated lines from lines with empty
    fields. The more expensive regex runs only on lines that contain a quote.
    """
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def csv_field(fields: Column, index: Column | int) -> Column:
    """Return the unquoted field at a zero-based index, or null if the index is out of range."""
    field = get(fields, index)
    unquoted = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unquoted, suffix)).otherwise(field)


def is_integer(text: Column) -> Column:
    """Check whether a string is an integer of any length, allowing a sign and surrounding spaces."""
    return text.rlike(_INTEGER)


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer. For example, ``' 01 '`` is accepted but ``'1.0'`` is not."""
    return when(is_integer(text), text.try_cast("int"))


def parse_finite(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, allowing surrounding spaces."""
    return finite_or_null(when(text.rlike(_NUMBER), text.try_cast("double")))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-M-d H:m:s`` as ``timestamp_ntz``, allowing leading zeros but no surrounding characters."""
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_duration_seconds(text: Column) -> Column:
    """Parse a duration such as ``850ms``, ``41.3s``, ``7.5min`` or ``1.2h`` into seconds."""
    amount = when(
        text.rlike(_DURATION), regexp_extract(text, _DURATION, 1).try_cast("double")
    )
    return finite_or_null(
        amount
        * decode(regexp_extract(text, _DURATION, 2), _MILLISECONDS_PER_UNIT)
        / 1_000
    )
