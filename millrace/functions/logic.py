"""Helpers for combining conditions, looking up literals and quoting SQL."""

import operator
import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    # Removing empty strings supports codegen; ``array_compact`` would force interpreted evaluation of every condition.
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names).cast("array<string>"), "")


def decode(code: Column, labels: Mapping) -> Column:
    """Look up a code's label in a small mapping, returning null for unknown codes."""
    return try_element_at(
        map_from_arrays(lit(list(labels)), lit(list(labels.values()))), code
    )


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Return a SQL expression that evaluates to the given string.

    Backslashes and dollar signs are encoded with ``chr``: backslash escaping differs between dialects, and Spark
    applies variable substitution to ``${...}`` even inside quotes.
    """
    literal = "'" + value.replace("'", "''") + "'"
    escaped = re.sub(r"[\\$]", lambda match: f"' || chr({ord(match[0])}) || '", literal)
    return literal if escaped == literal else f"({escaped})"
