"""Numeric predicates and aggregates. Undefined results are null rather than NaN or an error."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from millrace.functions.logic import quoted


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def all_finite(columns: Iterable[str]) -> Column:
    """Check whether all of the named columns satisfy :func:`is_finite`."""
    predicates = [
        f"{name} IS NOT NULL AND abs(double({name})) < double('inf')"
        for name in map(quoted, columns)
    ]
    return expr(" AND ".join(predicates) or "true")


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), value)


def partial_mean_aggs(col_name: str) -> list[Column]:
    """Return the sum and count aggregates that :func:`merged_mean` needs to roll up a mean."""
    return [
        F.sum(col_name).alias(f"{col_name}_sum"),
        count(col_name).alias(f"{col_name}_count"),
    ]


def merged_mean(col_name: str) -> Column:
    """Aggregate the partial sums and counts from :func:`partial_mean_aggs` into a mean."""
    return try_divide(F.sum(f"{col_name}_sum"), F.sum(f"{col_name}_count"))


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either column is constant across them.

    In ANSI mode, the built-in ``corr`` fails the whole query on a constant group. Constant columns are detected by
    comparing min and max, because merged floating-point variances may not be exactly zero.
    """
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    return when(
        both_vary, try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    )
