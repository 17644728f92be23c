"""Fixed-size sketches for distinct counts and quantiles. They merge map-side, so skewed keys add no extra cost."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    percentile_approx,
    when,
    xxhash64,
)

QUANTILE_RANK_ERROR = 0.0005


def distinct_sketch(value: Column, precision_bits: int) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch with standard error ``1.04 / sqrt(2**precision_bits)``."""
    # Hash first to support every data type and to count empty strings, which the sketch would otherwise skip.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), precision_bits)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of input order, duplicates and partitioning."""
    # An unmerged sketch estimates from its insertion history; a self-union forces a register-based estimate.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def quantile_estimates(
    value: Column | str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return one approximate quantile aggregate per name, all computed from a shared sketch.

    Each estimate is an input value within ``QUANTILE_RANK_ERROR`` of the requested rank.
    """
    estimates = percentile_approx(
        value, list(quantiles.values()), round(1 / QUANTILE_RANK_ERROR)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
