"""Deterministic, hash-based dataset splits.

Rows are assigned by hashing their key with the seed. This needs no sort or shuffle and, unlike ``randomSplit``, does
not depend on partitioning, so a task retry cannot drop a row or assign it to multiple splits.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, when, xxhash64

DEFAULT_SEED = 42
TRAIN_TEST = {"train": 0.8, "test": 0.2}

_MANTISSA_BITS = 53


def uniform_draw(key_cols: Sequence[str], seed: int, salt: str) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), *key_cols)
    return shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def random_split(
    df: DataFrame,
    key_cols: Sequence[str],
    weights: Mapping[str, float] = TRAIN_TEST,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column with each row's split name. Weights are relative and need not sum to 1."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            f"Shares must be non-negative and not all zero: {dict(weights)}"
        )
    draw = uniform_draw(key_cols, seed, "split")
    split_exprs = [
        when(draw < bound / total, name)
        for name, bound in zip(weights, accumulate(weights.values()))
    ]
    return df.withColumn("split", coalesce(*split_exprs[:-1], lit(list(weights)[-1])))


def stratified_split(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    classes: Sequence = (0, 1),
    weights: Mapping[str, float] = TRAIN_TEST,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split each class in ``classes`` independently, in a single pass. Rows of other classes are dropped."""
    return random_split(
        df.filter(col(label_col).isin(*classes)), [label_col, *key_cols], weights, seed
    )


def train_and_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``train`` and ``test`` sets of a DataFrame that has a ``split`` column."""
    return split_df.filter(col("split") == "train"), split_df.filter(
        col("split") == "test"
    )
