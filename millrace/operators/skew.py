"""Skew-aware join of a per-key summary back to its source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    when,
)

from millrace.sources.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20

# Per-row overhead in a broadcast hash table.
_ENTRY_BYTES = 64


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_key: str,
    size: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``summary_df``, which has one row per key and that key's row count in column ``size``.

    The summary is materialised and measured first. If it fits ``max_broadcast_bytes``, it is broadcast and ``df`` is
    not shuffled. Otherwise only the hot keys that fit are broadcast, and the remaining keys use a shuffle join. In
    that join, rows with hot or null keys are spread across partitions by a salt that never matches.
    """
    lookup_df = checkpoint(summary_df.filter(col(join_key).isNotNull()))
    num_keys, max_row_bytes = lookup_df.agg(
        count("*"), F.max(octet_length(struct("*").cast("string")))
    ).first()
    max_broadcast_keys = max_broadcast_bytes // (_ENTRY_BYTES + (max_row_bytes or 0))
    value_cols = [name for name in summary_df.columns if name != join_key]
    if num_keys <= max_broadcast_keys:
        return df.join(broadcast(lookup_df), join_key, "left").select(
            *df.columns, *value_cols
        )

    # At most ``max_broadcast_keys`` keys can exceed this row count threshold, so the hot keys fit in the broadcast.
    (total_rows,) = lookup_df.agg(F.sum(size)).first()
    hot_keys_df = lookup_df.filter(col(size) > total_rows // max(max_broadcast_keys, 1))
    hot_joined_df = df.join(
        broadcast(hot_keys_df.select(join_key, struct(*value_cols).alias("_hot"))),
        join_key,
        "left",
    )

    is_hot_or_null = col("_hot").isNotNull() | col(join_key).isNull()
    salt = when(is_hot_or_null, spark_partition_id() + 1).otherwise(0)
    salted_df = hot_joined_df.withColumn(
        "_salted_key", struct(col(join_key), salt.alias("salt"))
    )
    unsalted_key = struct(col(join_key), lit(0).alias("salt")).alias("_salted_key")
    joined_df = salted_df.join(
        lookup_df.select(unsalted_key, struct(*value_cols).alias("_rest")),
        "_salted_key",
        "left",
    )
    matched_values = coalesce("_hot", "_rest")
    return joined_df.select(
        *df.columns, *(matched_values[name].alias(name) for name in value_cols)
    )
