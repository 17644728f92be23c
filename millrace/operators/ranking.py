"""Deduplication, top-N and row numbering per group, without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, struct

from millrace.sources.workspace import checkpoint


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by ``order_by``.

    As in :func:`top_per_group`, each map task emits one row per key, however many versions or duplicates it reads.
    """
    newest_first = [desc(column) for column in order_by]
    return top_per_group(df, key_cols, newest_first, 1, rank="_recency").drop(
        "_recency"
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank`` column.

    Spark plans the rank filter as a window group limit on both sides of the shuffle (for ``n`` up to 1000, by
    default), so each map task emits at most ``n`` rows per group and no task receives all of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 0-based row number within each group, for groups too large to sort in a single task.

    Groups are range-partitioned. A row's number is its index within its partition plus its group's row count in
    earlier partitions. The partitions are checkpointed because their bounds are sampled and must stay fixed.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_cols = [*group_cols, "_slice"]
    offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    ) - col("count")
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .count()
        .select(struct(*partition_cols).alias("_key"), offset.alias("_start"))
    )
    local_index = F.row_number().over(Window.partitionBy("_key").orderBy(*order_by)) - 1
    indexed_df = partitioned_df.withColumn("_key", struct(*partition_cols)).withColumn(
        "_place", local_index
    )
    return indexed_df.join(offsets_df, "_key").select(
        *df.columns, (col("_start") + col("_place")).alias(output_col)
    )
