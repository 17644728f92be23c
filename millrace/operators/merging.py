"""Idempotent writes to versioned tables. Each operation is a single commit and is safe to retry."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, xxhash64

from millrace.sources.versioned import VersionedTable
from millrace.sources.workspace import stage_as_parquet

Transform = Callable[[DataFrame], DataFrame]


def read_matching_rows(
    table: VersionedTable, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Read the table rows whose non-null key appears in ``df``.

    A min/max filter on the keys is applied first, so most files can be skipped using Parquet statistics.
    """
    existing_df, keys_df = table.read(), df.select(*key_cols)
    if not table.partitions:
        return existing_df
    # Collect the bounds as strings so Python's time zone does not affect timezone-naive timestamps.
    key_bounds = keys_df.agg(
        *(array(F.min(name), F.max(name)).cast("array<string>") for name in key_cols)
    ).first()
    for name, bounds in zip(key_cols, key_bounds):
        lower_bound, upper_bound = (
            lit(bound).cast(existing_df.schema[name].dataType) for bound in bounds
        )
        existing_df = existing_df.filter(col(name).between(lower_bound, upper_bound))
    return existing_df.join(keys_df.distinct(), list(key_cols), "left_semi")


def upsert(
    table: VersionedTable,
    df: DataFrame,
    key_col: str,
    merge_fn: Transform,
    metadata: Mapping | None = None,
) -> None:
    """Upsert rows by a non-null key, rewriting only the partitions that contain a matching key.

    ``merge_fn`` reduces rows with the table's schema to one per key and may move a key to another partition. If it
    is insensitive to order and duplicates (e.g. keeping the latest record), so is the upsert.
    """
    merge_into_partitions(
        table,
        df,
        table.partitions_of(read_matching_rows(table, df, [key_col])),
        merge_fn,
        metadata,
    )


def merge_into_partitions(
    table: VersionedTable,
    df: DataFrame,
    partitions: set[str],
    merge_fn: Transform,
    metadata: Mapping | None = None,
) -> None:
    """Like :func:`upsert`, but skips the lookup for callers that know which partitions can contain the keys."""
    table.commit(
        merge_fn(table.read(partitions).unionByName(df)),
        replacing=partitions,
        notes=metadata,
    )


def append_new(
    table: VersionedTable, df: DataFrame, key_col: str, origins: DataFrame | None = None
) -> None:
    """Append rows whose key is not yet in the table, evaluating ``df`` once. Existing files are not rewritten.

    ``origins`` lists the incoming values of a column, such as the source file, within which the key is unique. Only
    existing rows from these origins are compared, so rows from new origins are appended without a shuffle.
    """
    join_keys = [key_col] if origins is None else [*origins.columns, key_col]
    existing_df = table.read().select(*join_keys)
    if origins is not None and table.partitions:
        existing_df = existing_df.join(
            stage_as_parquet(origins.distinct(), "origins"),
            origins.columns,
            "left_semi",
        )
    is_all_new = not table.partitions or existing_df.isEmpty()
    table.commit(df if is_all_new else df.join(existing_df, join_keys, "left_anti"))


def pending_loads(
    table: VersionedTable, source_df: DataFrame, period: Column, key_cols: Sequence[str]
) -> dict[date, dict]:
    """Return the source periods that still need loading, oldest first, each mapped to its commit metadata.

    The metadata holds a checksum of the period's ``key_cols``, so a restarted job skips periods that are already
    loaded but reprocesses any that have received new rows.
    """
    checksum_expr = F.sum(xxhash64(*key_cols).cast("decimal(38, 0)")).cast("string")
    checksums = sorted(source_df.groupBy(period).agg(checksum_expr).collect())
    return {
        start: {str(start): checksum}
        for start, checksum in checksums
        if table.notes.get(str(start)) != checksum
    }


def refresh_summary(
    summary: VersionedTable, source: VersionedTable, agg_fn: Transform
) -> set[str]:
    """Incrementally refresh a summary for the source partitions that changed, and return those partitions.

    Both tables must have the same partitioning. The summary records the source version it reflects, so a refresh
    also recovers from a job that stopped between updating the source and refreshing the summary.
    """
    stale_partitions = source.changed_since(summary.notes.get("source_version", 0))
    if stale_partitions:
        summary.commit(
            agg_fn(source.read(stale_partitions)),
            replacing=stale_partitions,
            notes={"source_version": source.version.number},
        )
    return stale_partitions
