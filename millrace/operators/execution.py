"""Utilities for controlling Spark recomputation, caching and parallelism."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import median_low
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_PARALLEL_JOBS = 8

# Typical size of a Parquet row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 2**20


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, even if downstream filters reference them.

    Predicate pushdown copies a projected expression into every place the filter references it. The optimizer
    cannot do this through a generator, so the columns are produced by a single-element ``inline``.
    """
    return rows.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def repartition_if_small(rows: DataFrame, key_col: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work, as it may have too few splits.

    A large input already has enough row groups and is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, key_col)
        if estimate_size_bytes(rows) < num_cores * ROW_GROUP_BYTES
        else rows
    )


def has_enough_splits(rows: DataFrame) -> bool:
    """Return True for an unfiltered file scan where no task reads more than one core's share. Triggers no job."""
    leaf_nodes = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    if (
        leaf_nodes.size() != 1
        or leaf_nodes.head().getClass().getSimpleName() != "FileSourceScanExec"
    ):
        return False
    scan = leaf_nodes.head()
    if scan.dataFilters().nonEmpty() or scan.partitionFilters().nonEmpty():
        return False
    bytes_per_core = (
        scan.relation().sizeInBytes()
        / rows.sparkSession.sparkContext.defaultParallelism
    )
    # Count each split at its full file size, since it may contain the file's only row group.
    return all(
        sum(split.fileSize() for split in task.files()) <= bytes_per_core
        for task in scan.inputRDD().partitions()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain table scan is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def storage_memory(spark: SparkSession) -> int:
    """Return the total storage memory across all executors, in bytes."""
    memory_statuses = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    sizes = [memory_statuses.apply(i)._1() for i in range(memory_statuses.size())]
    # Assumes equally sized executors. One entry is the driver, which only caches data in local mode.
    return median_low(sizes) * max(len(sizes) - 1, 1)


class MemoryReservations:
    """Tracks the bytes reserved by concurrent jobs."""

    def __init__(self):
        self._taken = 0
        self._freed = Condition()

    @contextmanager
    def hold(self, size: int, limit: float) -> Iterator[None]:
        """Reserve ``size`` bytes, blocking until they fit within ``limit`` or nothing else is reserved."""
        with self._freed:
            self._freed.wait_for(
                lambda: self._taken == 0 or self._taken + size <= limit
            )
            self._taken += size
        try:
            yield
        finally:
            with self._freed:
                self._taken -= size
                self._freed.notify_all()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is preserved, so a lost executor's blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def in_parallel(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    jobs: int = DEFAULT_PARALLEL_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently in the caller's job group and return the results in input order."""
    with ThreadPoolExecutor(jobs) as pool:
        # Wrapping per item gives each thread its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
