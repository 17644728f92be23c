"""An LSM-style index of all line hashes seen so far, stored as levels of sorted runs.

A run is an immutable Parquet table of ``hash, doc_id``, bucketed and sorted by hash. All runs use the same bucketing,
so neither compaction nor the sort-merge joins with a new batch shuffle a run. Hashes are unique across live runs.
"""

import json
import uuid
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from millrace.llm.corpus import read_bucketed, shuffle_partitions, write_bucketed
from millrace.sources.files import StoragePath


class LineIndex:
    """A line hash index stored in ``folder`` and created on the first batch. Supports one writer at a time.

    ``buckets`` is fixed at creation and defaults to the session's number of shuffle partitions. When a level reaches
    ``runs_per_level`` runs, they are compacted into one at the next level, so each batch joins against O(log n) runs.
    A batch is committed by writing its manifest last, so a job that fails earlier leaves the index unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        runs_per_level: int = 2,
    ):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")
        self._spark = spark
        self._folder = StoragePath(spark, folder)
        self._runs_per_level = runs_per_level
        manifests = [
            name
            for name in (self._folder / "manifests").names()
            if name.endswith(".json")
        ]
        state = (
            json.loads((self._folder / "manifests" / manifests[-1]).read_text())
            if manifests
            else {}
        )
        self._buckets: int = (
            state.get("buckets") or buckets or shuffle_partitions(spark)
        )
        self._levels: dict[str, int] = state.get("levels", {})
        self._batches: dict[str, str] = state.get("batches", {})

    @property
    def levels(self) -> list[int]:
        """The level of each live run, oldest first."""
        return list(self._levels.values())

    def add(self, lines: DataFrame, batch_id: str) -> DataFrame:
        """Index a batch of ``hash, doc_id`` rows and return the new hashes, each with its smallest doc id.

        Idempotent per ``batch_id``: adding the same id again writes nothing and returns the original result.
        """
        if batch_id not in self._batches:
            self._compact()
            new_hashes = lines.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
            for run in self._levels:
                new_hashes = new_hashes.join(
                    self._read(run).hint("merge"), "hash", "left_anti"
                )
            self._commit(
                batch_id, self._write(new_hashes.repartition(self._buckets, "hash"))
            )
        return self._read(self._batches[batch_id])

    def _compact(self) -> None:
        while full_levels := [
            level
            for level, count in Counter(self.levels).items()
            if count >= self._runs_per_level
        ]:
            runs = [
                run for run, level in self._levels.items() if level == min(full_levels)
            ]
            merged_run = self._write(reduce(_merge_runs, map(self._read, runs)))
            self._levels = {
                run: level for run, level in self._levels.items() if run not in runs
            }
            self._levels[merged_run] = min(full_levels) + 1

    def _commit(self, batch_id: str, run: str) -> None:
        levels = self._levels | {run: 0}
        batches = self._batches | {batch_id: run}
        manifest = json.dumps(
            {"buckets": self._buckets, "levels": levels, "batches": batches}
        )
        (self._folder / "manifests" / f"{len(batches):09d}.json").publish(
            manifest.encode()
        )
        self._levels, self._batches = levels, batches

    def _write(self, df: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        write_bucketed(df, str(self._folder / run), "hash", self._buckets)
        return run

    def _read(self, run: str) -> DataFrame:
        return read_bucketed(
            self._spark,
            str(self._folder / run),
            "hash binary, doc_id long",
            "hash",
            self._buckets,
        )


def _merge_runs(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two runs bucket by bucket. Their hashes are disjoint, so a full outer join is equivalent to a union."""
    joined = older.hint("merge").join(
        newer.withColumnRenamed("doc_id", "newer_id"), "hash", "full"
    )
    return joined.select("hash", coalesce("doc_id", "newer_id").alias("doc_id"))
