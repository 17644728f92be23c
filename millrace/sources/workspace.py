"""Manage the shared directory for checkpoints and for the output of queries that have no result path."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import JobError
from millrace.sources.parquet import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise JobError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path under the checkpoint directory for one job run."""
    return f"{get_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, truncating its lineage. The data survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def stage_as_parquet(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`checkpoint`, but stage input-sized data as Parquet for column pruning and predicate pushdown."""
    return write_parquet(
        rows,
        run_folder(rows.sparkSession, name),
        replace=False,
        partition_by=partition_by,
    )


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """Create a temporary :func:`run_folder` and delete it on exit. Its data must not be read after the block."""
    scratch_path = spark._jvm.org.apache.hadoop.fs.Path(run_folder(spark, job))
    file_system = scratch_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    file_system.mkdirs(scratch_path)
    try:
        yield scratch_path.toString()
    finally:
        file_system.delete(scratch_path, True)
