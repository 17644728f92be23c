"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be overwritten while it is being read, and an interrupted job leaves a mix of old and new
files. Each commit is therefore written to a new directory and becomes visible only after a small version file,
which lists the table's current data directories, has been published::

    TABLE/data/<write id>/part=2023-01/*.parquet
    TABLE/versions/0000000007.json

Directories from an interrupted write are never listed, so they are never read. A table supports one writer job at
a time, whose threads may share one ``VersionedTable``.
"""

import json
import threading
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from millrace.errors import JobError
from millrace.sources.files import StoragePath
from millrace.sources.local import local_frame

_PARTITION_COLUMN = "part"

# Spark's directory name for a null partition value. An unpartitioned table stores all its rows there.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each task writes one file per partition it has rows for. Above this threshold, an extra shuffle is cheaper.
_MAX_FILES_PER_TASK = 32


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: each partition's data directories and the writer's progress metadata (``notes``)."""

    number: int
    schema: str
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A table opened at its latest version, or created empty if it does not exist.

    ``partition_by`` is a low-cardinality expression over the table's columns, such as a month. Data is rewritten
    per partition: a commit overwrites some partitions and keeps the files of the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self._root = StoragePath(spark, path)
        self._partition = (
            lit(None).cast("int") if partition_by is None else partition_by
        )
        self._publishing = threading.Lock()
        self.version = _load_latest_version(self._root)
        if self.version is None:
            self._publish(TableVersion(0, schema))
        elif StructType.fromDDL(self.version.schema) != StructType.fromDDL(schema):
            raise JobError(
                f"{path} holds a table with another schema: {self.version.schema}"
            )

    @property
    def partitions(self) -> set[str]:
        """The names of the non-empty partitions."""
        return set(self.version.folders)

    @property
    def notes(self) -> Mapping:
        return self.version.notes

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only the given partitions. Later commits do not affect the result."""
        return _read_version(self.spark, self._root, self.version, partitions)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        keys_df = df.select(self._partition.alias(_PARTITION_COLUMN)).distinct()
        return {
            name or _DEFAULT_PARTITION
            for (name,) in keys_df.selectExpr(f"string({_PARTITION_COLUMN})").collect()
        }

    def changed_since(self, version_number: int) -> set[str]:
        """Return the partitions that were added, rewritten or emptied after the given version."""
        old = _load_version(self._root, version_number).folders
        new = self.version.folders
        return {
            partition
            for partition in old.keys() | new.keys()
            if old.get(partition) != new.get(partition)
        }

    def commit(
        self,
        df: DataFrame,
        *,
        replacing: Collection[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Atomically truncate the partitions in ``replacing``, append ``df`` and update the ``notes`` metadata."""
        write_dir = f"data/{uuid.uuid4().hex}"
        target_path = self._root / write_dir
        output_df = df.to(StructType.fromDDL(self.version.schema)).withColumn(
            _PARTITION_COLUMN, self._partition
        )
        if len(replacing) > _MAX_FILES_PER_TASK:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(str(target_path))

        with self._publishing:
            folders = {
                name: list(paths)
                for name, paths in self.version.folders.items()
                if name not in replacing
            }
            for name in target_path.names():
                column, _, partition = name.partition("=")
                if column == _PARTITION_COLUMN:
                    folders.setdefault(unquote(partition), []).append(
                        f"{write_dir}/{name}"
                    )
            updated_notes = {**self.notes, **(notes or {})}
            self._publish(
                TableVersion(
                    self.version.number + 1, self.version.schema, folders, updated_notes
                )
            )

    def overwrite(self, df: DataFrame, *, notes: Mapping | None = None) -> None:
        """Atomically overwrite the whole table. ``df`` may be derived from :meth:`read`."""
        self.commit(df, replacing=self.partitions, notes=notes)

    def _publish(self, version: TableVersion) -> None:
        _get_version_path(self._root, version.number).publish(
            json.dumps(asdict(version)).encode()
        )
        self.version = version


def read_versioned(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest snapshot of an existing versioned table."""
    root = StoragePath(spark, table_path)
    return _read_version(spark, root, _require_latest_version(root), None)


def superseded_folders(spark: SparkSession, table_path: str) -> DataFrame:
    """List data directories not referenced by the current version. They can be deleted once no job is running."""
    root = StoragePath(spark, table_path)
    referenced_dirs = {
        folder
        for folders in _require_latest_version(root).folders.values()
        for folder in folders
    }
    all_dirs = [
        f"data/{write_id}/{name}"
        for write_id in (root / "data").names()
        for name in (root / f"data/{write_id}").names()
        if name.startswith(f"{_PARTITION_COLUMN}=")
    ]
    unreferenced_dirs = [
        {"folder": f"{root}/{folder}"}
        for folder in all_dirs
        if folder not in referenced_dirs
    ]
    return local_frame(spark, unreferenced_dirs, "folder string")


def _get_version_path(root: StoragePath, version_number: int) -> StoragePath:
    return root / f"versions/{version_number:010d}.json"


def _load_version(root: StoragePath, version_number: int) -> TableVersion:
    return TableVersion(
        **json.loads(_get_version_path(root, version_number).read_text())
    )


def _load_latest_version(root: StoragePath) -> TableVersion | None:
    versions = [
        int(name.removesuffix(".json"))
        for name in (root / "versions").names()
        if name.endswith(".json")
    ]
    return _load_version(root, max(versions)) if versions else None


def _require_latest_version(root: StoragePath) -> TableVersion:
    version = _load_latest_version(root)
    if version is None:
        raise JobError(f"{root} holds no versioned table")
    return version


def _read_version(
    spark: SparkSession,
    root: StoragePath,
    version: TableVersion,
    partitions: Collection[str] | None,
) -> DataFrame:
    paths = [
        f"{root}/{folder}"
        for partition, folders in version.folders.items()
        if partitions is None or partition in partitions
        for folder in folders
    ]
    return (
        spark.read.schema(version.schema).parquet(*paths)
        if paths
        else local_frame(spark, [], version.schema)
    )
