"""Small-file I/O through the Hadoop FileSystem API, which supports any path Spark can read."""

import copy
import functools
import inspect
import os
import re
import uuid
from collections.abc import Callable
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import JobError


class StoragePath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._text = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(self._text)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoragePath":
        child = copy.copy(self)
        child._text, child._path = f"{self._text}/{name}", self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes when the file, or the set of files in the directory, is replaced."""
        status = self._fs.getFileStatus(self._path)
        return f"{status.getPath().toString()} {self.size()} {status.getModificationTime()}"

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        children = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        return sorted(child.rpartition("/")[2] for child in self._texts(children))

    def holds_input_of(self, df: DataFrame) -> bool:
        """Return whether any input file of ``df`` is under this directory."""
        dir_uri = urlsplit(self._fs.makeQualified(self._path).toUri().toString())
        input_uris = map(urlsplit, self._texts(df._jdf.inputFiles()))
        return any(
            uri.netloc == dir_uri.netloc and uri.path.startswith(f"{dir_uri.path}/")
            for uri in input_uris
        )

    def holds(self, other: "StoragePath") -> bool:
        """Return whether ``other``, or any of its glob matches, is this directory or is under it."""
        glob_matches = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            other._fs.globStatus(other._path)
        )
        candidate_paths = [
            other._fs.makeQualified(other._path).toString(),
            *(self._texts(glob_matches) if glob_matches else []),
        ]
        dir_prefix = _canonicalize_path(self._fs.makeQualified(self._path).toString())
        return any(
            _canonicalize_path(path).startswith(dir_prefix) for path in candidate_paths
        )

    def read_bytes(self) -> bytes:
        if not self.is_file():
            raise JobError(f"There is no file {self}")
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def publish(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self._text)
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._text)

    def _texts(self, java_array) -> list[str]:
        """Fetch a Java array's elements as strings in one batch, since a directory may contain a million files."""
        return (
            self._jvm.scala.Predef.genericWrapArray(java_array)
            .mkString("\n")
            .splitlines()
        )


def _canonicalize_path(qualified_path: str) -> str:
    """Resolve local symlinks in a qualified path and ensure a trailing slash."""
    is_local = qualified_path.startswith("file:")
    return (
        os.path.realpath(qualified_path.removeprefix("file:"))
        if is_local
        else qualified_path
    ).rstrip("/") + "/"


def overwrites(*outputs: str) -> Callable:
    """Declare the paths a job overwrites, as parameter names optionally followed by ``/SUBDIR``.

    Before running, the job raises ``JobError`` if an output equals or contains any of its other ``*_path`` or
    ``*_dir`` arguments.
    """

    def decorator(job: Callable) -> Callable:
        @functools.wraps(job)
        def wrapper(spark: SparkSession, *args, **kwargs):
            bound_args = (
                inspect.signature(job).bind(spark, *args, **kwargs).arguments.items()
            )
            paths = {
                name: StoragePath(spark, value)
                for name, value in bound_args
                if value and name.endswith(("_path", "_dir"))
            }
            for output, _, subdir in (output.partition("/") for output in outputs):
                if output not in paths:
                    continue
                target = paths[output] / subdir if subdir else paths[output]
                if conflicts := [
                    name
                    for name, path in paths.items()
                    if name != output and target.holds(path)
                ]:
                    raise JobError(
                        f"{target} is not replaced, because it holds the job's {conflicts[0]}"
                    )
            return job(spark, *args, **kwargs)

        return wrapper

    return decorator


def require_safe_overwrite(
    spark: SparkSession, path: str, entry_pattern: str, df: DataFrame | None = None
) -> None:
    """Guard against a mistyped output path, since a Spark overwrite deletes everything at that path.

    The path must either not exist or be a previous output: a directory whose entries are all hidden or match the
    regex ``entry_pattern``, and that contains no input files of ``df``.
    """
    target = StoragePath(spark, path)
    entries = [name for name in target.names() if not name.startswith(("_", "."))]
    if target.is_file() or not all(
        re.fullmatch(entry_pattern, name) for name in entries
    ):
        raise JobError(
            f"{path} is not replaced, because it holds something other than an earlier result"
        )
    if entries and df is not None and target.holds_input_of(df):
        raise JobError(f"{path} is not replaced, because the job reads from it")
