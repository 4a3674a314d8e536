"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob matches any file or folder."""
    fs, hadoop_path = _resolve(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require(spark: SparkSession, path: str, what: str) -> None:
    """Raise `FileNotFoundError` if ``path`` is missing. ``what`` describes the expected contents in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {what} found at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a folder or a glob."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename_to_final_path(spark, staging_path, path)


def rename_to_final_path(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a file or folder staged by this run to its final path, which must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(_resolve(spark, draft)[1], hadoop_path):
        raise FileExistsError(f"Could not create {path}")


class TemporaryFolder:
    """A randomly named temporary folder. The library never deletes anything outside these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder now rather than when the application exits."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
