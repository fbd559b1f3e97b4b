"""File system helpers that work on any storage supported by the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging directory, then move each data file atomically to the same relative
    path under ``folder``. After a failure, files that were not moved stay invisible to readers.
    """
    fs, staging_path = _resolve(
        spark, f"{qualify_path(spark, folder)}/_staged_{uuid.uuid4().hex}"
    )
    yield staging_path.toString()

    def publish(source_dir, target_dir: str) -> None:
        make_folder(spark, target_dir)
        for status in fs.listStatus(source_dir):
            name = status.getPath().getName()
            if status.isDirectory():
                publish(status.getPath(), f"{target_dir}/{name}")
            elif not name.startswith(("_", ".")):
                if not fs.rename(
                    status.getPath(), _resolve(spark, f"{target_dir}/{name}")[1]
                ):
                    raise OSError(f"could not move {name} into {target_dir}")

    publish(staging_path, folder)
    fs.delete(staging_path, True)
