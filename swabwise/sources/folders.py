"""File system utilities for any storage Spark can access: local, HDFS or an object store."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def names_descending(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Iterate in descending order over the names that match a glob, fetching each name lazily."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return (
        status.getPath().getName()
        for status in reversed(file_system.globStatus(hadoop_path))
    )


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and its parents if they do not exist, and return its path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")
    return folder


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write a small text file, failing if it already exists unless `overwrite` is set."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, overwrite)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return getattr(spark._jvm, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named work folder under the cluster's shared checkpoint folder."""
    return make_folder(
        spark, f"{_get_shared_root(spark)}/swabwise/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def staging_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new work folder for intermediate files and delete it on exit."""
    folder = create_work_folder(spark, purpose)
    try:
        yield folder
    finally:
        remove_work_folder(spark, folder)


def remove_work_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on a folder that the caller has just created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def _get_shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return the local-mode fallback for the shared root: a temp folder deleted at process exit."""
    folder = tempfile.mkdtemp(prefix="swabwise-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop (FileSystem, Path) pair, which PySpark exposes only via the JVM gateway."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
