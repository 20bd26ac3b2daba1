"""Versioned output folders with atomic commits.

    output/
      v00000001/   cases/  model/  _COMPLETE
      v00000002/   cases/  model/  _COMPLETE     <- current
      v00000003/   cases/                        <- in progress or aborted
      _NEWEST                                    <- "v00000003", so readers can skip a listing

Every write goes to a new numbered folder and readers use the latest complete one. As a result,
reruns create no duplicates, related tables are committed together, and a failed run leaves the
previous output readable. Nothing is deleted here; expiring old versions is up to the folder's
owner. Each folder supports only one writer at a time.
"""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from fnmatch import fnmatchcase

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from swabwise.parallel import map_concurrently
from swabwise.sources import folders

_log = logging.getLogger(__name__)

_VERSION_GLOB = "v" + "[0-9]" * 8
_COMMIT_MARKER = "_COMPLETE"
_LATEST_POINTER = "_NEWEST"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an empty folder that is committed as the current version if the block succeeds."""
    latest = next(_iter_versions(spark, folder), None)
    number = parse_version_number(latest) + 1 if latest else 1
    # Update the pointer first so that it never lags behind an existing version.
    folders.write_text(
        spark,
        f"{folder}/{_LATEST_POINTER}",
        _format_version_name(number),
        overwrite=True,
    )
    version = folders.make_folder(spark, f"{folder}/{_format_version_name(number)}")
    yield version
    folders.write_text(spark, f"{version}/{_COMMIT_MARKER}", "")
    _log.info("Completed %s", version)


def iter_complete_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of all complete versions, newest first."""
    for version in _iter_versions(spark, folder):
        if folders.exists(spark, f"{version}/{_COMMIT_MARKER}"):
            yield version


def find_current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or None."""
    return next(iter_complete_versions(spark, folder), None)


def require_current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version, or raise FileNotFoundError."""
    version = find_current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"{folder} holds no complete version")
    return version


def parse_version_number(version: str) -> int:
    """Extract the version number from a version path."""
    return int(version.rpartition("/v")[2])


def write_tables(
    spark: SparkSession, version: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write Parquet tables concurrently into an uncommitted version."""
    map_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{version}/{name}"), tables
    )


def publish_version(spark: SparkSession, folder: str, **tables: DataFrame) -> None:
    """Publish the given tables as Parquet in a new version of `folder`."""
    with new_version(spark, folder) as version:
        write_tables(spark, version, tables)


def read_current(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one Parquet table from the current version."""
    return spark.read.parquet(f"{require_current_version(spark, folder)}/{table}")


def _format_version_name(number: int) -> str:
    return f"v{number:08d}"


def _iter_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield all versions, newest first. List the folder only on a gap or an unreadable pointer."""
    number = _read_latest_pointer(spark, folder)
    while number and folders.exists(spark, f"{folder}/{_format_version_name(number)}"):
        yield f"{folder}/{_format_version_name(number)}"
        number -= 1
    if number != 0:
        names = folders.names_descending(spark, folder, _VERSION_GLOB)
        yield from (
            f"{folder}/{name}"
            for name in names
            if number is None or name < _format_version_name(number)
        )


def _read_latest_pointer(spark: SparkSession, folder: str) -> int | None:
    """Return the latest version number, or None if the pointer is missing or being rewritten."""
    if not folders.exists(spark, f"{folder}/{_LATEST_POINTER}"):
        return None
    try:
        name = folders.read_text(spark, f"{folder}/{_LATEST_POINTER}")
    except Py4JJavaError:
        return None
    return int(name[1:]) if fnmatchcase(name, _VERSION_GLOB) else None
