"""Staging tables on shared cluster storage, so intermediate results survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from swabwise.sources.folders import staging_folder, create_work_folder
from swabwise.sources.tables import write_and_reload

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write and reload `df`, retaining the table so lazy results can depend on it."""
    return _write_staging_table(create_work_folder(df.sparkSession, purpose), df)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function that materializes DataFrames as temporary tables, all deleted on exit."""
    with staging_folder(spark, purpose) as folder:
        yield lambda df: _write_staging_table(folder, df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _write_staging_table(folder: str, df: DataFrame) -> DataFrame:
    """Write and reload a table, cleaning up shuffle files immediately instead of waiting for GC."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_and_reload(folder, df, uuid.uuid4().hex)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
