"""Helpers for starting streaming queries and writing each micro-batch exactly once."""

import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swabwise.sources import folders
from swabwise.sources.versions import find_current_version, new_version

# Store unbounded state in RocksDB so that it can exceed available memory.
UNBOUNDED_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Use few shuffle partitions for small, bounded state. Otherwise most partitions would be empty,
# yet each would still write a file per batch.
BOUNDED_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

_conf_lock = Lock()


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query checkpointed in `output_dir`, triggered by `interval` or `availableNow`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/checkpoint"
    )


@contextmanager
def query_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` to queries started in this block, then restore the session config."""
    with _conf_lock, ExitStack() as stack:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


def make_versioned_sink(
    output_dir: str,
    write_batch: Callable[[DataFrame, str], None],
    keep_versions: int | None = None,
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent `foreachBatch` sink that writes one version per batch via `write_batch`.

    Spark replays the last batch after a crash. The batch ID is stored with each version, so an
    already committed batch is skipped. If `keep_versions` is set, the sink retains only that many
    of the versions it created; versions from earlier runs are never deleted.
    """
    if keep_versions is not None and keep_versions < 1:
        raise ValueError("the current version must be kept")
    created_versions = deque()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        current_version = find_current_version(spark, output_dir)
        if current_version and folders.read_text(
            spark, f"{current_version}/batch_id"
        ) == str(batch_id):
            # Stateful operators commit their state only after their output has been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with new_version(spark, output_dir) as version_dir:
            write_batch(batch_df, version_dir)
            folders.write_text(spark, f"{version_dir}/batch_id", str(batch_id))
        if keep_versions:
            created_versions.append(version_dir)
            if len(created_versions) > keep_versions:
                folders.remove_work_folder(spark, created_versions.popleft())

    return commit_batch


def make_partitioned_sink(
    table_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` sink for stateless queries that appends `transform(batch_df)`.

    Each batch is written to a hidden staging directory, then moved to the partition `batch=<id>`.
    If that partition exists, the batch is being replayed after a crash and is skipped.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        partition_dir = f"{table_dir}/batch={batch_id}"
        if not folders.exists(spark, partition_dir):
            staging_dir = f"{table_dir}/_pending-{uuid.uuid4().hex}"
            transform(batch_df).write.parquet(staging_dir)
            folders.move_path(spark, staging_dir, partition_dir)

    return append_batch
