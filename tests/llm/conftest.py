"""Spark settings that force large-table join strategies on small test tables."""

import pytest

_LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


@pytest.fixture
def shuffled_joins(spark):
    """Disable auto-broadcast and partition coalescing, and force many Arrow batches per task."""
    for key, value in _LARGE_TABLE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in _LARGE_TABLE_CONF:
        spark.conf.unset(key)
