"""Jobs that incrementally apply register corrections to the stored cases and counts.

Updates are idempotent, and the result does not depend on their arrival order or batching.
"""

from pyspark.sql import DataFrame, SparkSession

from swabwise.jobs.inputs import read_registered_cases
from swabwise.operators import updates as changes
from swabwise.operators.tally import aggregate_case_counts
from swabwise.schema import FEATURES, TABLE_SCHEMAS, columns_to_ddl
from swabwise.sources import folders
from swabwise.sources.keyed_table import KeyedTable
from swabwise.sources.small_frames import materialize
from swabwise.sources.tables import read_table_at, write_and_reload
from swabwise.sources.versions import (
    require_current_version,
    new_version,
    publish_version,
    read_current,
    write_tables,
)

COUNTED_FEATURES = ("age_60_above", "known_contact")

_TIMESTAMPED_CASE_SCHEMA = (
    "case_id bigint, changed_at timestamp_ntz, update_id bigint, label int"
)


def store_cases(spark: SparkSession, register_dir: str, table_dir: str) -> None:
    """Store the register as an encoded table that supports upserts."""
    _get_case_table(spark, table_dir).replace(
        changes.to_baseline_changes(read_registered_cases(spark, register_dir))
    )


def merge_updates(spark: SparkSession, update_dir: str, table_dir: str) -> None:
    """Upsert updates into the case table, writing only the changed records."""
    updates = read_table_at(spark, update_dir, "case_updates")
    quarantine_updates(changes.get_null_key_updates(updates), table_dir)
    table = _get_case_table(spark, table_dir)
    table.upsert(
        changes.filter_newer_changes(
            changes.encode_latest_changes(updates), table.read()
        )
    )


def compact_cases(spark: SparkSession, table_dir: str) -> None:
    """Rewrite the case table with all upserts applied, so that reads need no join."""
    table = _get_case_table(spark, table_dir)
    table.replace(table.read())


def current_cases(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the cases with all upserts applied; `update_id` is null for cases never updated."""
    return (
        _get_case_table(spark, table_dir)
        .read()
        .filter("label IS NOT NULL")
        .drop("changed_at")
    )


def get_quarantine_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the table of updates quarantined for having a null `case_id`."""
    return KeyedTable(
        spark, f"{table_dir}/quarantine", "update_id", TABLE_SCHEMAS["case_updates"]
    )


def quarantine_updates(updates: DataFrame, table_dir: str) -> None:
    """Upsert already deduplicated updates into the quarantine table. No-op for empty input."""
    if not updates.isEmpty():
        get_quarantine_table(updates.sparkSession, table_dir).upsert(updates)


def store_counts(spark: SparkSession, register_dir: str, counts_dir: str) -> None:
    """Store the register's `counts` by age, exposure and label."""
    cases = read_registered_cases(spark, register_dir, COUNTED_FEATURES)
    publish_version(
        spark, counts_dir, counts=aggregate_case_counts(cases, COUNTED_FEATURES)
    )


def refresh_counts(
    spark: SparkSession, register_dir: str, update_dir: str, counts_dir: str
) -> None:
    """Incrementally update the stored counts without re-aggregating unchanged cases.

    `register_dir` must be the register the counts were built from. The new `counts`, their deltas
    (`movement`), this run's changes (`applied`) and previous changes (`earlier`) are committed as
    one version, so an interrupted run cannot double-count and older versions are never needed.
    """
    group_columns = [*COUNTED_FEATURES, "label"]
    counts = read_current(spark, counts_dir, "counts")
    updates = read_table_at(spark, update_dir, "case_updates")
    history = changes.to_baseline_changes(
        read_registered_cases(spark, register_dir), COUNTED_FEATURES
    )
    tables = {}
    if applied_paths := _get_uncounted_update_paths(spark, counts_dir):
        previous_changes = spark.read.schema(history.schema).parquet(*applied_paths)
        history, tables["earlier"] = history.unionByName(
            previous_changes
        ), changes.get_latest_per_case(previous_changes)

    with new_version(spark, counts_dir) as version_dir:
        latest_changes = write_and_reload(
            version_dir,
            changes.encode_latest_changes(updates, COUNTED_FEATURES),
            "applied",
        )
        deltas = changes.compute_group_deltas(latest_changes, history, group_columns)
        count_changes = materialize(
            changes.apply_group_deltas(counts, deltas, group_columns)
        )
        updated_counts = count_changes.selectExpr(
            *group_columns, "cases_after AS cases"
        ).filter("cases > 0")
        write_tables(
            spark,
            version_dir,
            {"movement": count_changes, "counts": updated_counts, **tables},
        )


def _get_case_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    schema = f"{_TIMESTAMPED_CASE_SCHEMA}, {columns_to_ddl(FEATURES, 'int')}"
    return KeyedTable(spark, f"{table_dir}/cases", "case_id", schema)


def _get_uncounted_update_paths(spark: SparkSession, counts_dir: str) -> list[str]:
    paths = [
        f"{require_current_version(spark, counts_dir)}/{table}"
        for table in ("applied", "earlier")
    ]
    return [path for path in paths if folders.exists(spark, path)]
