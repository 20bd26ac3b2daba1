"""Apply corrections, new tests and withdrawals, which may be late, duplicated or out of order.

Conflicts are resolved by last-write-wins on `changed_at` (null sorts earliest), with ties going to
the higher `update_id`. Baseline rows from the register have neither, so any change supersedes them.
Withdrawn and undecided tests keep a tombstone row with a null label, so that a late-arriving older
change cannot restore them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swabwise.functions.coding import (
    has_definite_result,
    encode_outcome,
    encode_record_features,
)
from swabwise.functions.columns import alias_columns
from swabwise.schema import FEATURES, OUTCOME

_VERSION_COLUMNS = ("changed_at", "update_id")


def get_null_key_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates with a null `case_id`."""
    return updates.filter(F.col("case_id").isNull()).distinct()


def to_baseline_changes(
    cases: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Convert encoded cases to the `encode_latest_changes` schema, with null version columns."""
    return cases.select(
        "case_id",
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("bigint").alias("update_id"),
        "label",
        *features,
    )


def encode_latest_changes(
    updates: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Encode the latest change per `case_id`; `label` is null for withdrawn or undecided tests."""
    label = F.when(~_is_withdrawn(), encode_outcome())
    encoded = updates.withColumns({"label": label, **encode_record_features(features)})
    return get_latest_per_case(
        encoded.select("case_id", *_VERSION_COLUMNS, "label", *features)
    )


def status_change_struct() -> Column:
    """Build a (`changed_at`, `update_id`, `status`) struct that orders updates by version.

    `status` is the test outcome, 'undecided' or 'withdrawn'.
    """
    status = F.when(_is_withdrawn(), "withdrawn").otherwise(_result_status())
    return F.struct(*_VERSION_COLUMNS, status.alias("status"))


def with_previous_status(changes: DataFrame, records: DataFrame) -> DataFrame:
    """Add `earlier_status`: the status of each `case_id` in `records`, or 'new' if unmatched."""
    previous_statuses = _filter_to_changed_cases(records, changes).select(
        "case_id", _result_status().alias("earlier_status")
    )
    return changes.join(previous_statuses, "case_id", "left").fillna(
        {"earlier_status": "new"}
    )


def get_latest_per_case(changes: DataFrame) -> DataFrame:
    """Return the latest row per non-null `case_id`, deduplicating map-side before the shuffle."""
    payload_columns = [
        column
        for column in changes.columns
        if column not in ("case_id", *_VERSION_COLUMNS)
    ]
    return (
        changes.filter(F.col("case_id").isNotNull())
        .groupBy("case_id")
        .agg(F.max(F.struct(*_VERSION_COLUMNS, *payload_columns)).alias("winner"))
        .select("case_id", "winner.*")
    )


def filter_newer_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the changes newer than their stored row. Both inputs must be unique on `case_id`."""
    stored_versions = stored.filter(F.col("update_id").isNotNull()).select(
        "case_id", *_VERSION_COLUMNS
    )
    return _get_superseding_changes(
        changes, _filter_to_changed_cases(stored_versions, changes)
    ).drop("before")


def compute_group_deltas(
    changes: DataFrame, history: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return a delta row, with `entered` or `departed` set to 1, per group a case enters or leaves.

    `history` holds the baseline rows and all changes applied so far. `group_columns` must include
    the label. Changes that are already applied or superseded produce no deltas.
    """
    current_rows = get_latest_per_case(_filter_to_changed_cases(history, changes))
    before = {column: F.col("before")[column] for column in group_columns}
    after = {column: F.col(column) for column in group_columns}
    is_same_group = F.array(*before.values()).eqNullSafe(F.array(*after.values()))
    exit_delta = F.struct(
        *alias_columns({**before, "entered": F.lit(0), "departed": F.lit(1)})
    )
    entry_delta = F.struct(
        *alias_columns({**after, "entered": F.lit(1), "departed": F.lit(0)})
    )
    group_changes = _get_superseding_changes(changes, current_rows).filter(
        ~is_same_group
    )
    return group_changes.select(F.inline(F.array(exit_delta, entry_delta))).filter(
        "label IS NOT NULL"
    )


def apply_group_deltas(
    counts: DataFrame, deltas: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Apply deltas to group counts, giving `cases_before`, `entered`, `departed`, `cases_after`."""

    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return (
        counts.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            sum_or_zero("cases").alias("cases_before"),
            sum_or_zero("entered").alias("entered"),
            sum_or_zero("departed").alias("departed"),
            (
                sum_or_zero("cases") + sum_or_zero("entered") - sum_or_zero("departed")
            ).alias("cases_after"),
        )
    )


def _filter_to_changed_cases(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Semi-join a large table to the changed case IDs; a small batch needs no shuffle."""
    return df.join(changes.select("case_id"), "case_id", "left_semi")


def _get_superseding_changes(changes: DataFrame, current_rows: DataFrame) -> DataFrame:
    """Return the changes newer than the current row, with that row in the `before` struct."""
    before_images = current_rows.select("case_id", F.struct("*").alias("before"))
    current_version = F.struct(
        *[F.col("before")[column].alias(column) for column in _VERSION_COLUMNS]
    )
    return changes.join(before_images, "case_id", "left").filter(
        F.struct(*_VERSION_COLUMNS) > current_version
    )


def _is_withdrawn() -> Column:
    return F.col("withdrawn").eqNullSafe(True)


def _result_status() -> Column:
    return F.when(has_definite_result(), F.col(OUTCOME)).otherwise("undecided")
