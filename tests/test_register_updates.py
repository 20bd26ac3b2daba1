"""Stored cases and counts are independent of update order, batching and redelivery."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from swabwise.jobs import register_updates as jobs
from swabwise.plans.loading_sql import COUNT_DELTAS, UPDATED_CASES
from swabwise.sources.versions import read_current
from tests.support import (
    NOON,
    assert_tables_equal,
    make_record,
    run_sql,
    collect_tuples,
    update,
    write_rows,
)

LATER = NOON + timedelta(hours=1)


@pytest.fixture
def deliveries(tmp_path, awkward_dir):
    """Return the edge-case updates as three out-of-order files, with the first delivered twice."""
    rows = pq.read_table(f"{awkward_dir}/case_updates.parquet").to_pylist()
    files = [
        write_rows(tmp_path / f"part{n}", "case_updates", rows[n::3]) for n in range(3)
    ]
    return [*files, files[0]]


def test_incremental_merges_match_single_merge(
    spark, tmp_path, awkward_dir, deliveries
):
    table_dir = f"{tmp_path}/table"
    jobs.store_cases(spark, f"{awkward_dir}/case_records.parquet", table_dir)
    for batch_index, updates_path in enumerate(deliveries):
        jobs.merge_updates(spark, updates_path, table_dir)
        if batch_index == 1:
            jobs.compact_cases(spark, table_dir)

    merged_df = jobs.current_cases(spark, table_dir)
    assert_tables_equal(merged_df.toArrow(), run_sql(awkward_dir, UPDATED_CASES))
    null_key_updates = run_sql(
        awkward_dir, "SELECT DISTINCT * FROM case_updates WHERE case_id IS NULL"
    )
    assert_tables_equal(
        jobs.get_quarantine_table(spark, table_dir).read().toArrow(), null_key_updates
    )


def test_stale_update_does_not_restore_withdrawn_case(spark, tmp_path):
    table_dir = f"{tmp_path}/table"
    register_path = write_rows(
        tmp_path / "register", "case_records", [make_record(1), make_record(2)]
    )
    jobs.store_cases(spark, register_path, table_dir)
    for change in (update(1, 1, LATER, withdrawn=True), update(2, 1, NOON, "positive")):
        updates_path = write_rows(
            tmp_path / str(change["update_id"]), "case_updates", [change]
        )
        jobs.merge_updates(spark, updates_path, table_dir)
        jobs.compact_cases(spark, table_dir)
    assert collect_tuples(jobs.current_cases(spark, table_dir), "case_id") == [(2,)]


def test_incremental_counts_match_full_recompute(
    spark, tmp_path, awkward_dir, deliveries
):
    register_path = f"{awkward_dir}/case_records.parquet"
    counts_dir = f"{tmp_path}/counts"
    jobs.store_counts(spark, register_path, counts_dir)
    for updates_path in deliveries:
        jobs.refresh_counts(spark, register_path, updates_path, counts_dir)

    expected_sql = f"""
        SELECT age_60_above, known_contact, (corona = 'positive')::INT AS label,
            cases_after AS cases
        FROM ({COUNT_DELTAS}) WHERE cases_after > 0"""
    counts = read_current(spark, counts_dir, "counts")
    assert_tables_equal(counts.toArrow(), run_sql(awkward_dir, expected_sql))
    latest_deltas = read_current(spark, counts_dir, "movement")
    assert set(collect_tuples(latest_deltas, "entered", "departed")) == {(0, 0)}
