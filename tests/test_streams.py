"""Tests for exactly-once stream processing across restarts, crashes and late-arriving data."""

import os
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from swabwise.jobs.register_updates import get_quarantine_table
from swabwise.models.forest import ForestSpec, fit_forest
from swabwise.models.scoring import answer_requests
from swabwise.models.store import publish_model
from swabwise.schema import CASE_FILE_HEADER
from swabwise.sources import folders
from swabwise.sources.keyed_table import KeyedTable
from swabwise.sources.tables import STREAM_SOURCE_OPTIONS
from swabwise.sources.versions import read_current
from swabwise.streaming import cases, live_accuracy, requests, retraining
from swabwise.streaming.combine import combine_duplicates
from tests.support import (
    NOON,
    make_request,
    make_df,
    make_record,
    make_counts_df,
    collect_tuples,
    update,
    write_rows,
)

SMALL_FOREST = ForestSpec(trees=5, features=("fever",))
A_YEAR_LATER = NOON + timedelta(days=366)


class Inbox:
    """A streaming source directory for one table; each `receive` call adds a Parquet file."""

    def __init__(self, parent_dir, table):
        self.path = f"{parent_dir}/{table}"
        self._table = table
        self._numbers = count()
        os.mkdir(self.path)

    def receive(self, *rows):
        write_rows(f"{self.path}/{next(self._numbers)}.parquet", self._table, rows)


@pytest.fixture
def output_dir(tmp_path):
    return f"{tmp_path}/output"


def run_stream(start_query):
    start_query().awaitTermination()


def run_with_simulated_crash(start_query, output_dir):
    """Run a query, then delete its last checkpoint commit to simulate a crash after the write."""
    run_stream(start_query)
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_loads_each_file_once_regardless_of_modification_time(
    spark, tmp_path, output_dir
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    content = f"{CASE_FILE_HEADER}\nT1,,,TRUE,,,,positive,,,,\n"
    start_query = partial(cases.start_loading_files, spark, str(input_dir), output_dir)
    (input_dir / "a.csv").write_text(content)
    run_with_simulated_crash(start_query, output_dir)
    (input_dir / "resent.csv").write_text(content)
    os.utime(input_dir / "resent.csv", (86_400, 86_400))
    run_stream(start_query)
    loaded_rows = collect_tuples(
        cases.read_loaded_cases(spark, output_dir), "file_name", "fever"
    )
    assert loaded_rows == [("a.csv", 1), ("resent.csv", 1)]


def test_insights_are_readable_after_every_batch(spark, tmp_path, output_dir):
    record_source = Inbox(tmp_path, "case_records")
    start_query = partial(cases.start_insights, spark, record_source.path, output_dir)
    columns = ("cases", "avg_fever", "last_reported_at")
    record_source.receive(
        make_record(1, fever="true", reported_at=A_YEAR_LATER),
        make_record(2, "pending"),
    )
    run_with_simulated_crash(start_query, output_dir)
    assert collect_tuples(cases.read_insights(spark, output_dir), *columns) == [
        (1, 1.0, A_YEAR_LATER)
    ]
    record_source.receive(make_record(3))
    run_stream(start_query)
    assert collect_tuples(cases.read_insights(spark, output_dir), *columns) == [
        (2, 0.5, A_YEAR_LATER)
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_expires_its_own_versions_without_listing_history(
    spark, tmp_path, output_dir, monkeypatch
):
    record_source = Inbox(tmp_path, "case_records")
    start_query = partial(
        cases.start_insights, spark, record_source.path, output_dir, keep_versions=2
    )
    record_source.receive(make_record(0))
    run_stream(start_query)
    for case_id in range(1, 41):
        record_source.receive(make_record(case_id))
    monkeypatch.delitem(STREAM_SOURCE_OPTIONS, "maxBytesPerTrigger")
    monkeypatch.setitem(STREAM_SOURCE_OPTIONS, "maxFilesPerTrigger", "1")
    monkeypatch.delattr(folders, "names_descending")
    run_stream(start_query)
    assert collect_tuples(cases.read_insights(spark, output_dir), "cases") == [(41,)]
    assert sorted(int(path.name[1:]) for path in Path(output_dir).glob("v*")) == [
        1,
        40,
        41,
    ]


def test_updates_to_known_cases_skip_table_reads_and_quarantine(
    spark, tmp_path, output_dir, monkeypatch
):
    register_path = write_rows(tmp_path / "register", "case_records", [make_record(1)])
    update_source = Inbox(tmp_path, "case_updates")
    start_query = partial(
        cases.start_case_updates, spark, update_source.path, register_path, output_dir
    )
    update_source.receive(update(1, 1, NOON))
    run_stream(start_query)
    update_source.receive(update(2, 1, NOON, "positive"))
    with monkeypatch.context() as patched:
        patched.delattr(cases, "read_table_at")
        patched.delattr(KeyedTable, "read")
        run_stream(start_query)
    assert collect_tuples(cases.read_case_statuses(spark, output_dir)) == [
        (1, 2, "negative", "positive")
    ]
    assert not Path(output_dir, "quarantine").exists()


def test_late_update_does_not_overwrite_newer_update(spark, tmp_path, output_dir):
    register_path = write_rows(
        tmp_path / "register", "case_records", [make_record(1), make_record(2, None)]
    )
    update_source = Inbox(tmp_path, "case_updates")
    start_query = partial(
        cases.start_case_updates, spark, update_source.path, register_path, output_dir
    )
    null_key_update = update(9, None, NOON)
    update_source.receive(
        update(1, 1, A_YEAR_LATER, withdrawn=True), update(2, 2, None), null_key_update
    )
    run_with_simulated_crash(start_query, output_dir)
    update_source.receive(update(3, 1, NOON), update(4, 2, None, "positive"))
    update_source.receive(update(5, 3, NOON), null_key_update)
    run_stream(start_query)
    assert collect_tuples(cases.read_case_statuses(spark, output_dir)) == [
        (1, 1, "negative", "withdrawn"),
        (2, 4, "undecided", "positive"),
        (3, 5, "new", "negative"),
    ]
    assert collect_tuples(
        get_quarantine_table(spark, output_dir).read(), "update_id"
    ) == [(9,)]


def test_scoring_keeps_original_model_after_restart(spark, tmp_path, output_dir):
    request_source = Inbox(tmp_path, "score_requests")
    model_dir = f"{tmp_path}/model"
    start_query = partial(
        requests.start_scoring, spark, request_source.path, model_dir, output_dir
    )
    original_model, newer_model = (
        fit_forest(
            make_counts_df(spark, [({"fever": 1}, label, 90), ({}, 1 - label, 90)]),
            SMALL_FOREST,
        )
        for label in (1, 0)
    )
    rows = [make_request(1, fever=True), make_request(2), make_request(1, fever=True)]
    publish_model(spark, original_model, model_dir)
    request_source.receive(rows[0])
    run_with_simulated_crash(start_query, output_dir)
    publish_model(spark, newer_model, model_dir)
    request_source.receive(*rows[1:])
    run_stream(start_query)

    requests_df = make_df(spark, "score_requests", rows)
    expected_df = answer_requests(
        requests_df, original_model.risk_table(spark), distinct=False
    )
    assert collect_tuples(requests.read_answers(spark, output_dir)) == collect_tuples(
        expected_df
    )


def test_hourly_counts_include_late_requests_and_ignore_duplicates(
    spark, tmp_path, output_dir
):
    request_source = Inbox(tmp_path, "score_requests")
    start_query = partial(
        requests.start_hourly_counts, spark, request_source.path, output_dir
    )
    first_request = make_request(
        1, submitted_at=NOON + timedelta(minutes=59), fever=True
    )
    request_source.receive(first_request, make_request(2, received_at=A_YEAR_LATER))
    run_with_simulated_crash(start_query, output_dir)
    request_source.receive(
        first_request,
        make_request(3, submitted_at=NOON, received_at=A_YEAR_LATER, age_60=True),
    )
    run_stream(start_query)
    hourly_counts = collect_tuples(requests.read_hourly_counts(spark, output_dir))
    assert hourly_counts == [(NOON, 2, 1, 1, 0), (A_YEAR_LATER, 1, 0, 0, 0)]


def test_joins_scores_and_results_in_either_order_across_restarts(
    spark, tmp_path, output_dir
):
    score_source = Inbox(tmp_path, "triage_scores")
    record_source = Inbox(tmp_path, "case_records")
    start_query = partial(
        live_accuracy.start_live_accuracy,
        spark,
        score_source.path,
        record_source.path,
        output_dir,
    )
    score_source.receive(
        (1, 1, None, NOON, 0.1), (2, 1, None, NOON, 0.1), (3, 3, None, NOON, 0.9)
    )
    record_source.receive(make_record(2), make_record(3, "positive"))
    run_with_simulated_crash(start_query, output_dir)
    assert collect_tuples(
        read_current(spark, output_dir, "waiting"), "case_id", "cases"
    ) == [(1, 2)]
    score_source.receive((4, 2, None, A_YEAR_LATER, 0.2), (5, 7, None, NOON, 0.2))
    score_source.receive((6, 8, None, NOON, 0.2))
    record_source.receive(make_record(1, "positive"), make_record(8, "other"))
    run_stream(start_query)
    metrics = collect_tuples(live_accuracy.read_live_accuracy(spark, output_dir))
    assert metrics == [(None, NOON.date(), 4, 2, 2, 0.5)]

    assert collect_tuples(
        read_current(spark, output_dir, "waiting"), "case_id", "cases"
    ) == [(7, 1)]
    assert spark.read.format("statestore").load(f"{output_dir}/checkpoint").count() == 5


def test_live_scoring_switches_only_to_better_model(spark, tmp_path, output_dir):
    record_source = Inbox(tmp_path, "case_records")
    request_source = Inbox(tmp_path, "score_requests")
    model_dir = f"{tmp_path}/model"
    start_training = partial(
        retraining.start_retraining,
        spark,
        record_source.path,
        model_dir,
        spec=SMALL_FOREST,
    )
    start_scoring = partial(
        retraining.start_live_scoring, spark, request_source.path, model_dir, output_dir
    )
    with pytest.raises(FileNotFoundError, match="no model"):
        start_scoring()
    batches = [
        [make_record(case_id) for case_id in range(100)],
        [make_record(case_id, "positive", fever="true") for case_id in range(100, 200)],
        [make_record(200, "pending")],
    ]
    for request_id, batch in enumerate(batches):
        record_source.receive(*batch)
        run_with_simulated_crash(start_training, model_dir)
        request_source.receive(make_request(request_id, fever=True))
        run_with_simulated_crash(start_scoring, output_dir)
    responses_df = retraining.read_live_answers(spark, output_dir)
    predictions = collect_tuples(
        responses_df, "request_id", "model_version", "prediction"
    )
    assert predictions == [(0, 1, 0), (1, 2, 1), (2, 2, 1)]


@pytest.mark.parametrize("rows_per_fold", [1, 1_000_000])
def test_combine_duplicates_preserves_counts_per_key(spark, rows_per_fold):
    df = spark.range(30_000, numPartitions=2).selectExpr("nullif(id % 3, 0) AS key")
    combined_df = combine_duplicates(df, "copies", rows_per_fold)
    assert collect_tuples(combined_df.groupBy("key").sum("copies")) == collect_tuples(
        df.groupBy("key").count()
    )
    assert combined_df.count() <= 12
