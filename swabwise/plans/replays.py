"""Queries that replay full tables through a streaming job and return its final output.

Rows arrive in batches. Except for the live model swap, the job stops after each batch and restarts
from its checkpoint, as a scheduled job would.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swabwise.jobs.forest_training import train_forest
from swabwise.parallel import map_concurrently
from swabwise.sources.case_files import Layout
from swabwise.sources.folders import staging_folder, create_work_folder
from swabwise.sources.tables import read_table, table_path
from swabwise.sources.versions import find_current_version
from swabwise.streaming import cases, live_accuracy, requests, retraining
from swabwise.streaming.replay import Replay, Timeline

NUM_REPLAY_BATCHES = 2

_ARRIVAL_TIME_COLUMNS = {
    "case_records": "reported_at",
    "case_updates": "received_at",
    "score_requests": "received_at",
    "triage_scores": "scored_at",
}
# These columns are most of `case_records` by size and no stream reads them, so replays drop them.
_UNUSED_COLUMNS = ("person_id", "site_id", "test_date", "remark")
_POLL_INTERVAL = "100 milliseconds"


def stream_load_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each arriving CSV file into the encoded case table exactly once."""
    output_dir = create_work_folder(spark, "stream_load_case_files")
    with staging_folder(spark, "replay") as folder:
        file_replay = Replay.of_case_files(
            read_table(spark, data_dir, "case_file_lines"), NUM_REPLAY_BATCHES, folder
        )
        start = partial(cases.start_loading_files, spark, file_replay.inbox, output_dir)
        _run_replay_batches([file_replay], partial(start, layout=Layout.RESTORED))
    return cases.read_loaded_cases(spark, output_dir)


def stream_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate counts and symptom prevalence by age and exposure as cases arrive."""
    output_dir = create_work_folder(spark, "stream_insights")
    with staging_folder(spark, "replay") as folder:
        [case_replay] = _prepare_replays(spark, data_dir, folder, "case_records")
        _run_replay_batches(
            [case_replay],
            partial(cases.start_insights, spark, case_replay.inbox, output_dir),
        )
    return cases.read_insights(spark, output_dir)


def stream_case_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each updated case's latest status, handling late, duplicate and out-of-order updates."""
    output_dir = create_work_folder(spark, "stream_case_updates")
    register_dir = table_path(data_dir, "case_records")
    with staging_folder(spark, "replay") as folder:
        [update_replay] = _prepare_replays(spark, data_dir, folder, "case_updates")
        start = partial(
            cases.start_case_updates,
            spark,
            update_replay.inbox,
            register_dir,
            output_dir,
        )
        _run_replay_batches([update_replay], start)
    return cases.read_case_statuses(spark, output_dir)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming requests, including redeliveries, with a single saved forest."""
    output_dir = create_work_folder(spark, "stream_score_requests")
    model_dir = f"{output_dir}/model"
    train_forest(spark, table_path(data_dir, "case_records"), model_dir)
    with staging_folder(spark, "replay") as folder:
        [request_replay] = _prepare_replays(spark, data_dir, folder, "score_requests")
        start = partial(
            requests.start_scoring, spark, request_replay.inbox, model_dir, output_dir
        )
        _run_replay_batches([request_replay], start)
    return requests.read_answers(spark, output_dir)


def stream_request_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and reported symptoms per hour as a leading indicator of lab results."""
    output_dir = create_work_folder(spark, "stream_request_hours")
    with staging_folder(spark, "replay") as folder:
        [request_replay] = _prepare_replays(spark, data_dir, folder, "score_requests")
        start = partial(
            requests.start_hourly_counts, spark, request_replay.inbox, output_dir
        )
        _run_replay_batches([request_replay], start)
    return requests.read_hourly_counts(spark, output_dir)


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's daily accuracy by joining the score and test result streams."""
    output_dir = create_work_folder(spark, "stream_live_accuracy")
    with staging_folder(spark, "replay") as folder:
        case_replay, score_replay = _prepare_replays(
            spark, data_dir, folder, "case_records", "triage_scores"
        )
        start = partial(
            live_accuracy.start_live_accuracy,
            spark,
            score_replay.inbox,
            case_replay.inbox,
            output_dir,
        )
        _run_replay_batches([case_replay, score_replay], start)
    return live_accuracy.read_live_accuracy(spark, output_dir)


def stream_retrain_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain as test results arrive and score requests with the best forest so far.

    Scoring starts once the first forest is trained, after which both queries keep running. The
    output has one row per delivered request, with the `model_version` that scored it. If no
    training cases ever arrive, no requests are scored.
    """
    output_dir = create_work_folder(spark, "stream_retrain_and_swap")
    model_dir = f"{output_dir}/model"
    with staging_folder(spark, "replay") as folder, ExitStack() as stack:
        case_replay, request_replay = _prepare_replays(
            spark, data_dir, folder, "case_records", "score_requests"
        )
        training_query = retraining.start_retraining(
            spark, case_replay.inbox, model_dir, _POLL_INTERVAL
        )
        stack.callback(training_query.stop)
        start_scoring = partial(
            retraining.start_live_scoring, spark, request_replay.inbox, model_dir
        )
        scoring_query = None
        for batch_index in range(NUM_REPLAY_BATCHES):
            case_replay.deliver(batch_index)
            training_query.processAllAvailable()
            request_replay.deliver(batch_index)
            if scoring_query is None and find_current_version(spark, model_dir):
                scoring_query = start_scoring(output_dir, _POLL_INTERVAL)
                stack.callback(scoring_query.stop)
            if scoring_query is not None:
                scoring_query.processAllAvailable()
    return retraining.read_live_answers(spark, output_dir)


def _prepare_replays(
    spark: SparkSession, data_dir: str, folder: str, *names: str
) -> list[Replay]:
    """Stage tables in `folder` for replay, using the first table's timeline to assign batches."""
    tables = {
        name: read_table(spark, data_dir, name).drop(*_UNUSED_COLUMNS) for name in names
    }
    timeline = Timeline.spanning(
        tables[names[0]], _ARRIVAL_TIME_COLUMNS[names[0]], NUM_REPLAY_BATCHES
    )

    def stage_table(name: str) -> Replay:
        return Replay.of_rows(
            tables[name],
            timeline.wave_of(_ARRIVAL_TIME_COLUMNS[name]),
            f"{folder}/{name}",
        )

    return map_concurrently(spark, stage_table, names)


def _run_replay_batches(
    replays: Sequence[Replay], start: Callable[[], StreamingQuery]
) -> None:
    for batch_index in range(NUM_REPLAY_BATCHES):
        for replay in replays:
            replay.deliver(batch_index)
        start().awaitTermination()
