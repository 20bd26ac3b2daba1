"""Retrain on a stream of test results while scoring a stream of requests without downtime.

Two independent queries share a model directory. One promotes a new forest whenever it outperforms
the current model; the other loads the current model for each micro-batch of requests.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swabwise.models.forest import DEEP_FOREST, ForestSpec, fit_forest
from swabwise.models.scoring import answer_requests, predict
from swabwise.models.store import (
    publish_model,
    load_risk_table,
    load_training_case_count,
)
from swabwise.operators.encode import encode_cases
from swabwise.operators.evaluation import compute_accuracy_and_loss
from swabwise.operators.splits import TEST, TRAIN, part, random_split
from swabwise.operators.tally import aggregate_case_counts
from swabwise.sources import folders
from swabwise.sources.small_frames import from_rows, materialize
from swabwise.sources.tables import stream_table
from swabwise.sources.versions import (
    require_current_version,
    find_current_version,
    parse_version_number,
)
from swabwise.streaming.requests import RESPONSE_SCHEMA
from swabwise.streaming.runner import (
    BOUNDED_STATE_CONF,
    make_partitioned_sink,
    query_settings,
    start,
)

_log = logging.getLogger(__name__)

# Smaller log loss improvements are floating-point noise, e.g. from reprocessing the same batch.
_MIN_LOSS_IMPROVEMENT = 1e-9


def start_retraining(
    spark: SparkSession,
    inbox: str,
    model_dir: str,
    interval: str | None = None,
    spec: ForestSpec = DEEP_FOREST,
) -> StreamingQuery:
    """Fit a challenger on all results so far after each batch, and promote it if it is better.

    The state holds case counts for the 80/20 split (at most 1,536 rows), so results are read once.
    """
    cases = random_split(encode_cases(stream_table(spark, inbox, "case_records")))

    def retrain(counts: DataFrame, _batch_id: int) -> None:
        promote_if_better(materialize(counts), model_dir, spec)

    writer = (
        aggregate_case_counts(cases, by=["split"])
        .writeStream.outputMode("complete")
        .foreachBatch(retrain)
    )
    with query_settings(spark, BOUNDED_STATE_CONF):
        return start(writer, model_dir, interval)


def promote_if_better(
    counts: DataFrame, model_dir: str, spec: ForestSpec = DEEP_FOREST
) -> bool:
    """Fit a forest on per-split case counts and publish it if it is the first or lowers test loss.

    A case's split depends only on its ID, so test cases never leak into any model's training data.
    Nothing is published if there are no training cases.
    """
    spark = counts.sparkSession

    def evaluate(risk_table: DataFrame) -> DataFrame:
        return materialize(
            compute_accuracy_and_loss(predict(part(counts, TEST), risk_table))
        )

    challenger = fit_forest(part(counts, TRAIN), spec)
    if not challenger.training_cases:
        return False
    risk_table = challenger.risk_table(spark)
    test_metrics = evaluate(risk_table)
    champion_dir = find_current_version(spark, model_dir)
    if champion_dir and load_training_case_count(spark, champion_dir):
        challenger_loss = test_metrics.first()["loss"]
        champion_loss = evaluate(load_risk_table(spark, champion_dir)).first()["loss"]
        if (
            challenger_loss is None
            or challenger_loss > champion_loss - _MIN_LOSS_IMPROVEMENT
        ):
            _log.info(
                "Keeping %s: test loss %s against %s",
                champion_dir,
                champion_loss,
                challenger_loss,
            )
            return False
    publish_model(
        spark, challenger, model_dir, risk_table=risk_table, test_scores=test_metrics
    )
    return True


def start_live_scoring(
    spark: SparkSession,
    inbox: str,
    model_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each request with the model that is current when its micro-batch starts."""
    if find_current_version(spark, model_dir) is None:
        raise FileNotFoundError(f"{model_dir} holds no model to begin with")

    def score_batch(requests: DataFrame) -> DataFrame:
        version_dir = require_current_version(spark, model_dir)
        responses = answer_requests(
            requests, load_risk_table(spark, version_dir), distinct=False
        )
        return responses.withColumn(
            "model_version", F.lit(parse_version_number(version_dir))
        )

    sink = make_partitioned_sink(f"{output_dir}/answers", score_batch)
    writer = stream_table(spark, inbox, "score_requests").writeStream.foreachBatch(sink)
    return start(writer, output_dir, interval)


def read_live_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all responses written by `start_live_scoring`, each with its `model_version`."""
    schema = f"{RESPONSE_SCHEMA}, model_version int"
    table_dir = f"{output_dir}/answers"
    if not folders.exists(spark, table_dir):
        return from_rows(spark, [], schema)
    return spark.read.schema(schema).parquet(table_dir, recursiveFileLookup=True)
