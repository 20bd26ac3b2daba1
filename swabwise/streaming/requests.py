"""Streaming queries that score form requests and count them by hour."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swabwise.functions.coding import CONFIRMED_CONTACT
from swabwise.models.scoring import answer_requests
from swabwise.models.store import load_risk_table
from swabwise.operators.encode import encode_requests
from swabwise.schema import SYMPTOMS, columns_to_ddl
from swabwise.sources.keyed_table import KeyedTable
from swabwise.sources.tables import stream_table
from swabwise.sources.versions import (
    require_current_version,
    find_current_version,
    publish_version,
)
from swabwise.streaming.combine import combine_duplicates
from swabwise.streaming.runner import UNBOUNDED_STATE_CONF, query_settings, start

RESPONSE_SCHEMA = "request_id bigint, p_positive double, prediction int, verdict string"

_INDICATOR_COLUMNS = ("with_symptoms", "age_60", "confirmed_contact")


def start_scoring(
    spark: SparkSession,
    inbox: str,
    model_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores each request with a pinned model and appends the response.

    The model is the current version in `model_dir` on first start. Its risk table is copied to
    the output directory, so a restart uses the same model even if a newer one has been published.
    """
    snapshot_dir = f"{output_dir}/risks"
    if find_current_version(spark, snapshot_dir) is None:
        risk_table = load_risk_table(spark, require_current_version(spark, model_dir))
        publish_version(spark, snapshot_dir, risk_table=risk_table)
    risk_table = load_risk_table(spark, require_current_version(spark, snapshot_dir))
    responses = answer_requests(
        stream_table(spark, inbox, "score_requests"), risk_table, distinct=False
    )
    writer = responses.writeStream.format("parquet").option(
        "path", f"{output_dir}/answers"
    )
    return start(writer, output_dir, interval)


def read_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the responses committed by `start_scoring`."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(f"{output_dir}/answers")


def start_hourly_counts(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts distinct requests and their risk indicators per submission hour.

    Redeliveries must be deduplicated however late they arrive, so there is no watermark: the state
    store keeps every request ID on disk, partitioned by ID. Each batch upserts the changed hours.
    """
    requests = encode_requests(
        stream_table(spark, inbox, "score_requests"),
        keep=["request_id", "submitted_at", "received_at"],
    )
    indicators = requests.select(
        "request_id",
        F.coalesce("submitted_at", "received_at").alias("moment"),
        reduce(or_, [F.col(symptom) == 1 for symptom in SYMPTOMS]).alias(
            "with_symptoms"
        ),
        (F.col("age_60_above") == 1).alias("age_60"),
        (F.col("known_contact") == CONFIRMED_CONTACT).alias("confirmed_contact"),
    )
    hourly_counts = (
        combine_duplicates(indicators, count_as="deliveries")
        .dropDuplicates(["request_id"])
        .groupBy(F.window("moment", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("requests"),
            *[F.count_if(name).alias(name) for name in _INDICATOR_COLUMNS],
        )
    )
    table = _open_hourly_table(spark, output_dir)
    writer = hourly_counts.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    with query_settings(spark, UNBOUNDED_STATE_CONF):
        return start(writer, output_dir, interval)


def read_hourly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the output of `start_hourly_counts`: one row per hour with at least one request."""
    return _open_hourly_table(spark, output_dir).read()


def _open_hourly_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = f"hour_start timestamp_ntz, {columns_to_ddl(['requests', *_INDICATOR_COLUMNS], 'bigint')}"
    return KeyedTable(spark, f"{output_dir}/hours", "hour_start", schema)
