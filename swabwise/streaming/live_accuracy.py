"""Compute the daily accuracy of triage models from streams of scores and test results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swabwise.functions.coding import encode_outcome
from swabwise.operators.evaluation import compute_confusion_matrix, filter_valid_scores
from swabwise.operators.tally import aggregate_case_counts
from swabwise.sources.folders import staging_folder
from swabwise.sources.tables import stream_table, write_and_reload
from swabwise.sources.versions import find_current_version, read_current, write_tables
from swabwise.streaming.runner import (
    UNBOUNDED_STATE_CONF,
    make_versioned_sink,
    query_settings,
    start,
)

_GROUP_COLUMNS = ("model_name", "result_date")
_PREDICTION_COLUMNS = ("case_id", "model_name", "prediction")

# Label for an inconclusive test. Its scores are removed from `waiting` and are not counted.
_UNDECIDED = -1


def start_live_accuracy(
    spark: SparkSession,
    score_inbox: str,
    record_inbox: str,
    output_dir: str,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Start a query that joins scores to results and maintains counts per model and result date.

    Either side may arrive first, with unbounded delay, so there is no watermark. The state store
    holds only test results, and a result is emitted whenever its case appears in a micro-batch.
    Unmatched scores stay in the `waiting` table; matched scores are aggregated and then dropped.
    If `keep_versions` is set, the query retains only that many of the versions it wrote.
    """
    predictions = filter_valid_scores(
        stream_table(spark, score_inbox, "triage_scores")
    ).select(*_PREDICTION_COLUMNS)
    reported_results = stream_table(spark, record_inbox, "case_records").select(
        "case_id",
        F.coalesce(encode_outcome(), F.lit(_UNDECIDED)).alias("label"),
        F.col("reported_at").cast("date").alias("result_date"),
    )
    known_results = (
        reported_results.unionByName(
            predictions.select("case_id"), allowMissingColumns=True
        )
        .groupBy("case_id")
        .agg(F.max("label").alias("label"), F.max("result_date").alias("result_date"))
        .filter(F.col("label").isNotNull())
    )

    def write_batch(batch_df: DataFrame, version_dir: str) -> None:
        with staging_folder(spark, "live-accuracy") as staging_dir:
            tables = _reconcile_batch(
                write_and_reload(staging_dir, batch_df),
                find_current_version(spark, output_dir),
            )
            write_tables(spark, version_dir, tables)

    events = known_results.unionByName(predictions, allowMissingColumns=True)
    sink = make_versioned_sink(output_dir, write_batch, keep_versions)
    writer = events.writeStream.outputMode("update").foreachBatch(sink)
    with query_settings(spark, UNBOUNDED_STATE_CONF):
        return start(writer, output_dir, interval)


def read_live_accuracy(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return current accuracy and total, correct and false-negative counts per model and date."""
    return compute_confusion_matrix(
        read_current(spark, output_dir, "tally"), _GROUP_COLUMNS
    ).select(
        *_GROUP_COLUMNS,
        F.col("cases").alias("predictions"),
        (F.col("true_positives") + F.col("true_negatives")).alias("correct"),
        F.col("false_negatives").alias("missed"),
        "accuracy",
    )


def _reconcile_batch(
    events: DataFrame, previous_version: str | None
) -> dict[str, DataFrame]:
    """Return the `tally` and `waiting` tables updated with one batch of results and scores."""

    def union_with_previous(df: DataFrame, table_name: str) -> DataFrame:
        if previous_version is None:
            return df
        previous_df = df.sparkSession.read.schema(df.schema).parquet(
            f"{previous_version}/{table_name}"
        )
        return df.unionByName(previous_df)

    is_result = F.col("label").isNotNull()
    results = events.filter(is_result).select("case_id", "label", "result_date")
    predictions = union_with_previous(
        events.filter(~is_result).selectExpr(*_PREDICTION_COLUMNS, "1L AS cases"),
        "waiting",
    )
    predictions = predictions.groupBy(*_PREDICTION_COLUMNS).agg(
        F.sum("cases").alias("cases")
    )
    matched_df = predictions.join(
        results.filter(F.col("label") != _UNDECIDED), "case_id"
    ).drop("case_id")
    return {
        "tally": aggregate_case_counts(
            union_with_previous(matched_df, "tally"), ["prediction"], by=_GROUP_COLUMNS
        ),
        "waiting": predictions.join(results, "case_id", "left_anti"),
    }
