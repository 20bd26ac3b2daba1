"""Streaming jobs for case records: file ingestion, live insights and case updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swabwise.jobs.register_updates import quarantine_updates
from swabwise.operators.encode import encode_cases
from swabwise.operators.updates import with_previous_status, status_change_struct
from swabwise.schema import FEATURES, OUTCOME, SYMPTOMS, columns_to_ddl
from swabwise.sources.case_files import Layout, stream_case_files
from swabwise.sources.folders import staging_folder
from swabwise.sources.keyed_table import KeyedTable
from swabwise.sources.tables import read_table_at, stream_table, write_and_reload
from swabwise.sources.versions import read_current
from swabwise.streaming.runner import (
    BOUNDED_STATE_CONF,
    UNBOUNDED_STATE_CONF,
    make_versioned_sink,
    query_settings,
    start,
)

_LOADED_STRING_COLUMNS = ("file_name", "record_ref")
_LOADED_ENCODED_COLUMNS = ("label", *FEATURES)


def start_loading_files(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    interval: str | None = None,
    layout: Layout = Layout.LINES,
) -> StreamingQuery:
    """Append the encoded cases from incoming CSV files, processing each file exactly once."""
    records = stream_case_files(spark, inbox, layout)
    cases = encode_cases(records).select(
        *_LOADED_STRING_COLUMNS, *_LOADED_ENCODED_COLUMNS
    )
    writer = cases.writeStream.format("parquet").option("path", f"{output_dir}/cases")
    return start(writer, output_dir, interval)


def read_loaded_cases(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the cases committed by `start_loading_files`."""
    schema = f"{columns_to_ddl(_LOADED_STRING_COLUMNS, 'string')}, {columns_to_ddl(_LOADED_ENCODED_COLUMNS, 'int')}"
    return spark.read.schema(schema).parquet(f"{output_dir}/cases")


def start_insights(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Maintain running case counts and symptom prevalence by age, exposure and outcome.

    State is bounded at twelve groups, so no watermark is needed and late records are never dropped.
    If `keep_versions` is set, the query retains only that many of the versions it wrote.
    """
    aggregates = (
        encode_cases(stream_table(spark, inbox, "case_records"))
        .groupBy("age_60_above", "known_contact", OUTCOME)
        .agg(
            F.count("*").alias("cases"),
            *[F.avg(symptom).alias(f"avg_{symptom}") for symptom in SYMPTOMS],
            F.max("reported_at").alias("last_reported_at"),
        )
    )
    sink = make_versioned_sink(
        output_dir,
        lambda batch, version: batch.write.parquet(f"{version}/insights"),
        keep_versions,
    )
    writer = aggregates.writeStream.outputMode("complete").foreachBatch(sink)
    with query_settings(spark, BOUNDED_STATE_CONF):
        return start(writer, output_dir, interval)


def read_insights(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the aggregates from the latest micro-batch of `start_insights`."""
    return read_current(spark, output_dir, "insights")


def start_case_updates(
    spark: SparkSession,
    inbox: str,
    register_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the current status of each updated case alongside its status in the register.

    The state store holds the latest change per case, so a micro-batch does not read earlier output:
    it upserts the latest change for each affected case and looks up only first-seen cases in the
    register. The table stays correct under late updates, duplicate deliveries and replayed
    batches. Updates with a null `case_id` are quarantined under `output_dir`.
    """
    updates = stream_table(spark, inbox, "case_updates")
    has_case_id = F.col("case_id").isNotNull()
    batch_time = F.col("batch_time")
    latest_changes = (
        updates.filter(has_case_id)
        .select(
            "case_id",
            status_change_struct().alias("change"),
            F.now().alias("batch_time"),
        )
        .groupBy("case_id")
        .agg(
            F.max("change").alias("winner"),
            (F.min(batch_time) == F.max(batch_time)).alias("new"),
        )
    )
    null_key_updates = updates.filter(~has_case_id).select(
        F.struct("*").alias("nameless")
    )
    current_table, previous_table = _open_status_tables(spark, output_dir)

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        with staging_folder(spark, "changes") as folder:
            # Staging gives Spark the actual batch size, so small batches skip the register shuffle.
            events = write_and_reload(folder, batch)
            quarantine_updates(
                events.filter(~has_case_id).select("nameless.*").distinct(), output_dir
            )
            new_cases = events.filter("new").select("case_id")
            min_id, max_id = new_cases.agg(F.min("case_id"), F.max("case_id")).first()
            if min_id is not None:
                records = read_table_at(spark, register_dir, "case_records")
                records_in_range = records.filter(
                    F.col("case_id").between(min_id, max_id)
                )
                previous_table.upsert(with_previous_status(new_cases, records_in_range))
            current_table.upsert(
                events.filter(has_case_id)
                .select("case_id", "winner.*")
                .drop("changed_at")
            )

    writer = latest_changes.unionByName(
        null_key_updates, allowMissingColumns=True
    ).writeStream
    with query_settings(spark, UNBOUNDED_STATE_CONF):
        return start(
            writer.outputMode("update").foreachBatch(upsert_batch), output_dir, interval
        )


def read_case_statuses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the previous and current status of each case updated by `start_case_updates`."""
    current, previous = (
        table.read() for table in _open_status_tables(spark, output_dir)
    )
    statuses = current.join(previous, "case_id")
    return statuses.select("case_id", "update_id", "earlier_status", "status")


def _open_status_tables(spark: SparkSession, output_dir: str) -> list[KeyedTable]:
    """Return the current (upserted on change) and previous (set once per case) status tables."""
    schemas = {
        "statuses": "update_id bigint, status string",
        "earlier": "earlier_status string",
    }
    return [
        KeyedTable(
            spark, f"{output_dir}/{name}", "case_id", f"case_id bigint, {schema}"
        )
        for name, schema in schemas.items()
    ]
