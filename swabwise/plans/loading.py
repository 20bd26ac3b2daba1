"""Queries that load, encode, validate and update the input data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swabwise.functions.coding import decode_outcome
from swabwise.jobs import preparation, register_updates
from swabwise.operators import encode, file_audit, insights, quality
from swabwise.plans.inputs import load_encoded_cases
from swabwise.schema import FEATURES, OUTCOME
from swabwise.sources.case_files import Layout, restore_files
from swabwise.sources.folders import staging_folder, create_work_folder
from swabwise.sources.tables import read_table, table_path
from swabwise.sources.versions import read_current


def load_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV files, then encode and write the cases with a conclusive result."""
    output_dir = create_work_folder(spark, "load_case_files")
    with staging_folder(spark, "delivered") as folder:
        restore_files(read_table(spark, data_dir, "case_file_lines"), f"{folder}/files")
        preparation.load_case_files(
            spark, f"{folder}/files", output_dir, Layout.RESTORED
        )
    return read_current(spark, output_dir, "cases").select(
        "file_name", "record_ref", "test_date", OUTCOME, "label", *FEATURES, "remark"
    )


def infer_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file, showing where invalid values widen a boolean to a string."""
    return file_audit.infer_types(read_table(spark, data_dir, "case_file_lines"))


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source line counts and quarantine the lines that a load would silently drop."""
    output_dir = create_work_folder(spark, "file_load_audit")
    preparation.audit_lines(spark, table_path(data_dir, "case_file_lines"), output_dir)
    return read_current(spark, output_dir, "accounts")


def encode_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases used for analysis: conclusive results only, with encoded features."""
    metadata_cols = ("case_id", "person_id", "site_id", "test_date", "reported_at")
    return load_encoded_cases(spark, data_dir).select(
        *metadata_cols, OUTCOME, "label", *FEATURES, "remark"
    )


def preview_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five encoded cases."""
    cases = load_encoded_cases(spark, data_dir).select(
        "case_id", OUTCOME, "label", *FEATURES
    )
    return insights.preview(cases)


def high_risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encoded cases of people aged 60 and over to a separate table."""
    output_dir = create_work_folder(spark, "high_risk_segment")
    preparation.extract_high_risk(
        spark, table_path(data_dir, "case_records"), output_dir
    )
    return read_current(spark, output_dir, "cases")


def raw_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distinct raw values and their encodings to show which are treated as "no"."""
    return quality.profile_raw_values(read_table(spark, data_dir, "case_records"))


def site_unknown_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of missing or invalid values encoded as zero, per site and feature."""
    return quality.compute_unknown_rates(read_table(spark, data_dir, "case_records"))


def unknown_answer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare positive rates for unknown values and explicit zeros to check for imputation bias."""
    return quality.compare_unknown_outcomes(read_table(spark, data_dir, "case_records"))


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scoring requests as numeric model features, without deduplicating redeliveries."""
    encoded = encode.encode_requests(read_table(spark, data_dir, "score_requests"))
    return encoded.withColumns(
        {feature: F.col(feature).cast("double") for feature in FEATURES}
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid requests and return those quarantined for values the form does not allow."""
    output_dir = create_work_folder(spark, "validate_requests")
    preparation.validate_requests(
        spark, table_path(data_dir, "score_requests"), output_dir
    )
    quarantined = read_current(spark, output_dir, "quarantine")
    return quarantined.select("request_id", "bad_fields", "case_matters")


def upsert_case_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encoded case table, then merge updates, inserts and deletes into it."""
    table_dir = create_work_folder(spark, "upsert_case_updates")
    register_updates.store_cases(spark, table_path(data_dir, "case_records"), table_dir)
    register_updates.merge_updates(
        spark, table_path(data_dir, "case_updates"), table_dir
    )
    return register_updates.current_cases(spark, table_dir)


def refresh_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counts by age, exposure and outcome, apply case updates and return the deltas."""
    register_dir = table_path(data_dir, "case_records")
    update_dir = table_path(data_dir, "case_updates")
    counts_dir = create_work_folder(spark, "refresh_insights")
    register_updates.store_counts(spark, register_dir, counts_dir)
    register_updates.refresh_counts(spark, register_dir, update_dir, counts_dir)
    deltas = read_current(spark, counts_dir, "movement")
    return deltas.withColumn("label", decode_outcome()).withColumnRenamed(
        "label", OUTCOME
    )
