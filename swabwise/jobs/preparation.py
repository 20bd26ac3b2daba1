"""Jobs that prepare tables for analysis and training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swabwise.jobs.inputs import delivered_cases, read_registered_cases
from swabwise.operators.draws import pinned_split
from swabwise.operators.feature_selection import MIN_CORRELATION, screen_by_correlation
from swabwise.operators.file_audit import (
    classify_lines,
    get_dropped_lines,
    summarize_line_counts,
)
from swabwise.operators.insights import filter_high_risk_cases
from swabwise.operators.quality import sort_requests
from swabwise.operators.splits import HOLDOUT, TEST, TRAIN, part
from swabwise.operators.tally import expand_counts
from swabwise.schema import FEATURES
from swabwise.sources.case_files import Layout
from swabwise.sources.folders import staging_folder
from swabwise.sources.small_frames import materialize
from swabwise.sources.split_files import write_split_pair
from swabwise.sources.tables import read_table_at, write_and_reload
from swabwise.sources.versions import publish_version


def load_case_files(
    spark: SparkSession, case_dir: str, output_dir: str, layout: Layout = Layout.LINES
) -> None:
    """Encode the CSV records under `case_dir` and replace the `cases` table with the result.

    Non-answer columns pass through as strings. With the `header` layout, the output includes the
    union of these columns across all files.
    """
    publish_version(spark, output_dir, cases=delivered_cases(spark, case_dir, layout))


def audit_lines(spark: SparkSession, line_dir: str, output_dir: str) -> None:
    """Write per-file line counts to `accounts` and lines dropped on load to `quarantine`."""
    raw_lines = read_table_at(spark, line_dir, "case_file_lines")
    with staging_folder(spark, "line-audit") as staging_dir:
        classified_lines = write_and_reload(staging_dir, classify_lines(raw_lines))
        publish_version(
            spark,
            output_dir,
            accounts=summarize_line_counts(classified_lines),
            quarantine=get_dropped_lines(classified_lines),
        )


def validate_requests(spark: SparkSession, request_dir: str, output_dir: str) -> None:
    """Write deduplicated valid `requests`, and `quarantine` the rest with their invalid fields."""
    valid_requests, invalid_requests = sort_requests(
        read_table_at(spark, request_dir, "score_requests")
    )
    publish_version(
        spark, output_dir, requests=valid_requests, quarantine=invalid_requests
    )


def extract_high_risk(spark: SparkSession, register_dir: str, output_dir: str) -> None:
    """Write the encoded `cases` for people aged 60 or over."""
    cases = read_registered_cases(spark, register_dir)
    high_risk_cases = filter_high_risk_cases(
        cases.select("case_id", "site_id", "test_date", "label", *FEATURES)
    )
    publish_version(spark, output_dir, cases=high_risk_cases)


def select_features(
    spark: SparkSession,
    register_dir: str,
    output_dir: str,
    threshold: float = MIN_CORRELATION,
) -> None:
    """Write `screening` results for all features, and `cases` with only the selected features."""
    cases = read_registered_cases(spark, register_dir)
    screening = materialize(screen_by_correlation(cases, threshold))
    selected_features = {row["feature"] for row in screening.filter("kept").collect()}
    projected_cases = cases.select(
        "case_id", "label", *[name for name in FEATURES if name in selected_features]
    )
    publish_version(spark, output_dir, screening=screening, cases=projected_cases)


def write_split_files(spark: SparkSession, register_dir: str, split_dir: str) -> None:
    """Write a stratified 80/20 split of the register's cases to two CSV directories."""
    save_holdout(read_registered_cases(spark, register_dir), split_dir)


def save_holdout(
    cases: DataFrame, split_dir: str, features: Sequence[str] = FEATURES
) -> None:
    """Hold out a stratified 20% of the cases and write both splits to CSV directories.

    The output contains only feature codes and labels, so it is generated from aggregated split
    counts. This takes one pass over the cases and works even though raw lines have no unique key.
    Every file has the same case distribution, in a seeded random order.
    """
    counts = pinned_split(cases, HOLDOUT, features)
    write_split_pair(
        expand_counts(part(counts, TRAIN)),
        expand_counts(part(counts, TEST)),
        split_dir,
        features,
    )
