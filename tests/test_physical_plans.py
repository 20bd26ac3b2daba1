"""Check physical plans for scalability: column pruning, few shuffles and bounded broadcasts."""

import re

import pytest

from swabwise.jobs import inputs, preparation
from swabwise.plans import analysis, features, loading, triage
from swabwise.sources.tables import read_table, read_table_at


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that captures a query's untruncated physical plan on the sample data."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def explain(query):
        query(session, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", fields) for fields in re.findall(r"struct<(.*)>\n", plan)
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (analysis.total_cases, ["corona"]),
        (analysis.contact_lift, ["corona", "known_contact"]),
        (features.split_three_way, ["case_id", "corona"]),
    ],
)
def test_scans_prune_columns_and_push_down_result_filter(plan_of, query, columns):
    plan = plan_of(query)
    assert get_scanned_columns(plan) == [columns]
    assert "PushedFilters: [In(corona, [negative,positive])]" in plan


@pytest.mark.parametrize(
    "query",
    [
        loading.encode_cases,
        loading.encode_requests,
        features.split_random,
        features.split_stratified,
        features.split_holdout_then_plain,
        triage.render_verdicts,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Sort|Python|Pandas", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        analysis.insight_report,
        analysis.indicator_strength,
        analysis.case_tally,
        features.site_label_correlation,
        loading.site_unknown_rates,
        loading.raw_value_audit,
    ],
)
def test_reports_scan_once_and_shuffle_only_partial_aggregates(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_", plan)


@pytest.mark.parametrize("query", [triage.class_report, triage.model_disagreement])
def test_scores_and_cases_are_never_broadcast(plan_of, query):
    assert not re.search("Broadcast|Cartesian", plan_of(query))


@pytest.mark.parametrize(
    ("query", "reading_module", "table"),
    [
        (analysis.site_insights, inputs, "case_records"),
        (loading.file_load_audit, preparation, "case_file_lines"),
    ],
)
def test_query_scans_source_table_once_across_all_jobs(
    spark, sample_dir, monkeypatch, query, reading_module, table
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_with_row_counter(*args):
        df = read_table_at(*args)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(reading_module, "read_table_at", read_with_row_counter)
    query(spark, sample_dir).collect()
    assert rows_read.value == read_table(spark, sample_dir, table).count()
