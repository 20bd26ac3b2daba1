"""Tests comparing corpus queries on the sample tables with reference SQL or brute-force results."""

import re

import duckdb
import pyarrow as pa
import pytest

from swabwise.llm import queries, queries_sql
from swabwise.llm.license_notices import get_common_notices
from tests.llm import brute_force, corpora
from tests.support import assert_tables_equal, collect_by_key

REFERENCE_SQL = {
    queries.source_mix: queries_sql.SOURCE_MIX_SQL,
    queries.exact_dedup: queries_sql.EXACT_DEDUP_SQL,
    queries.line_dedup: queries_sql.LINE_DEDUP_SQL,
    queries.jaccard_join: queries_sql.NEAR_DUPLICATE_CLUSTERS_SQL,
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP_SQL,
}


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(sql))


def spaced_tokens(text):
    return f" {' '.join(brute_force.tokenize(text))} "


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Write the edge-case rows with unique IDs and return the corpus directory."""
    rows = [
        (doc_id, *row[1:]) for doc_id, row in enumerate(corpora.make_edge_case_rows())
    ]
    return corpora.write_corpus(tmp_path_factory.mktemp("odd"), documents=rows)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_corpus_sql(data_dir, REFERENCE_SQL[query])
    assert_tables_equal(query(spark, data_dir).toArrow(), expected)


def test_decontamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir
):
    benchmark_items = [
        spaced_tokens(row["text"]) for row in corpora.read_rows(sample_dir, "benchmark")
    ]
    rows_by_id = collect_by_key(queries.decontamination(spark, sample_dir), "doc_id")
    for row in corpora.read_rows(sample_dir, "documents"):
        text = spaced_tokens(row["text"])
        assert rows_by_id[row["doc_id"]].leaked_items == sum(
            item in text for item in benchmark_items
        )
    assert any(row.contaminated for row in rows_by_id.values())


def test_license_scan_finds_exactly_the_notices_in_each_document(spark, sample_dir):
    notices = [
        (notice.license, spaced_tokens(notice.text)) for notice in get_common_notices()
    ]
    rows_by_id = collect_by_key(queries.license_scan(spark, sample_dir), "doc_id")
    for row in corpora.read_rows(sample_dir, "documents"):
        text = spaced_tokens(row["text"])
        expected_licenses = sorted(
            {name for name, notice_text in notices if notice_text in text}
        )
        assert rows_by_id[row["doc_id"]].licenses == ",".join(expected_licenses)
    assert len({row.licenses for row in rows_by_id.values()}) > 4


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.line_dedup,
        queries.license_scan,
        queries.shard_assignment,
    ],
)
def test_query_runs_no_python_on_executors(spark, sample_dir, query):
    plan = corpora.get_physical_plan(query(spark, sample_dir))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)


def test_quality_scoring_avoids_shuffle_and_reads_only_two_columns(spark, sample_dir):
    plan = corpora.get_physical_plan(queries.quality_scores(spark, sample_dir))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
