"""Tests for the five-stage pipeline from raw documents to training shards."""

from collections import Counter

import pytest

import corpus_pipeline
from swabwise.llm.staging import materialize
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, mutate_text, random_text

CLEAN_DOC_IDS = set(range(120))
JUNK = set(range(200, 230))
COPIES = {300, 301}
LEAKING = {400}
BENCHMARK_QUESTION = random_text("question", 30)


def make_synthetic_rows():
    """Build synthetic clean, low-quality, duplicate and benchmark-contaminated documents."""
    texts = {i: random_text(i, 100 + i) for i in CLEAN_DOC_IDS}
    texts |= {i: random_text(i, i - 100).replace(" ", " ### ") for i in JUNK}
    texts |= {
        300: texts[0],
        301: mutate_text(texts[1], 0, 1),
        400: f"{random_text(400, 90)} {BENCHMARK_QUESTION}",
    }
    return [(i, text, "aa", f"source {i % 4}", len(text)) for i, text in texts.items()]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return corpora.write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=make_synthetic_rows(),
        labels=[(i, int(i not in JUNK)) for i, *_ in make_synthetic_rows() if i % 3],
        benchmark=[(1, BENCHMARK_QUESTION)],
    )


def iter_stage_results(spark, docs_df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        yield docs_df


def test_each_stage_removes_only_expected_documents(spark, data_dir, tmp_path):
    docs_df = make_documents_df(spark, make_synthetic_rows())
    *intermediate_dfs, sharded_df = stage_dfs = list(
        iter_stage_results(spark, docs_df, data_dir)
    )
    filtered_ids, deduped_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert filtered_ids == Counter(CLEAN_DOC_IDS | COPIES | LEAKING)
    assert deduped_ids == Counter(CLEAN_DOC_IDS | LEAKING)
    assert decontaminated_ids == Counter(CLEAN_DOC_IDS)
    assert (
        set(mixed_ids) <= CLEAN_DOC_IDS
        and set(mixed_ids.values()) == {1, 2}
        and sharded_ids == mixed_ids
    )
    assert mixed_ids.total() == pytest.approx(1.5 * len(CLEAN_DOC_IDS), rel=0.1)
    assert all(df.dtypes == docs_df.dtypes for df in intermediate_dfs)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]

    corpus_pipeline.main([data_dir, f"{tmp_path}/shards"])
    rerun_df = spark.read.parquet(f"{tmp_path}/shards").select(sharded_df.columns)
    assert Counter(rerun_df.collect()) == Counter(sharded_df.collect())


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, corpora.make_edge_case_rows()), "kept", "copies"
    )
    filtered_df, deduped_df, decontaminated_df, _, sharded_df = iter_stage_results(
        spark, docs_df, corpora.write_corpus(tmp_path)
    )
    assert (filtered_df.count(), deduped_df.count(), decontaminated_df.count()) == (
        15,
        12,
        12,
    )
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    corpora.assert_columns_preserved(sharded_df.collect())


def test_empty_tables_produce_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpora.write_corpus(tmp_path)).collect() == []
