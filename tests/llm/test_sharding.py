"""Tests for sharding by proportional stratified interleaving."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from swabwise.llm import queries
from swabwise.llm.sharding import assign_shards, write_shards
from tests.llm import corpora
from tests.llm.corpora import count_values, make_documents_df

SOURCE_SIZES = {"hot": 1500, "b": 1100, "c": 333, None: 70, "rare": 4}


def make_mixed_source_rows():
    return [
        (i, f"text {i}", "aa", source)
        for i, source in enumerate(Counter(SOURCE_SIZES).elements())
    ]


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert set(sizes) <= set(range(num_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert count_values(rows, "shard", "slot") == Counter(
        (s, i) for s in sizes for i in range(sizes[s])
    )


def test_full_and_half_shards_preserve_source_proportions(spark, shuffled_joins):
    rows = assign_shards(
        make_documents_df(spark, make_mixed_source_rows()), 7
    ).collect()
    assert_balanced_and_contiguous(rows, 7)
    for shard in range(7):
        for num_slots in (215, 430):
            source_counts = Counter(
                row.source
                for row in rows
                if row.shard == shard and row.slot < num_slots
            )
            for source, size in SOURCE_SIZES.items():
                assert (
                    abs(
                        source_counts[source] - source_counts.total() * size / len(rows)
                    )
                    < 3
                )


def test_shuffled_order_depends_only_on_seed(spark):
    def collect_ordered_ids(rows, num_partitions, seed):
        sharded_df = assign_shards(
            make_documents_df(spark, rows, num_partitions), 4, seed
        )
        return [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]

    order = collect_ordered_ids(make_mixed_source_rows(), 2, seed=1)
    assert (
        order
        == collect_ordered_ids(make_mixed_source_rows()[::-1], 9, seed=1)
        != collect_ordered_ids(make_mixed_source_rows(), 2, seed=2)
    )
    hot_ids = [doc_id for doc_id in order if doc_id < SOURCE_SIZES["hot"]]
    assert sum(a < b for a, b in zip(hot_ids, hot_ids[1:])) == pytest.approx(
        len(hot_ids) / 2, rel=0.1
    )


def test_duplicate_rows_are_assigned_to_different_shards(spark):
    rows = assign_shards(
        make_documents_df(spark, make_mixed_source_rows()[:400] * 2), 8
    ).collect()
    assert max(count_values(rows, "doc_id", "shard").values()) == 1


def test_handles_edge_case_rows_column_name_collisions_and_fewer_rows_than_shards(
    spark,
):
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, corpora.make_edge_case_rows()), "shard", "slot"
    )
    rows = assign_shards(docs_df, 40).collect()
    corpora.assert_columns_preserved(rows, "shard", "slot")
    assert count_values(rows, "doc_id", "text", "lang", "source") == Counter(
        corpora.make_edge_case_rows()
    )
    assert_balanced_and_contiguous(rows, 40)


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)


def test_written_shards_round_trip_with_each_file_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(make_documents_df(spark, make_mixed_source_rows()), 3)
    write_shards(sharded_df, f"{tmp_path}/shards")
    loaded_df = spark.read.parquet(f"{tmp_path}/shards")
    assert count_values(loaded_df.collect(), *sharded_df.columns) == count_values(
        sharded_df.collect(), *sharded_df.columns
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_query_measures_size_in_utf8_bytes(spark, tmp_path):
    data_dir = corpora.write_corpus(
        tmp_path, documents=[(1, "é", "aa", "web"), (2, None)]
    )
    rows = queries.shard_assignment(spark, data_dir).collect()
    assert count_values(
        rows, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter([(1, 18, 235179326, "rows", None), (2, 16, 0, "rows", None)])
