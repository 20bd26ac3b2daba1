"""Tests for word hashing, salted joins, group ranks, connected components and scratch tables."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swabwise.llm.components import find_connected_components
from swabwise.llm.joins import salted_join
from swabwise.llm.ranks import with_group_rank, compute_slice_offsets
from swabwise.llm.staging import scratch_tables, materialize
from swabwise.llm.words import iter_block_slices, ngrams, split_words
from tests.llm import brute_force
from tests.support import make_df, collect_tuples

TEXTS = st.lists(
    st.none() | st.text(alphabet="ab\x00é  \n\x0b", max_size=60), max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    actual = ngrams(split_words(pa.array(texts, pa.string())), ngram_size)
    expected_by_doc = [
        brute_force.sliding_windows(brute_force.words(text), ngram_size)
        for text in texts
    ]
    assert list(zip(actual.owners, actual.places)) == [
        (doc_index, position)
        for doc_index, doc_ngrams in enumerate(expected_by_doc)
        for position in range(len(doc_ngrams))
    ]
    expected = [ngram for doc_ngrams in expected_by_doc for ngram in doc_ngrams]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


def test_long_words_are_hashed_without_truncation():
    words = ["a" * 1000 + "b", "a" * 1000 + "c", "a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    assert len(set(split_words(pa.array(words)).hashes)) == len(words)


def test_block_slices_cover_batch_once_with_bounded_size():
    texts = pa.array(["x" * 100] * 50 + ["y" * 9000, None, ""] * 3)
    blocks = list(iter_block_slices(texts, 1000))
    assert [
        text for block in blocks for text in texts[block].to_pylist()
    ] == texts.to_pylist()
    assert max(block.stop - block.start for block in blocks) <= 5


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, shuffled_joins):
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id") % 400).alias("key")
    skewed_df = spark.range(20_000).select("id", key)
    lookup_df = spark.range(600).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("value")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"])
    assert collect_tuples(joined_df, "id", "value") == collect_tuples(
        skewed_df.join(lookup_df, "key"), "id", "value"
    )
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) >= 4


def test_ranks_continue_across_slices(spark):
    df = spark.range(200).select("id", (F.col("id") % 2).alias("parity"))
    df = df.withColumn("slice", F.floor(F.col("id") / 17))
    result = with_group_rank(
        df, compute_slice_offsets(df, ["parity"]), ["parity"], ["id"]
    )
    assert collect_tuples(result, "id", "rank", "group_rows") == [
        (i, i // 2, 100) for i in range(200)
    ]


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark):
    nodes = random.Random(1).sample(range(10_000), 260)
    edges = list(zip(nodes[:79], nodes[1:80]))
    edges += [(nodes[80], node) for node in nodes[81:200]] + list(
        zip(nodes[200::2], nodes[201::2])
    )
    edges_df = make_df(
        spark, "node bigint, root bigint", [(max(edge), min(edge)) for edge in edges]
    )
    with scratch_tables(spark, "test") as stage:
        root_by_node = dict(
            collect_tuples(find_connected_components(edges_df, stage), "node", "root")
        )
    expected_components = brute_force.components(nodes, edges)
    assert root_by_node == {
        node: min(component)
        for node, component in expected_components.items()
        if node != min(component)
    }


def test_scratch_cleanup_preserves_materialized_tables_and_session_conf(spark):
    original_conf = spark.conf.getAll
    with scratch_tables(spark, "test") as stage:
        scratch_df = stage(spark.range(5))
        materialized_df = materialize(scratch_df, "test")
        scratch_files = [Path(urlparse(uri).path) for uri in scratch_df.inputFiles()]
        assert scratch_files and all(file.exists() for file in scratch_files)
    assert not any(file.exists() for file in scratch_files)
    assert materialized_df.count() == 5
    assert spark.conf.getAll == original_conf
