"""Tests for resampling sources to target mixture weights."""

import math
from collections import Counter

import pytest

from swabwise.llm import mixing, queries
from tests.llm import brute_force, corpora
from tests.llm.corpora import count_values, make_documents_df
from tests.support import collect_by_key, make_df

RESULT_COLUMNS = ("source_size", "target", "rate", "copies")


def make_sizes_df(spark, sizes):
    rows = [(source, 1, size) for source, size in sizes.items()]
    return make_df(spark, "source string, documents bigint, source_size bigint", rows)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a9", "é", "￮", "\U0001f642", None]
    weighted_df = mixing.with_cyclic_weights(
        make_sizes_df(spark, dict.fromkeys(sources[::-1], 1)), (5, 2, 1)
    )
    rows_by_source = collect_by_key(weighted_df, "source")
    assert [rows_by_source[source].weight for source in sources] == [5, 2, 1] * 3


@pytest.mark.parametrize("volume", [0.5, 1.5, 3])
def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark, volume):
    sizes = {
        "tiny": 10,
        "small": 400,
        "mid": 1500,
        "large": 9000,
        None: 5000,
        "bare": 0,
        "off": 70,
    }
    weights = {
        "tiny": 5,
        "small": 1,
        "mid": 2,
        "large": 1,
        None: 2,
        "bare": 9,
        "off": 0,
    }
    weighted_df = mixing.with_named_weights(make_sizes_df(spark, sizes), weights)
    rates = collect_by_key(
        mixing.compute_sampling_rates(weighted_df, volume, max_rate=2), "source"
    )
    expected = brute_force.water_filling(sizes, weights, volume, 2)
    assert {source: row.target for source, row in rates.items()} == pytest.approx(
        expected
    )
    assert rates["tiny"].rate == 2 and rates["bare"].rate == rates["off"].rate == 0


def test_mix_reaches_targets_with_broadcast_or_salted_join(spark, shuffled_joins):
    sources = ["hot", "hot", "b", "c", None] * 1200
    rows = [(i, "w " * (1 + i % 7), "aa", source) for i, source in enumerate(sources)]
    docs_df = make_documents_df(spark, rows)
    rates_df = queries.compute_mixing_rates(docs_df)
    baseline_rows = mixing.count_copies(docs_df, rates_df).collect()
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
        for row in baseline_rows
    )

    salted_rows = mixing.count_copies(
        docs_df.repartition(5), rates_df, max_broadcast_bytes=0
    ).collect()
    assert count_values(salted_rows, "doc_id", "copies") == count_values(
        baseline_rows, "doc_id", "copies"
    )
    reseeded_rows = mixing.count_copies(docs_df, rates_df, seed=1).collect()
    assert count_values(reseeded_rows, "doc_id", "copies") != count_values(
        baseline_rows, "doc_id", "copies"
    )

    mixed_rows = mixing.mix_sources(docs_df, rates_df).collect()
    assert count_values(mixed_rows, "doc_id") == Counter(
        {(row.doc_id,): row.copies for row in baseline_rows}
    )
    for source, target in rates_df.select("source", "target").collect():
        word_count = sum(
            len(row.text.split()) for row in mixed_rows if row.source == source
        )
        assert word_count == pytest.approx(target, rel=0.05)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, corpora.make_edge_case_rows()), *RESULT_COLUMNS
    )
    rates_df = queries.compute_mixing_rates(docs_df)
    rows = mixing.count_copies(docs_df, rates_df).collect()
    corpora.assert_columns_preserved(rows, *RESULT_COLUMNS)
    assert len(rows) == len(corpora.make_edge_case_rows())
    for row in rows:
        source_texts = [other.text for other in rows if other.source == row.source]
        assert row.source_size == sum(
            len(brute_force.words(text)) for text in source_texts
        )

    mixed_df = mixing.mix_sources(docs_df, rates_df)
    assert mixed_df.columns == docs_df.columns
    assert mixed_df.count() == sum(row.copies for row in rows)


@pytest.mark.parametrize("rows", [[], [(1, None, "aa", "web"), (2, "", "aa", None)]])
def test_table_without_words_produces_empty_mix(spark, rows):
    docs_df = make_documents_df(spark, rows)
    assert (
        mixing.mix_sources(docs_df, queries.compute_mixing_rates(docs_df)).count() == 0
    )
