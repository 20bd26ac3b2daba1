"""Tests for the Jaccard self-join with Bayesian pruning."""

import random
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from swabwise.llm import jaccard_blocks, minhash
from swabwise.llm.jaccard_cliques import is_central
from swabwise.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from swabwise.llm.minhash import JoinSpec
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    count_values,
    make_documents_df,
    mutate_text,
    random_text,
    make_texts_df,
)
from tests.support import collect_by_key, collect_tuples

RESULT_COLUMNS = ("class_id", "links", "class_size", "kept")
SMALL_BLOCK_SPEC = replace(JoinSpec(), block_texts=8)


def make_near_duplicate_texts():
    """Build near-duplicates, a chain of edits, exact duplicates, and unrelated texts sharing a passage."""
    base = random_text("base", 150)
    passage = random_text("passage", 60)
    texts = [mutate_text(base, seed, 1 + seed % 3) for seed in range(70)]
    texts.append(random_text("chain", 200))
    for step in range(15):
        texts.append(mutate_text(texts[-1], 1000 + step, 3))
    texts += [
        texts[0],
        texts[0].upper(),
        texts[75],
        "two words",
        "Two  words",
        "two other words",
    ]
    texts += [f"{passage} {random_text(seed, 40)}" for seed in range(30)]
    texts += [
        random_text("edge", 44),
        random_text("edge", 54),
        random_text("under", 43),
        random_text("under", 54),
    ]
    random.Random(0).shuffle(texts)
    return texts


def assert_matches_brute_force(spark, texts, spec):
    links = brute_force.jaccard_links(texts)
    clusters = brute_force.components(range(len(texts)), links)
    degrees = Counter(node for link in links for node in link)
    rows_by_id = collect_by_key(
        cluster_near_duplicates(make_texts_df(spark, enumerate(texts)), spec), "doc_id"
    )
    assert {
        i: tuple(row[name] for name in RESULT_COLUMNS) for i, row in rows_by_id.items()
    } == {
        i: (min(cluster), degrees[i], len(cluster), i == min(cluster))
        for i, cluster in clusters.items()
    }


@pytest.fixture
def tile_counts(monkeypatch):
    """Record the number of tiles compared by each join in the test."""
    all_tiles, counts = jaccard_blocks.all_tiles, []

    def count_tiles(*args):
        tiles = all_tiles(*args)
        counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(jaccard_blocks, "all_tiles", count_tiles)
    return counts


def test_posterior_matches_beta_density_integral():
    similarity = (np.arange(200_000) + 0.5) / 200_000
    for num_matches, posterior in enumerate(minhash.compute_posteriors(16, 0.8)):
        density = similarity**num_matches * (1 - similarity) ** (16 - num_matches)
        assert posterior == pytest.approx(
            density[similarity >= 0.8].sum() / density.sum(), rel=1e-4
        )


def test_false_negative_rate_at_threshold_is_below_one_in_a_million():
    spec = JoinSpec()
    survival_probs, prune_prob = np.ones(1), 0
    for signature_slice, min_matches in spec.pruning_plan():
        for _ in range(signature_slice.start, signature_slice.stop):
            survival_probs = np.convolve(
                survival_probs, [1 - spec.threshold, spec.threshold]
            )
        prune_prob += survival_probs[:min_matches].sum()
        survival_probs[:min_matches] = 0
    assert 0 < prune_prob < 1e-6 - (1 - spec.threshold**spec.band_values) ** spec.bands


@pytest.mark.parametrize("shared_words, survivors", [(84, 500), (34, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, survivors
):
    spec = JoinSpec()
    texts = [
        random_text(seed, num_words)
        for seed in range(500)
        for num_words in (104, shared_words)
    ]
    signatures = minhash.signatures(*minhash.hash_shingles(pa.array(texts), spec), spec)
    left = np.arange(0, 1000, 2)
    right = np.arange(1, 1000, 2)
    match_rates = np.mean(signatures[left] == signatures[right], axis=1)
    jaccard = (shared_words - 4) / 100
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.01)
    assert match_rates.var() == pytest.approx(
        jaccard * (1 - jaccard) / spec.values, rel=0.25
    )
    retained, _ = minhash.prune_candidate_pairs(
        minhash.Block(signatures, None, None), left, right, spec.pruning_plan()
    )
    assert len(retained) == survivors


@pytest.mark.parametrize(
    "spec", [JoinSpec(), SMALL_BLOCK_SPEC], ids=["one tile", "many tiles"]
)
def test_clusters_and_link_counts_match_brute_force(spark, shuffled_joins, spec):
    assert_matches_brute_force(spark, make_near_duplicate_texts(), spec)


def test_clusters_are_unchanged_when_link_counting_is_disabled(spark):
    texts = make_near_duplicate_texts()
    clusters = brute_force.components(
        range(len(texts)), brute_force.jaccard_links(texts)
    )
    clustered_df = cluster_near_duplicates(
        make_texts_df(spark, enumerate(texts)), SMALL_BLOCK_SPEC, count_links=False
    )
    assert "links" not in clustered_df.columns
    expected = [
        (i, min(cluster), len(cluster)) for i, cluster in sorted(clusters.items())
    ]
    assert collect_tuples(clustered_df, "doc_id", "class_id", "class_size") == expected


def test_deduplicating_large_dense_cluster_avoids_quadratic_tile_count(
    spark, tile_counts
):
    page = random_text("page", 150)
    rows = [(i, f"{page} visitor{i}") for i in range(800)] + [
        (900, mutate_text(page, 1, 5))
    ]
    deduped_df = drop_near_duplicates(make_texts_df(spark, rows), SMALL_BLOCK_SPEC)
    assert collect_tuples(deduped_df, "doc_id") == [(0,), (900,)]
    assert tile_counts[0] < 2 * len(rows) / SMALL_BLOCK_SPEC.block_texts


def test_counting_links_in_large_dense_cluster_avoids_quadratic_tile_count(
    spark, tile_counts
):
    page = random_text("page", 150)
    texts = [mutate_text(page, seed, 1) for seed in range(400)]
    texts += [texts[0], texts[0], mutate_text(page, 900, 2), mutate_text(page, 901, 3)]
    assert_matches_brute_force(spark, texts, SMALL_BLOCK_SPEC)
    assert tile_counts[0] < 2 * len(texts) / SMALL_BLOCK_SPEC.block_texts


def test_shared_footer_does_not_cause_quadratic_tile_count(spark, tile_counts):
    footer = random_text("footer", 100)
    texts = [f"{random_text(seed, 40)} {footer}" for seed in range(400)]
    texts += [mutate_text(text, 0, 2) for text in texts[:20]]
    assert_matches_brute_force(spark, texts, SMALL_BLOCK_SPEC)
    assert tile_counts[0] < 2 * len(texts) / SMALL_BLOCK_SPEC.block_texts


def test_finds_links_that_depend_on_high_frequency_footer(spark, shuffled_joins):
    footer = random_text("footer", 104)
    footer_texts = [f"{footer} {random_text(seed, seed % 40)}" for seed in range(120)]
    prefixes = [f"{footer} a{pair} b{pair} c{pair} d{pair}" for pair in range(40)]
    at_threshold = [f"{prefix} {random_text(prefix, 26)}" for prefix in prefixes]
    assert_matches_brute_force(
        spark, footer_texts + prefixes + at_threshold, SMALL_BLOCK_SPEC
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_central_sets_meet_threshold_even_with_disjoint_edits(threshold):
    centre = np.arange(36)
    edits = list(product(range(12), range(20)))
    left_sets = [np.r_[centre[removed:], 100 : 100 + added] for removed, added in edits]
    right_sets = [
        np.r_[centre[: 36 - removed], 200 : 200 + added] for removed, added in edits
    ]
    central_sets = (
        [set(x) for x in sets if is_central(x, centre, threshold)]
        for sets in (left_sets, right_sets)
    )
    assert min(len(a & b) / len(a | b) for a, b in product(*central_sets)) == threshold


def test_pairs_of_distinct_texts_report_exact_similarity(spark):
    texts = list(
        {" ".join(text.lower().split()): None for text in make_near_duplicate_texts()}
    )
    pairs_df = find_similar_pairs(
        make_texts_df(spark, [*enumerate(texts), (999, texts[0])]), SMALL_BLOCK_SPEC
    )
    similarities = {
        pair: row.jaccard
        for pair, row in collect_by_key(pairs_df, "doc_id", "other_id").items()
    }
    assert (
        similarities == brute_force.jaccard_links(texts)
        and 0.8 in similarities.values()
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = corpora.make_edge_case_rows()[8][1]
    rows = [
        *corpora.make_edge_case_rows(),
        (20, mutate_text(long_text, 0, 50)),
        (4, ""),
    ]
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, rows), *RESULT_COLUMNS
    )
    clustered_rows = cluster_near_duplicates(docs_df).collect()
    corpora.assert_columns_preserved(clustered_rows, *RESULT_COLUMNS)
    assert len(clustered_rows) == len(rows)
    assert count_values(
        [row for row in clustered_rows if row.links], "doc_id", *RESULT_COLUMNS
    ) == Counter(
        [(1, 1, 3, 4, True), *[(doc_id, 1, 3, 4, False) for doc_id in (1, 2, None)]]
        + [(-7, -7, 1, 2, True), (20, -7, 1, 2, False)]
    )
    assert all(
        row.kept and row.class_id == row.doc_id
        for row in clustered_rows
        if not row.links
    )

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_rows = [row for row in clustered_rows if row.kept]
    assert count_values(deduped_df.collect(), "doc_id", "text") == count_values(
        expected_rows, "doc_id", "text"
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_texts_are_not_reshuffled_when_only_ids_are_selected(spark, tmp_path):
    docs_df = spark.read.parquet(f"{corpora.write_corpus(tmp_path)}/documents.parquet")
    assert " AS row#" not in corpora.get_physical_plan(
        cluster_near_duplicates(docs_df).select("doc_id", *RESULT_COLUMNS)
    )
