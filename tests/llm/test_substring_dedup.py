"""Tests for the de Bruijn graph of repeated text and the substring deduplication built on it."""

import random

import pytest
from pyspark.sql import functions as F

from swabwise.llm import edges
from swabwise.llm.de_bruijn import compact_paths, merge_segments_into_walks
from swabwise.llm.edges import EDGES_PER_PAGE, find_repeated_segments
from swabwise.llm.substring_dedup import dedup_substrings, find_verified_spans
from tests.llm import brute_force, corpora
from tests.llm.corpora import make_documents_df, mutate_text, random_text, make_texts_df
from tests.support import collect_by_key, collect_tuples

RESULT_COLUMNS = ("n_words", "n_removed", "removed_words")


def assert_matches_brute_force(spark, texts, length):
    rows_by_id = collect_by_key(
        dedup_substrings(make_texts_df(spark, enumerate(texts), 5), length), "doc_id"
    )
    tokenized = [brute_force.words(text) for text in texts]
    for i, duplicate_positions in enumerate(
        brute_force.find_repeated_positions(tokenized, length)
    ):
        expected_words = [
            word
            for position, word in enumerate(tokenized[i])
            if position not in duplicate_positions
        ]
        assert brute_force.words(rows_by_id[i].text) == expected_words
        assert (rows_by_id[i].n_words, rows_by_id[i].n_removed) == (
            len(tokenized[i]),
            len(duplicate_positions),
        )
        assert {
            position
            for span in rows_by_id[i].removed_words
            for position in range(*span)
        } == duplicate_positions


def collect_compacted_paths(spark, texts, k):
    texts_df = make_texts_df(spark, enumerate(texts)).toDF("doc", "text")
    segments_df = find_repeated_segments(
        texts_df.select("doc", F.lit(0).cast("long").alias("twin"), "text"), k
    )
    return collect_tuples(
        compact_paths(merge_segments_into_walks(segments_df).checkpoint()),
        "source_doc",
        "head",
        "tail",
    )


def test_paths_ignore_unique_branches_and_split_at_repeated_branches(spark):
    assert collect_compacted_paths(
        spark, ["a b c d e f", "a b c d e f", "x b c d y"], 3
    ) == [(0, 0, 4)]
    branching_texts = ["a b c d e f", "a b c d e f", "a b c d x y", "a b c d x y"]
    assert collect_compacted_paths(spark, branching_texts, 3) == [
        (0, 0, 2),
        (0, 2, 4),
        (2, 2, 4),
    ]


def test_long_duplicate_compacts_to_one_path_per_page(spark):
    text = random_text("long", 2 * EDGES_PER_PAGE + 19)
    paths = collect_compacted_paths(spark, [text, text], 20)
    assert paths == [(0, 0, EDGES_PER_PAGE), (0, EDGES_PER_PAGE, 2 * EDGES_PER_PAGE)]


def test_run_of_identical_words_produces_one_segment(spark):
    texts_df = make_texts_df(spark, [(1, "la " * 100)]).selectExpr(
        "doc_id AS doc", "0L AS twin", "text"
    )
    assert collect_tuples(
        find_repeated_segments(texts_df, 20), "start", "entry", "exit"
    ) == [(1, 0, 80)]


@pytest.mark.parametrize("length, vocabulary", [(1, 300), (4, 7), (9, 2)])
def test_dense_overlapping_duplicates_match_brute_force(
    spark, shuffled_joins, length, vocabulary
):
    rng = random.Random(length)
    texts = [
        "".join(
            f"{rng.randrange(vocabulary)}{rng.choice(' \n\t')}"
            for _ in range(num_words)
        )
        for num_words in rng.choices(range(40), k=50)
    ]
    assert_matches_brute_force(spark, texts, length)


def test_duplicate_texts_hot_passages_and_intra_document_repeats_match_brute_force(
    spark,
):
    passage = random_text("passage", 55)
    long_text = random_text("story", 40_000)
    texts = [
        f"{random_text(i, i % 30)} {passage} {random_text(-i, 9)}"
        for i in range(1, 200)
    ]
    texts += [
        long_text,
        mutate_text(long_text, 1, 300),
        long_text,
        "la " * 700,
        random_text("a", 19),
        random_text("a", 19),
    ]
    texts += [
        random_text("b", 20),
        random_text("b", 20).upper(),
        random_text("b", 20).replace(" ", "\r\n"),
    ]
    assert_matches_brute_force(spark, texts, 20)


def test_hot_minimizers_and_oversized_buckets_do_not_affect_results(
    spark, shuffled_joins, monkeypatch
):
    for name, value in {
        "_SAMPLE_SHARE": 1.0,
        "_BLOCK_BYTES": 500,
        "_BUCKET_EDGES": 8,
    }.items():
        monkeypatch.setattr(edges, name, value)
    texts = [
        f"{random_text(i % 25, 9)} {random_text('line', 7)} {random_text(-1 - i % 20, 9)}"
        for i in range(60)
    ]
    assert_matches_brute_force(spark, texts, 10)


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc \ny\t z\n"), (3, "k a b c\n")]
    deduped_df = dedup_substrings(make_texts_df(spark, rows), 3)
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (1, "a b c"),
        (2, " x\n\ny\t z\n"),
        (3, "k "),
    ]


def test_false_positive_candidate_removes_only_exactly_matching_windows():
    words = b"a b c d e f g h".split()
    assert find_verified_spans(
        words, [{"start": 1, "passage": b"b c d X f g"}], 3
    ).tolist() == [[1, 4]]
    assert (
        find_verified_spans(words, [{"start": 0, "passage": b"x y z"}], 3).tolist()
        == []
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, corpora.make_edge_case_rows()), *RESULT_COLUMNS
    )
    rows = dedup_substrings(docs_df).collect()
    corpora.assert_columns_preserved(rows, *RESULT_COLUMNS)
    duplicate_text = corpora.make_edge_case_rows()[0][1]
    expected = [
        (i, "" if text == duplicate_text and i != 1 else text)
        for i, text, *_ in corpora.make_edge_case_rows()
    ]
    assert corpora.count_values(rows, "doc_id", "text") == corpora.count_values(
        expected, 0, 1
    )
    assert all(
        (row.n_words, row.n_removed) == (0, 0)
        for row in rows
        if row.doc_id in (3, 4, 5)
    )


def test_handles_duplicate_ids_and_duplicate_rows_with_intra_document_repeats(spark):
    rows = [(1, "a b c x"), (1, "y a b c"), *[(2, "p q r s p q r")] * 4]
    removed_counts = collect_tuples(
        dedup_substrings(make_texts_df(spark, rows), 3), "doc_id", "n_removed"
    )
    assert removed_counts == [(1, 0), (1, 3), *[(2, 3)] * 4]


def test_empty_table(spark):
    assert dedup_substrings(make_documents_df(spark, [])).collect() == []
