"""Tests for deduplicating sliding windows of lines."""

import random

import pytest

from swabwise.llm.line_dedup import dedup_lines
from tests.llm import brute_force, corpora
from tests.llm.corpora import make_documents_df, make_texts_df
from tests.support import collect_by_key

RESULT_COLUMNS = ("n_lines", "n_removed", "removed_lines")


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\n a\nb\r\nc\nd\ny\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "p\nq\nr\np\nq\nr"),
        (5, "m\n\n\n\n\n\nn"),
    ]
    rows_by_id = collect_by_key(dedup_lines(make_texts_df(spark, rows)), "doc_id")
    assert [rows_by_id[i].text for i in (1, 3, 5)] == [
        rows[i - 1][1] for i in (1, 3, 5)
    ]
    assert (rows_by_id[2].text, rows_by_id[2].n_lines, rows_by_id[2].n_removed) == (
        "x\ny",
        9,
        7,
    )
    assert [tuple(span) for span in rows_by_id[2].removed_lines] == [(1, 5), (6, 9)]
    assert rows_by_id[4].text == "p\nq\nr"


@pytest.mark.parametrize("length", [1, 3])
def test_random_texts_with_hot_window_match_brute_force(spark, shuffled_joins, length):
    rng = random.Random(length)
    choices = ["", " ", "a", "a ", *"bcdefghijklmné"]
    footers = [[], ["x", "y", "z"]] * 200
    texts = [rng.choices(choices, k=rng.randint(2, 25)) + footer for footer in footers]
    rows = [(i, "\n".join(lines)) for i, lines in enumerate(texts)]
    rows_by_id = collect_by_key(
        dedup_lines(make_texts_df(spark, rows), length), "doc_id"
    )
    trimmed = [[line.strip() for line in lines] for lines in texts]
    for i, duplicate_positions in enumerate(
        brute_force.find_repeated_positions(trimmed, length, counts=any)
    ):
        expected_lines = [
            line
            for position, line in enumerate(texts[i])
            if position not in duplicate_positions
        ]
        assert (rows_by_id[i].text, rows_by_id[i].n_removed) == (
            "\n".join(expected_lines),
            len(duplicate_positions),
        )


def test_long_document_is_processed_without_truncation(spark):
    lines = [f"line {i}" for i in range(50_000)]
    row = dedup_lines(make_texts_df(spark, [(1, "\n".join(lines + lines))])).first()
    assert row.text == "\n".join(lines) and row.n_removed == len(lines)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, corpora.make_edge_case_rows()), *RESULT_COLUMNS
    )
    rows = dedup_lines(docs_df).collect()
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
        (row.n_lines, row.n_removed) == (0, 0) for row in rows if row.doc_id in (3, 4)
    )


def test_texts_with_same_id_keep_one_copy_of_shared_lines(spark):
    rows = dedup_lines(
        make_texts_df(spark, [(1, "a\nb\nc\nx"), (1, "y\na\nb\nc")])
    ).collect()
    assert sorted(row.n_removed for row in rows) == [0, 3]


def test_empty_table(spark):
    assert dedup_lines(make_documents_df(spark, [])).count() == 0
