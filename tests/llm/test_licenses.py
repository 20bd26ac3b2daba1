"""Tests for license notice retrieval by MinHash banding and verification by containment."""

import pytest

from swabwise.llm.license_notices import Notice, get_common_notices
from swabwise.llm.licenses import ScanSpec, scan_licenses
from tests.llm import brute_force, corpora
from tests.llm.corpora import make_documents_df, mutate_text, random_text, make_texts_df
from tests.support import collect_by_key

RESULT_COLUMNS = ("licenses", "license_matches")


def test_band_count_meets_false_negative_bound_for_single_shared_shingle():
    spec = ScanSpec()
    band_miss_prob = 1 - spec.least_similarity
    assert (
        band_miss_prob**spec.bands
        <= spec.miss_chance
        < band_miss_prob ** (spec.bands - 1)
    )


def test_identifies_every_notice_at_every_offset(spark):
    cases = [
        (notice, offset)
        for notice in get_common_notices()
        for offset in range(ScanSpec().stride)
    ]
    rows = [
        (i, f"{random_text(i, offset)}\n{notice.text}. {random_text(-i, i % 9)}")
        for i, (notice, offset) in enumerate(cases)
    ]
    rows_by_id = collect_by_key(scan_licenses(make_texts_df(spark, rows)), "doc_id")
    for i, (notice, offset) in enumerate(cases):
        end = offset + len(brute_force.tokenize(notice.text))
        assert rows_by_id[i].licenses == [notice.license]
        assert (offset, end, notice.license, 1.0) in map(
            tuple, rows_by_id[i].license_matches
        )


def test_ignores_case_and_formatting_but_rejects_scattered_words(spark):
    rows = [
        (
            1,
            " * LICENSED under the APACHE\n * License -- version 2.0\n * All  Rights Reserved",
        ),
        (
            2,
            f"Apache License Version {random_text(1, 60)} License Version 2 {random_text(2, 60)} Version 2.0",
        ),
        (3, "all rights are reserved under the license of the MIT"),
        (4, f"{random_text(3, 50_000)} CC BY-NC 4.0"),
    ]
    rows_by_id = collect_by_key(scan_licenses(make_texts_df(spark, rows)), "doc_id")
    assert [rows_by_id[i].licenses for i in (1, 2, 3, 4)] == [
        ["Apache-2.0", "all-rights-reserved"],
        [],
        [],
        ["CC-BY-NC-4.0"],
    ]


def test_containment_of_mutated_notices_is_exact_across_blocks(spark, shuffled_joins):
    # These licenses are synthetic test data.
    notices = [Notice(f"made-up-{i}", random_text(f"notice {i}", 50)) for i in range(3)]
    rows = [
        (
            i,
            f"{random_text(i, i)} {mutate_text(notices[i % 3].text, i, i % 7)} {random_text(-i, 20)}",
        )
        for i in range(42)
    ]
    scanned_df = scan_licenses(
        make_texts_df(spark, rows), notices, ScanSpec(block_characters=800)
    )
    for i, row in collect_by_key(scanned_df, "doc_id").items():
        notice_shingles, doc_shingles = (
            set(brute_force.sliding_windows(brute_force.tokenize(text), 3))
            for text in (notices[i % 3].text, row.text)
        )
        containment = len(notice_shingles & doc_shingles) / len(notice_shingles)
        expected = [(f"made-up-{i % 3}", containment)] if containment >= 0.8 else []
        assert [
            (match.license, match.containment) for match in row.license_matches
        ] == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    notice_rows = [(doc_id, "All rights reserved.") for doc_id in (None, 6, 6)]
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, corpora.make_edge_case_rows() + notice_rows),
        *RESULT_COLUMNS,
    )
    rows = scan_licenses(docs_df).collect()
    corpora.assert_columns_preserved(rows, *RESULT_COLUMNS)
    assert len(rows) == len(corpora.make_edge_case_rows()) + 3
    for row in rows:
        assert row.licenses == (
            ["all-rights-reserved"] if row.text == notice_rows[0][1] else []
        )


def test_empty_table_and_unusable_notices(spark):
    empty_df = make_documents_df(spark, [])
    assert scan_licenses(empty_df).collect() == []
    short_notice_df = scan_licenses(
        make_documents_df(spark, [(1, "a b")]), [Notice("x", "a b")]
    )
    assert short_notice_df.first().licenses == []
    with pytest.raises(ValueError):
        scan_licenses(empty_df, [])
    with pytest.raises(ValueError):
        scan_licenses(empty_df, spec=ScanSpec(block_characters=10))
