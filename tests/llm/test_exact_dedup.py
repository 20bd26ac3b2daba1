"""Tests for exact deduplication, which handles hot keys with a broadcast join."""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from swabwise.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    aggregate_hot_digests,
    misra_gries,
)
from tests.llm import corpora
from tests.llm.corpora import count_values, make_documents_df, make_texts_df
from tests.support import collect_by_key


def expected_report(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            doc_id
        )
    report = Counter()
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        report.update(
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )
    return report


def test_misra_gries_respects_size_and_error_bounds():
    stream = [b"hot"] * 700 + [b"warm"] * 260 + [b"%d" % i for i in range(1040)]
    random.Random(0).shuffle(stream)
    batches = pa.table({"digest": stream}).to_batches(max_chunksize=13)
    summary = dict(
        zip(*pa.Table.from_batches(misra_gries(batches, 9)).to_pydict().values())
    )
    assert len(summary) <= 9
    for digest, count in Counter(stream).items():
        assert count - len(stream) / 10 <= summary.get(digest, 0) <= count


def test_hot_digest_has_exact_group_size_and_keep_id(spark):
    skewed_digest_expr = "binary(string(if(id % 3 = 0, 0, id))) AS digest"
    digests = spark.range(3000).selectExpr("id AS doc_id", skewed_digest_expr)
    hot_groups = collect_by_key(aggregate_hot_digests(digests, counters=4), "digest")
    assert [(row.keep_id, row.group_size) for row in hot_groups.values()] == [
        (2997, 1000)
    ]


@pytest.mark.parametrize("counters", [1, 3, None])
def test_report_is_independent_of_broadcast_shuffle_split(
    spark, shuffled_joins, counters
):
    rng = random.Random(3)
    texts = ["Hot"] * 60 + ["hOT"] * 40 + [f"t{rng.randrange(70)}" for _ in range(190)]
    texts += ["É", "é", "hot ", None, "", "K", "k"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (999, "hot"), (999, "hot"), (None, "HOT")]
    report = find_exact_duplicates(make_texts_df(spark, rows), counters)
    assert count_values(report.collect(), *report.columns) == expected_report(rows)


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = corpora.with_clashing_columns(
        make_documents_df(spark, corpora.make_edge_case_rows()), "kept", "keep_id"
    )
    expected = expected_report(corpora.make_edge_case_rows())
    report = find_exact_duplicates(docs)
    assert count_values(report.collect(), *report.columns) == expected
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    corpora.assert_columns_preserved(deduped_df.collect())
    assert count_values(deduped_df.collect(), "doc_id") == count_values(
        report.where("kept").collect(), "doc_id"
    )


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        find_exact_duplicates(empty_df).count()
        == drop_exact_duplicates(empty_df).count()
        == 0
    )
