"""Tests for text statistics, boosted trees and the quality classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from swabwise.llm import queries
from swabwise.llm.boosting import BoostingSpec, fit_trees
from swabwise.llm.quality import drop_low_quality, fit_quality_model, score_quality
from swabwise.llm.text_statistics import compute_text_statistics
from tests.llm import corpora
from tests.llm.corpora import count_values, make_documents_df, random_text
from tests.support import collect_by_key, make_df


def make_labelled_texts(count):
    """Return synthetic (doc_id, text, quality) rows in which every fourth text is low quality."""
    return [
        (
            i,
            random_text(i, 30 + i % 50).replace(" ", " " if i % 4 else " $$$ "),
            int(i % 4 > 0),
        )
        for i in range(count)
    ]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id bigint, quality int", rows)


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(pa.array(["Go go go\nto #1 to", None, ""]))
    expected = {
        "bytes": 17,
        "words": 6,
        "capital_share": 1 / 17,
        "space_share": 5 / 17,
        "symbol_share": 1 / 17,
        "mean_word_bytes": 2,
        "stutter_share": 1 / 6,
        "repeated_word_share": 2 / 6,
        "top_word_share": 1 / 6,
        "repeated_phrase_share": 0,
    }
    assert {name: stats[name][0] for name in expected} == pytest.approx(expected)
    assert all(values[1] == values[2] == 0 for values in stats.values())


def test_trees_learn_feature_interaction_and_vectorized_scores_match_naive_traversal():
    rows = np.random.default_rng(0).random((3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(float)
    model = fit_trees(
        rows[:2000], labels[:2000], BoostingSpec(trees=40, feature_share=0.75)
    )
    probabilities = model.probabilities(rows[2000:])
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.98

    for row, probability in zip(rows[2000:2020], probabilities):
        margin = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_filter_trains_on_bounded_sample_regardless_of_partitioning(spark):
    rows = make_labelled_texts(300)
    labels_df = make_labels_df(
        spark, [(i, quality) for i, _, quality in rows] + [(-5, 1), (None, 0)]
    )
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    model = fit_quality_model(docs_df, labels_df, max_documents=60)
    assert 40 <= model.training_rows <= 60
    assert np.array_equal(
        model.leaves, fit_quality_model(docs_df.repartition(7), labels_df, 60).leaves
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i, _, quality in rows if quality
    ]


def test_handles_edge_case_rows_labels_and_column_name_collisions(spark):
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, corpora.make_edge_case_rows()), "score", "predicted"
    )
    labels_df = make_labels_df(
        spark, [(1, 1), (1, 1), (2, None), (3, 0), (6, 0), (6, 1), (8, 7)]
    )
    model = fit_quality_model(docs_df, labels_df)
    assert model.training_rows == 4
    rows = score_quality(docs_df, model).collect()
    corpora.assert_columns_preserved(rows, "score", "predicted")
    assert len(rows) == len(corpora.make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1

    filtered_rows = drop_low_quality(docs_df, model).collect()
    assert filtered_rows and all(row.SCORE == "mine" for row in filtered_rows)
    assert count_values(filtered_rows, "doc_id", "text") == count_values(
        [r for r in rows if r.predicted], "doc_id", "text"
    )


def test_model_without_labels_gives_neutral_scores_and_drops_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "a b"), (2, None)])
    model = fit_quality_model(empty_df, make_labels_df(spark, []))
    assert score_quality(empty_df, model).count() == 0
    assert {row.score for row in score_quality(docs_df, model).collect()} == {0.5}
    assert drop_low_quality(docs_df, model).count() == 2


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows_by_id = collect_by_key(queries.quality_scores(spark, sample_dir), "doc_id")
    labels = corpora.read_rows(sample_dir, "labels")
    labels = [row for row in labels if rows_by_id[row["doc_id"]].held_out]
    assert len(rows_by_id) == len(corpora.read_rows(sample_dir, "documents"))
    assert (
        np.mean(
            [rows_by_id[row["doc_id"]].predicted == row["quality"] for row in labels]
        )
        >= 0.98
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(flip_held_out):
        rows = make_labelled_texts(80)
        labels = [
            (i, q ^ (flip_held_out and zlib.crc32(str(i).encode()) % 4 == 2))
            for i, _, q in rows
        ]
        data_dir = corpora.write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=[row[:2] for row in rows],
            labels=labels,
        )
        return count_values(
            queries.quality_scores(spark, data_dir).collect(), "doc_id", "score"
        )

    assert compute_scores(flip_held_out=False) == compute_scores(flip_held_out=True)
