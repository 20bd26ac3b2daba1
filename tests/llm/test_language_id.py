"""Tests for the GRU network and the language identifier built on it."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from swabwise.llm import gru, queries
from swabwise.llm.language_id import (
    LanguageSpec,
    fit_language_model,
    identify_languages,
)
from tests.llm import corpora
from tests.llm.corpora import make_documents_df
from tests.support import collect_by_key

FAST_SPEC = LanguageSpec(steps=80, units=8, window_bytes=32)
RESULT_COLUMNS = ("lang_pred", "score", "lang_share")

# Two synthetic languages with identical letter frequencies, distinguishable only by letter order.
VOCABULARIES = {"up": ["abc", "bca", "cab"], "down": ["cba", "acb", "bac"]}


def generate_text(language, seed, num_words=30):
    return " ".join(random.Random(seed).choices(VOCABULARIES[language], k=num_words))


def training_rows():
    languages = ["up"] * 50 + ["down"] * 10
    return [
        (i, generate_text(language, i), language)
        for i, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_documents_df(spark, training_rows()), FAST_SPEC)


def make_small_network():
    rng = np.random.default_rng(0)
    weights = gru.Weights(*[w.astype(float) for w in gru.initialize_weights(3, 2, rng)])
    return weights, rng.integers(0, 4, (6, 5))


def test_backpropagation_through_time_matches_finite_differences():
    weights, windows = make_small_network()
    windows[4:, 1] = gru.PADDING
    labels = np.array([0, 1, 1, 0, 1])
    _, gradients = gru.compute_loss_and_gradient(weights, windows, labels)
    for name, gradient in gradients._asdict().items():
        delta = 1e-6 * np.random.default_rng(1).normal(size=gradient.shape)
        loss_plus, loss_minus = (
            gru.compute_loss_and_gradient(
                weights._replace(**{name: perturbed}), windows, labels
            )[0]
            for perturbed in (
                getattr(weights, name) + delta,
                getattr(weights, name) - delta,
            )
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5, abs=0
        )


def test_network_is_bidirectional_and_ignores_padding():
    weights, windows = make_small_network()
    baseline = gru.probabilities(weights, windows)
    padded = np.vstack([windows, np.full((4, 5), gru.PADDING)])
    assert np.allclose(gru.probabilities(weights, padded)[:6], baseline, atol=1e-12)
    for position in (0, 5):
        perturbed = windows.copy()
        perturbed[position] += 10
        assert (
            np.abs(gru.probabilities(weights, perturbed)[3] - baseline[3]).min() > 1e-9
        )


def test_prediction_uses_byte_sequence_and_full_text(spark, model):
    mixed_text = generate_text("up", 1, 20_000) + " " + generate_text("down", 2, 60_000)
    rows = [
        (1, generate_text("up", 901)),
        (2, generate_text("down", 902).upper()),
        (3, mixed_text),
    ]
    rows_by_id = collect_by_key(
        identify_languages(make_documents_df(spark, rows), model), "doc_id"
    )
    assert [rows_by_id[doc_id].lang_pred for doc_id in (1, 2, 3)] == [
        "up",
        "down",
        "down",
    ]
    assert min(rows_by_id[1].score, rows_by_id[2].score) > 0.9
    assert rows_by_id[3].lang_share == pytest.approx(0.75, abs=0.02)


def test_score_is_independent_of_other_texts_in_batch(model):
    text = generate_text("down", 5)
    single_scores, _ = model.pool(pa.array([text]))
    batch_scores, _ = model.pool(pa.array([generate_text("up", 6), text, "abc"]))
    assert np.allclose(single_scores[0], batch_scores[1], atol=1e-6)


def test_training_ignores_partitioning_and_unusable_rows(spark, model):
    unusable_rows = [
        (100, generate_text("up", 100), None),
        (101, None, "up"),
        (102, "1 2 3", "digits"),
    ]
    retrained = fit_language_model(
        make_documents_df(spark, unusable_rows + training_rows()[::-1], 5), FAST_SPEC
    )
    assert retrained.languages == model.languages == ("down", "up")
    assert all(map(np.array_equal, retrained.weights, model.weights))


def test_small_training_sample_includes_rare_language(spark):
    rows = [(i, generate_text("up", i), "up") for i in range(2000)] + [
        (-1, generate_text("down", 1), "down")
    ]
    spec = LanguageSpec(steps=1, max_documents=40)
    assert fit_language_model(make_documents_df(spark, rows), spec).languages == (
        "down",
        "up",
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = corpora.with_clashing_columns(
        make_documents_df(spark, corpora.make_edge_case_rows()), *RESULT_COLUMNS
    )
    rows = identify_languages(
        docs_df, fit_language_model(docs_df, LanguageSpec(steps=3))
    ).collect()
    corpora.assert_columns_preserved(rows, *RESULT_COLUMNS)
    assert len(rows) == len(corpora.make_edge_case_rows())
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in ("aa", "bb") and 0.49 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_empty_table_and_single_language(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "abc", "up")])
    untrained = fit_language_model(empty_df)
    assert identify_languages(empty_df, untrained).count() == 0
    assert identify_languages(single_doc_df, untrained).first().lang_pred == "und"
    assert (
        identify_languages(single_doc_df, fit_language_model(single_doc_df))
        .first()
        .lang_pred
        == "up"
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows_by_id = collect_by_key(queries.language_id(spark, sample_dir), "doc_id")
    labels = {
        row["doc_id"]: row["lang"] for row in corpora.read_rows(sample_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert rows_by_id.keys() == labels.keys()
    assert {
        doc_id for doc_id, row in rows_by_id.items() if row.held_out
    } == held_out_ids
    assert (
        np.mean(
            [rows_by_id[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids]
        )
        >= 0.98
    )


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    rows = [
        (
            i,
            generate_text("up", i),
            "hidden" if zlib.crc32(str(i).encode()) % 4 == 2 else "up",
        )
        for i in range(40)
    ]
    predictions = queries.language_id(
        spark, corpora.write_corpus(tmp_path, documents=rows)
    ).collect()
    assert {row.lang_pred for row in predictions} == {"up"} and any(
        row.held_out for row in predictions
    )
