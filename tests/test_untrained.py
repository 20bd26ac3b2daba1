"""Tests that a model fit on no cases never replaces a trained model or is treated as one."""

import pytest

from swabwise.jobs import forest_studies, forest_training, network_studies
from swabwise.jobs.serving import ask
from swabwise.models.forest import ForestSpec
from swabwise.models.network import NetworkSpec, fit_network
from swabwise.models.store import UntrainedModelError, load_model, publish_model
from swabwise.schema import CASE_FILE_HEADER
from swabwise.sources.versions import (
    require_current_version,
    find_current_version,
    read_current,
)
from swabwise.streaming.retraining import promote_if_better
from tests.support import (
    make_request,
    make_record,
    make_counts_df,
    collect_tuples,
    write_rows,
)

SMALL_FOREST = ForestSpec(trees=3)


def write_case_records(path, result):
    return write_rows(
        path, "case_records", [make_record(case_id, result) for case_id in range(30)]
    )


def test_trained_model_replaces_untrained_model_but_not_vice_versa(spark, tmp_path):
    model_dir = f"{tmp_path}/model"
    invalid_path = write_case_records(tmp_path / "misspelt", "Positive")
    forest_training.train_forest(spark, invalid_path, model_dir, SMALL_FOREST)
    assert load_model(spark, model_dir).training_cases == 0
    with pytest.raises(UntrainedModelError):
        ask(spark, model_dir, fever=True)

    valid_path = write_case_records(tmp_path / "sound", "positive")
    forest_training.train_forest(spark, valid_path, model_dir, SMALL_FOREST)
    trained_version = require_current_version(spark, model_dir)
    with pytest.raises(UntrainedModelError):
        forest_training.train_forest(spark, invalid_path, model_dir, SMALL_FOREST)
    [untrained_network] = fit_network(make_counts_df(spark, []), NetworkSpec(epochs=1))
    with pytest.raises(UntrainedModelError):
        publish_model(spark, untrained_network, model_dir)
    assert require_current_version(spark, model_dir) == trained_version
    assert 15 < load_model(spark, model_dir).training_cases < 30
    assert ask(spark, model_dir).startswith("High Likelihood (100.0%)")


@pytest.mark.parametrize(
    "study", [forest_studies.forest_study, network_studies.reduced_network_study]
)
def test_study_without_cases_returns_neutral_probability_and_warns(
    spark, tmp_path, caplog, study
):
    (tmp_path / "a.csv").write_text(f"{CASE_FILE_HEADER}\nT1,,,TRUE,,,,Positive,,,,\n")
    request_rows = [
        make_request(1),
        make_request(2, fever=True, contact="Contact with confirmed"),
    ]
    requests_path = write_rows(tmp_path / "requests", "score_requests", request_rows)
    study(spark, f"{tmp_path}/a.csv", requests_path, f"{tmp_path}/out")
    responses_df = read_current(spark, f"{tmp_path}/out", "answers")
    [(probability, verdict)] = set(
        collect_tuples(responses_df, "p_positive", "verdict")
    )
    assert probability == 0.5 and verdict.endswith(
        "has seen no cases, so this says nothing."
    )
    assert "No training cases" in caplog.text


def test_untrained_model_is_not_promoted_when_no_model_exists(spark, tmp_path):
    test_only_df = make_counts_df(spark, [({}, 1, 5)]).selectExpr(
        "*", "'test' AS split"
    )
    assert not promote_if_better(test_only_df, str(tmp_path), SMALL_FOREST)
    assert find_current_version(spark, str(tmp_path)) is None
