"""Models trained on the sample data approach the best metrics achievable with its features."""

from math import ceil, sqrt

import numpy as np
import pandas as pd
import pytest

from swabwise.plans import modelling, replays, triage
from swabwise.plans.inputs_sql import PREDICTIONS
from swabwise.schema import FEATURES, FEATURES_WITHOUT_SEX
from tests.support import collect_by_key, run_sql
from tests.yardsticks import (
    assert_valid_responses,
    best_accuracy,
    best_log_loss,
    best_balanced_accuracy,
    mean_probability_error,
    best_mean_squared_error,
)


@pytest.mark.parametrize(
    "query", [modelling.forest_predictions, modelling.net_predictions]
)
def test_every_case_gets_a_calibrated_prediction(
    spark, sample_dir, sample_cases, query
):
    predictions = query(spark, sample_dir).toArrow().to_pandas()
    scored = predictions.merge(
        sample_cases, on=["case_id", "label"], validate="one_to_one"
    )
    assert len(scored) == len(predictions) == len(sample_cases)
    assert (scored.groupby(list(FEATURES))["p_positive"].nunique() == 1).all()
    assert mean_probability_error(scored, sample_cases) < 0.04 + 3 / sqrt(len(scored))

    test = scored[scored["split"] == "test"]
    accuracy = (test["prediction"] == test["label"]).mean()
    assert accuracy == pytest.approx(
        best_accuracy(sample_cases), abs=0.01 + 2 / sqrt(len(test))
    )


def test_importance_is_between_standalone_and_incremental_gain(
    spark, sample_dir, sample_cases
):
    rows = collect_by_key(
        modelling.forest_feature_importance(spark, sample_dir), "feature"
    )

    def gain(features):
        return best_mean_squared_error(sample_cases, ()) - best_mean_squared_error(
            sample_cases, features
        )

    tol = 0.03 + 1 / sqrt(len(sample_cases))
    for feature in FEATURES:
        standalone = gain([feature]) / gain(FEATURES)
        incremental = 1 - gain(
            [other for other in FEATURES if other != feature]
        ) / gain(FEATURES)
        assert (
            min(standalone, incremental) - tol
            <= rows[feature].importance
            <= max(standalone, incremental) + tol
        )
    assert sum(row.importance for row in rows.values()) == pytest.approx(1)
    ranked = sorted(rows.values(), key=lambda row: -row.importance)
    assert [row.place for row in ranked] == list(range(1, 9))


def test_network_importance_is_high_for_fever_and_negligible_for_sex(spark, sample_dir):
    rows = collect_by_key(
        modelling.net_feature_importance(spark, sample_dir), "feature"
    )
    ranked = sorted(rows.values(), key=lambda row: -row.loss_rise)
    assert [row.place for row in ranked] == list(range(1, 9))
    assert abs(rows["sex"].loss_rise) < 0.01 < rows["fever"].loss_rise


def test_triage_tools_are_compared_with_forest_on_test_split_only(spark, awkward_dir):
    forest_df = modelling.forest_predictions(spark, awkward_dir).filter(
        "split = 'test'"
    )
    scores = run_sql(awkward_dir, f"WITH {PREDICTIONS} FROM predictions").to_pandas()
    by_model = scores.merge(forest_df.toArrow().to_pandas()).groupby(
        "model_name", dropna=False
    )
    rows = collect_by_key(triage.forest_versus_triage(spark, awkward_dir), "model_name")
    assert len(rows) == by_model.ngroups > 0
    for name, group in by_model:
        row = rows[None if pd.isna(name) else name]
        assert row.predictions == len(group)
        for prefix, prob_col, pred_col in (
            ("tool", "risk", "says"),
            ("own", "p_positive", "prediction"),
        ):
            likelihood = np.where(
                group["label"] == 1, group[prob_col], 1 - group[prob_col]
            ).clip(1e-7, 1 - 1e-7)
            assert row[f"{prefix}_accuracy"] == pytest.approx(
                (group[pred_col] == group["label"]).mean()
            )
            assert row[f"{prefix}_loss"] == pytest.approx(-np.log(likelihood).mean())


def test_balanced_risks_match_class_normalized_frequencies(
    spark, sample_dir, sample_cases
):
    table = modelling.balanced_risk_table(spark, sample_dir).toArrow().to_pandas()
    assert len(table) == len(table.drop_duplicates(list(FEATURES))) == 384
    assert table["positives"].sum() == sample_cases["label"].sum()

    sizes = table["positives"] + table["negatives"]
    pos_freq, neg_freq = (
        table[column] / table[column].sum() for column in ("positives", "negatives")
    )
    assert sizes.sum() == len(sample_cases)
    weighted_mae = (
        sizes * (table["p_positive"] - pos_freq / (pos_freq + neg_freq)).abs()
    ).sum() / sizes.sum()
    assert weighted_mae < 0.04 + 3 / sqrt(len(sample_cases))


def test_batch_scoring_deduplicates_requests(
    spark, sample_dir, sample_cases, sample_requests
):
    responses = modelling.batch_score_requests(spark, sample_dir).toArrow().to_pandas()
    assert sorted(responses["request_id"]) == sorted(set(sample_requests["request_id"]))
    assert_valid_responses(responses, sample_requests, sample_cases, tolerance=0.04)


def test_stream_scoring_keeps_duplicate_requests(
    spark, sample_dir, sample_cases, sample_requests
):
    responses = replays.stream_score_requests(spark, sample_dir).toArrow().to_pandas()
    assert sorted(responses["request_id"]) == sorted(sample_requests["request_id"])
    assert_valid_responses(responses, sample_requests, sample_cases, tolerance=0.04)


def test_model_hot_swap_drops_no_requests_and_never_rolls_back(
    spark, sample_dir, sample_requests
):
    responses = replays.stream_retrain_and_swap(spark, sample_dir).toArrow().to_pandas()
    assert sorted(responses["request_id"]) == sorted(sample_requests["request_id"])
    scored = responses.merge(sample_requests.drop_duplicates()).sort_values(
        "received_at"
    )
    assert scored["model_version"].is_monotonic_increasing
    assert (
        scored.groupby(["model_version", *FEATURES])["p_positive"].nunique() == 1
    ).all()
    assert not spark.streams.active


def test_depth_search_selects_lowest_loss(spark, sample_dir, sample_cases):
    rows = collect_by_key(modelling.forest_depth_search(spark, sample_dir), "max_depth")
    sampling_error = 1 / sqrt(len(sample_cases))
    assert set(rows) == {5, 10}
    for row in rows.values():
        assert row.cases == len(sample_cases)
        assert row.accuracy == pytest.approx(
            best_accuracy(sample_cases), abs=0.01 + 2 * sampling_error
        )
        assert row.loss == pytest.approx(
            best_log_loss(sample_cases), abs=0.03 + 3 * sampling_error
        )
    assert rows[10].chosen == (rows[10].loss < rows[5].loss) != rows[5].chosen


def test_all_five_models_are_evaluated_on_same_test_split(
    spark, sample_dir, sample_cases
):
    rows = collect_by_key(modelling.compare_models(spark, sample_dir), "model_name")
    test_size = ceil(len(sample_cases) / 5)
    [positives] = {row.true_positives + row.false_negatives for row in rows.values()}
    assert len(rows) == 5
    for name, row in rows.items():
        assert (
            row.test_cases
            == test_size
            == positives + row.false_positives + row.true_negatives
        )
        if name == "forest_balanced":
            recalls = row.true_positives / positives, row.true_negatives / (
                test_size - positives
            )
            best_score = best_balanced_accuracy(sample_cases)
            assert sum(recalls) / 2 == pytest.approx(
                best_score, abs=0.01 + 2 / sqrt(positives)
            )
        else:
            features = FEATURES_WITHOUT_SEX if name == "net_without_sex" else FEATURES
            best_score = best_accuracy(sample_cases, features)
            assert row.accuracy == pytest.approx(
                best_score, abs=0.01 + 2 / sqrt(test_size)
            )


def test_backtest_uses_earlier_months_only(spark, sample_dir, sample_cases):
    rows = collect_by_key(
        modelling.monthly_retrain_backtest(spark, sample_dir), "month_start"
    )
    months = sample_cases["reported_at"].dt.to_period("M").dt.start_time.dt.date
    assert set(rows) == {
        month for month in set(months) if (months < month).sum() >= 100
    }
    for month, row in rows.items():
        train = sample_cases[months < month]
        test = sample_cases[months == month]
        positive_rates = (
            train.groupby(list(FEATURES))["label"].mean().rename("share").reset_index()
        )
        baseline = test.merge(positive_rates, how="left")
        assert (row.train_cases, row.cases) == (len(train), len(test))
        assert row.positives == test["label"].sum()
        lookup_accuracy = ((baseline["share"] > 0.5) == baseline["label"]).mean()
        assert row.lookup_accuracy == pytest.approx(lookup_accuracy)
        tol = 0.02 + 2 / sqrt(min(row.cases, row.train_cases))
        assert row.accuracy == pytest.approx(lookup_accuracy, abs=tol)


def test_trains_one_forest_per_district_with_enough_cases(
    spark, sample_dir, sample_cases
):
    rows = collect_by_key(modelling.district_forests(spark, sample_dir), "district")
    cases_by_district = {
        None if pd.isna(district) else district: cases
        for district, cases in sample_cases.groupby("district", dropna=False)
        if len(cases) >= 100
    }
    assert set(rows) == set(cases_by_district)
    for district, cases in cases_by_district.items():
        row = rows[district]
        assert (row.cases, row.positives) == (len(cases), cases["label"].sum())
        assert row.test_cases == ceil(len(cases) / 5)
        tol = 0.02 + 2 / sqrt(row.test_cases)
        assert row.accuracy == pytest.approx(best_accuracy(cases), abs=tol)


def test_resumed_training_matches_uninterrupted_training(
    spark, sample_dir, sample_cases
):
    rows = collect_by_key(modelling.net_training_resume(spark, sample_dir), "epoch")
    assert [rows[epoch].attempt for epoch in range(1, 21)] == [1] * 10 + [2] * 10
    for row in rows.values():
        assert row.loss == pytest.approx(row.unbroken_loss, rel=1e-12)
    tol = 0.03 + 4 / sqrt(len(sample_cases))
    assert rows[20].loss == pytest.approx(best_log_loss(sample_cases), abs=tol)
