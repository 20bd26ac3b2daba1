"""Tests for Shapley values, adjusted odds ratios and risk calibration.

Results are compared with brute-force or MLlib reference implementations.
"""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from swabwise.models.importance import compute_shapley_values
from swabwise.models.inputs import build_profile_grid
from swabwise.models.logistic import compute_adjusted_odds_ratios
from swabwise.operators.insights import INDICATORS
from swabwise.plans import analysis, modelling, triage
from swabwise.plans.inputs import load_encoded_cases
from swabwise.plans.inputs_sql import PREDICTIONS
from swabwise.schema import FEATURES, columns_to_ddl
from tests import yardsticks
from tests.support import (
    collect_by_key,
    make_df,
    run_sql,
    make_counts_df,
    collect_tuples,
)

FEVER = {"fever": 1}
HEADACHE = {"headache": 1}
BOTH = {"fever": 1, "headache": 1}


def test_shapley_value_is_mean_marginal_contribution_over_permutations(spark):
    features = ("fever", "sex", "known_contact")
    profiles = list(map(tuple, build_profile_grid(features).tolist()))
    risk_by_profile = dict(
        zip(profiles, np.random.default_rng(0).random(len(profiles)))
    )
    rows = [(*profile, risk) for profile, risk in risk_by_profile.items()]
    risks = make_df(
        spark, f"{columns_to_ddl(features, 'int')}, p_positive double", rows
    )
    for profile, row in collect_by_key(
        compute_shapley_values(risks), *features
    ).items():
        contributions = np.zeros(len(features))
        for order in permutations(range(len(features))):
            partial_profile = [0] * len(features)
            for index in order:
                previous_risk, partial_profile[index] = (
                    risk_by_profile[tuple(partial_profile)],
                    profile[index],
                )
                contributions[index] += (
                    risk_by_profile[tuple(partial_profile)] - previous_risk
                ) / 6
        assert [row[f"effect_{name}"] for name in features] == pytest.approx(
            contributions
        )
        assert (row.p_positive, row.p_blank) == (
            risk_by_profile[profile],
            risk_by_profile[0, 0, 0],
        )


def test_request_shapley_values_sum_to_risk_minus_baseline(
    spark, sample_dir, sample_cases, sample_requests
):
    requests = sample_requests.drop_duplicates("request_id")
    actual = modelling.explain_verdicts(spark, sample_dir).toPandas()
    assert sorted(actual["request_id"]) == sorted(requests["request_id"])
    actual = actual.merge(requests, on="request_id")
    effects = actual[[f"effect_{name}" for name in FEATURES]].to_numpy()
    assert effects.sum(axis=1) == pytest.approx(
        actual["p_positive"] - actual["p_blank"], abs=1e-9
    )
    assert not effects[actual[list(FEATURES)].to_numpy() == 0].any()
    assert (
        yardsticks.mean_probability_error(actual, sample_cases)
        < 0.04 + 3 / len(sample_cases) ** 0.5
    )


def test_adjusted_odds_ratios_match_row_level_mllib_fit(spark, sample_dir):
    columns = [f"int({condition}) AS {name}" for name, condition in INDICATORS.items()]
    cases = load_encoded_cases(spark, sample_dir).selectExpr("label", *columns)
    vectors = VectorAssembler(
        inputCols=list(INDICATORS), outputCol="features"
    ).transform(cases)
    model = GeneralizedLinearRegression(family="binomial", tol=1e-10).fit(vectors)
    actual = collect_by_key(
        analysis.adjusted_risk_factors(spark, sample_dir), "indicator"
    )
    for name, coef, std_err in zip(
        INDICATORS, model.coefficients, model.summary.coefficientStandardErrors
    ):
        assert actual[name][2:] == pytest.approx(
            np.exp([coef, coef - 1.96 * std_err, coef + 1.96 * std_err])
        )
    assert actual["fever"].cases_with == cases.filter("fever = 1").count()


@pytest.mark.parametrize("many", [30, 10**12])
def test_single_varying_indicator_has_unadjusted_odds_ratio_and_others_are_null(
    spark, many
):
    cells = [
        ({}, 0, many),
        ({}, 1, 1),
        (FEVER, 0, 2),
        (FEVER, 1, many),
        (HEADACHE, 1, 0),
    ]
    actual = compute_adjusted_odds_ratios(make_counts_df(spark, cells))
    ratios = dict(collect_tuples(actual, "indicator", "odds_ratio"))
    assert ratios == dict.fromkeys(INDICATORS) | {
        "fever": pytest.approx(many * many / 2)
    }


@pytest.mark.parametrize(
    "cells",
    [
        [({}, 0, 9), (FEVER, 0, 9)],
        [({}, 0, 10**9), ({}, 1, 10**9), (FEVER, 1, 1)],
        [({}, 0, 9), ({}, 1, 3), (BOTH, 0, 4), (BOTH, 1, 8)],
        [
            ({}, 0, 5),
            *[(codes, label, 5) for codes in (FEVER, HEADACHE) for label in (0, 1)],
            (BOTH, 1, 5),
        ],
    ],
    ids=["one label", "separated", "coinciding", "separated jointly"],
)
def test_odds_ratios_are_null_without_unique_finite_mle(spark, cells):
    actual = compute_adjusted_odds_ratios(make_counts_df(spark, cells))
    assert (
        collect_tuples(actual.drop("indicator", "cases_with"))
        == [(None, None, None)] * 9
    )


def isotonic_levels(case_counts, positive_counts):
    """Return the isotonic fit: slopes of the greatest convex minorant of the cumulative sums."""
    x, y = (
        np.concatenate([[0], np.cumsum(counts)])
        for counts in (case_counts, positive_counts)
    )
    levels = []
    while (start := len(levels)) < len(case_counts):
        slopes = (y[start + 1 :] - y[start]) / (x[start + 1 :] - x[start])
        levels += [slopes.min()] * (slopes.argmin() + 1)
    return levels


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_recalibrated_risks_match_isotonic_fit_per_model(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    risk_counts = run_sql(
        data_dir,
        f"""WITH {PREDICTIONS} SELECT model_name, risk, count(*) AS cases,
        sum(label)::BIGINT AS positives FROM predictions GROUP BY ALL ORDER BY risk""",
    ).to_pandas()
    scores = run_sql(data_dir, "FROM triage_scores ORDER BY score_id").to_pandas()
    expected = pd.Series(np.nan, scores.index)
    for name, group in risk_counts.fillna("null").groupby("model_name"):
        valid_mask = (scores["model_name"].fillna("null") == name) & scores[
            "risk"
        ].between(0, 1)
        levels = isotonic_levels(group["cases"], group["positives"])
        expected[valid_mask] = np.interp(
            scores["risk"][valid_mask], group["risk"], levels
        )

    actual = triage.recalibrate_scores(spark, data_dir).orderBy("score_id").toArrow()
    assert actual["score_id"].to_pylist() == list(scores["score_id"])
    assert actual["calibrated_risk"].null_count == expected.isna().sum() > 0
    assert actual["calibrated_risk"].to_numpy() == pytest.approx(
        expected.to_numpy(), nan_ok=True
    )
