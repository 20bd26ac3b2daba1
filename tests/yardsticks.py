"""Reference metrics for an optimal model, computed in pandas directly from the case data."""

import numpy as np

from swabwise.plans.inputs_sql import (
    CASES,
    ENCODED_REQUESTS,
    PARSED_LINES,
    encode_cases_sql,
)
from swabwise.schema import FEATURES
from tests.support import run_sql


def register_cases(data_dir):
    """Load the encoded cases from the register, joined with their districts."""
    sql = f"WITH {CASES} SELECT * FROM cases LEFT JOIN test_sites USING (site_id) ORDER BY case_id"
    return run_sql(data_dir, sql).to_pandas()


def delivered_cases(data_dir):
    """Load the encoded cases from the delivered files."""
    return run_sql(
        data_dir, f"WITH {PARSED_LINES} {encode_cases_sql('parsed_lines')}"
    ).to_pandas()


def load_encoded_requests(data_dir):
    """Load the encoded requests without deduplicating them."""
    return run_sql(data_dir, f"WITH {ENCODED_REQUESTS} FROM coded_requests").to_pandas()


def positive_rates_by_profile(cases, features=FEATURES):
    """Return, for each case, the positive rate among cases with the same feature values."""
    if not features:
        return np.full(len(cases), cases["label"].mean())
    return cases.groupby(list(features))["label"].transform("mean").to_numpy()


def best_accuracy(cases, features=FEATURES):
    """Return the accuracy of predicting each feature profile's majority label."""
    positive_rates = positive_rates_by_profile(cases, features)
    return np.maximum(positive_rates, 1 - positive_rates).mean()


def best_log_loss(cases, features=FEATURES):
    """Return the log loss of predicting each feature profile's positive rate."""
    positive_rates = positive_rates_by_profile(cases, features)
    return -np.log(
        np.where(cases["label"] == 1, positive_rates, 1 - positive_rates)
    ).mean()


def best_mean_squared_error(cases, features):
    """Return the mean squared error of predicting each feature profile's positive rate."""
    return ((cases["label"] - positive_rates_by_profile(cases, features)) ** 2).mean()


def best_balanced_accuracy(cases):
    """Return the highest balanced accuracy (mean per-class recall) achievable from the features."""
    counts = cases.groupby([*FEATURES, "label"]).size().unstack(fill_value=0)
    return (counts / counts.sum()).max(axis=1).sum() / 2


def mean_probability_error(scored, cases, features=FEATURES):
    """Return the mean absolute error of `p_positive` against each profile's positive rate."""
    positive_rates = (
        cases.groupby(list(features))["label"].mean().rename("share").reset_index()
    )
    matched = scored.merge(positive_rates, on=list(features))
    return (matched["p_positive"] - matched["share"]).abs().mean()


def assert_valid_responses(responses, requests, cases, tolerance, features=FEATURES):
    """Assert scores depend only on features, match their verdicts, and are near observed rates."""
    scored = responses.merge(requests.drop_duplicates("request_id"), on="request_id")
    assert scored["p_positive"].between(0, 1).all()
    assert (scored.groupby(list(features))["p_positive"].nunique() == 1).all()
    assert (scored["prediction"] == (scored["p_positive"] > 0.5)).all()
    for probability, verdict in set(zip(scored["p_positive"], scored["verdict"])):
        assert verdict.startswith(
            f"{'High' if probability > 0.5 else 'Low'} Likelihood ({100 * probability:.1f}%)"
        )
    assert (
        mean_probability_error(scored, cases, features)
        < tolerance + 3 / len(cases) ** 0.5
    )
