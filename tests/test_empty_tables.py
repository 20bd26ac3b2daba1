"""Tests that every query handles empty input and that fixed-size outputs keep their rows."""

import pytest

from swabwise.plans.catalog import QUERIES
from tests.support import collect_tuples

EXPECTED_ROW_COUNTS = {
    "adjusted_risk_factors": 9,
    "approx_people_tested": 1,
    "balanced_forest_job": 3,
    "balanced_risk_table": 384,
    "compare_models": 5,
    "correlation_matrix": 81,
    "forest_depth_search": 2,
    "forest_feature_importance": 8,
    "forest_study_job": 1,
    "indicator_strength": 9,
    "insight_report": 6,
    "net_feature_importance": 8,
    "net_holdout_job": 41,
    "net_training_resume": 20,
    "select_features": 8,
    "symptom_prevalence": 1,
    "symptom_ranking": 5,
    "total_cases": 1,
    "train_correlation_matrix": 81,
    "train_label_correlation": 9,
    "unknown_answer_outcomes": 8,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EXPECTED_ROW_COUNTS.get(
        name, 0
    )


def test_approx_people_tested_is_zero_for_empty_input(spark, empty_dir):
    assert collect_tuples(QUERIES["approx_people_tested"](spark, empty_dir)) == [
        ("all", None, 0, 0, 0)
    ]
