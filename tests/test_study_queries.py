"""End-to-end tests for the five study jobs, run on the sample's delivered case files."""

from math import ceil, sqrt

import pytest

from swabwise.plans import studies
from swabwise.schema import FEATURES, FEATURES_WITHOUT_SEX, SYMPTOMS
from tests.support import collect_by_key
from tests.yardsticks import (
    assert_valid_responses,
    best_accuracy,
    best_log_loss,
    best_balanced_accuracy,
    delivered_cases,
)


@pytest.fixture
def cases(sample_dir):
    return delivered_cases(sample_dir)


def test_forest_study_summarizes_all_delivered_cases(
    spark, sample_dir, cases, sample_requests
):
    [row] = studies.forest_study_job(spark, sample_dir).collect()
    groups = {
        "": cases,
        "age60_": cases[cases["age_60_above"] == 1],
        "abroad_": cases[cases["known_contact"] == 1],
        "confirmed_": cases[cases["known_contact"] == 2],
    }
    for prefix, group in groups.items():
        assert row[f"{prefix}positives"] == (group["label"] == 1).sum()
        assert row[f"{prefix}negatives"] == (group["label"] == 0).sum()
    for symptom in SYMPTOMS:
        assert row[f"avg_{symptom}"] == pytest.approx(
            cases[cases["label"] == 1][symptom].mean()
        )
    assert row.total == len(cases)
    assert row.test_cases == pytest.approx(len(cases) / 5, abs=2 * sqrt(len(cases)))
    tolerance = 0.01 + 2 / sqrt(row.test_cases)
    assert row.test_accuracy == pytest.approx(best_accuracy(cases), abs=tolerance)
    assert row.requests_scored == sample_requests["request_id"].nunique()


@pytest.mark.parametrize(
    ("query", "tolerance", "features"),
    [
        (studies.shallow_forest_job, 0.06, FEATURES),
        (studies.reduced_net_job, 0.04, FEATURES_WITHOUT_SEX),
    ],
)
def test_study_scores_each_request_once(
    spark, sample_dir, cases, sample_requests, query, tolerance, features
):
    responses = query(spark, sample_dir).toArrow().to_pandas()
    assert sorted(responses["request_id"]) == sorted(set(sample_requests["request_id"]))
    assert_valid_responses(responses, sample_requests, cases, tolerance, features)


def test_balanced_study_has_near_optimal_balanced_accuracy_per_split(
    spark, sample_dir, cases
):
    rows = collect_by_key(studies.balanced_forest_job(spark, sample_dir), "split")
    assert rows["test"].cases == ceil(len(cases) / 5)
    assert rows["validation"].cases == ceil((len(cases) - rows["test"].cases) / 4)
    assert sum(row.cases for row in rows.values()) == len(cases)
    for row in rows.values():
        assert row.positives == pytest.approx(row.cases * cases["label"].mean(), abs=2)
        assert row.accuracy == (row.true_positives + row.true_negatives) / row.cases
        negatives = row.cases - row.positives
        balanced_accuracy = (
            row.true_positives / row.positives + row.true_negatives / negatives
        ) / 2
        assert balanced_accuracy == pytest.approx(
            best_balanced_accuracy(cases), abs=0.01 + 2 / sqrt(row.positives)
        )


def test_network_study_reports_per_epoch_and_final_test_metrics(
    spark, sample_dir, cases
):
    rows = collect_by_key(studies.net_holdout_job(spark, sample_dir), "epoch", "split")
    per_epoch_keys = {
        (epoch, split) for epoch in range(1, 21) for split in ("train", "validation")
    }
    assert set(rows) == per_epoch_keys | {(20, "test")}

    test_size = ceil(len(cases) / 5)
    val_size = ceil((len(cases) - test_size) / 5)
    split_sizes = {
        "test": test_size,
        "validation": val_size,
        "train": len(cases) - test_size - val_size,
    }
    assert all(row.cases == split_sizes[row.split] for row in rows.values())
    for split, size in split_sizes.items():
        final_metrics = rows[20, split]
        assert final_metrics.accuracy == pytest.approx(
            best_accuracy(cases), abs=0.01 + 2 / sqrt(size)
        )
        assert final_metrics.loss == pytest.approx(
            best_log_loss(cases), abs=0.03 + 3 / sqrt(size)
        )
    assert rows[20, "train"].loss < rows[1, "train"].loss
