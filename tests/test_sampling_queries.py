"""Randomized and approximate queries stay within their stated error bounds on the sample data."""

from math import ceil, log, sqrt

import numpy as np
import pandas as pd
import pytest

from swabwise.plans import analysis, features, triage
from swabwise.plans.inputs_sql import PREDICTIONS
from swabwise.schema import FEATURES
from tests.support import collect_by_key, run_sql


def run_split_query(query, spark, sample_dir, cases):
    result = query(spark, sample_dir).toArrow().to_pandas()
    split = cases.merge(result, on=["case_id", "label"], validate="one_to_one")
    assert len(split) == len(result) == len(cases)
    return split


def assert_stratified_split(cases, split_name, denominator):
    subset = cases[cases["split"] == split_name]
    assert len(subset) == ceil(len(cases) / denominator)
    assert abs(subset["label"].sum() - len(subset) * cases["label"].mean()) < 1


@pytest.mark.parametrize(
    ("query", "shares"),
    [
        (features.split_random, {"test": 0.2}),
        (features.split_stratified, {"test": 0.2}),
        (features.split_three_way, {"test": 0.2, "validation": 0.2}),
        (features.split_holdout_then_plain, {"test": 0.2, "validation": 0.16}),
    ],
)
def test_split_is_unbiased_by_label_site_and_period(
    spark, sample_dir, sample_cases, query, shares
):
    split = run_split_query(query, spark, sample_dir, sample_cases)
    split["tenth"] = np.arange(len(split)) * 10 // len(split)
    assert set(split["split"]) == {"train", *shares}
    for column in ("label", "site_id", "tenth"):
        for _, group in split.groupby(column, dropna=False):
            for split_name, fraction in shares.items():
                error = abs(
                    (group["split"] == split_name).sum() - fraction * len(group)
                )
                assert len(group) < 100 or error <= 2 * sqrt(len(group))


def test_exact_splits_have_exact_sizes(spark, sample_dir, sample_cases):
    two_way = run_split_query(
        features.split_stratified, spark, sample_dir, sample_cases
    )
    three_way = run_split_query(
        features.split_three_way, spark, sample_dir, sample_cases
    )
    holdout_then_unstratified = run_split_query(
        features.split_holdout_then_plain, spark, sample_dir, sample_cases
    )
    for split in (two_way, three_way, holdout_then_unstratified):
        assert_stratified_split(split, "test", 5)
    assert_stratified_split(three_way[three_way["split"] != "test"], "validation", 4)
    train_val = holdout_then_unstratified[holdout_then_unstratified["split"] != "test"]
    assert (train_val["split"] == "validation").sum() == ceil(len(train_val) / 5)


def test_correlations_use_training_split_only(spark, sample_dir, sample_cases):
    split = run_split_query(features.split_three_way, spark, sample_dir, sample_cases)
    train = split[split["split"] == "train"]
    expected = train[[*FEATURES, "label"]].corr()["label"].sort_values(ascending=False)
    rows = (
        features.train_label_correlation(spark, sample_dir).orderBy("place").collect()
    )
    assert [row.column_name for row in rows] == list(expected.index)
    assert [row.correlation for row in rows] == pytest.approx(list(expected))
    assert {row.train_cases for row in rows} == {len(train)}


def test_split_files_preserve_all_cases(spark, sample_dir, sample_cases):
    rows = collect_by_key(
        features.write_split_files(spark, sample_dir), *FEATURES, "label"
    )
    expected = sample_cases.groupby([*FEATURES, "label"]).size().to_dict()
    assert {key: row.cases for key, row in rows.items()} == expected
    assert sum(row.final_test_cases for row in rows.values()) == ceil(
        len(sample_cases) / 5
    )
    for row in rows.values():
        assert row.train_val_cases + row.final_test_cases == row.cases
        assert row.cases < 100 or abs(row.final_test_cases - row.cases / 5) <= 2 * sqrt(
            row.cases
        )


def test_approx_distinct_people_count_is_within_five_percent(
    spark, sample_dir, sample_cases
):
    rows = collect_by_key(
        analysis.approx_people_tested(spark, sample_dir), "scope", "site_id"
    )
    cases_by_scope = {("all", None): sample_cases}
    for site, cases in sample_cases.groupby("site_id", dropna=False):
        cases_by_scope["site", None if pd.isna(site) else int(site)] = cases
    assert set(rows) == set(cases_by_scope)
    for scope, cases in cases_by_scope.items():
        assert rows[scope].cases == len(cases)
        for column, subset in (
            ("people", cases),
            ("positive_people", cases[cases["label"] == 1]),
        ):
            exact_count = subset["person_id"].nunique()
            assert rows[scope][column] == pytest.approx(
                exact_count, rel=0.05, abs=3 if exact_count else 0
            )


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_dir):
    rows = collect_by_key(
        triage.approx_score_quantiles(spark, sample_dir),
        "model_name",
        "label",
        "percent_point",
    )
    sql = f"""WITH {PREDICTIONS}
        SELECT model_name, label, list(risk ORDER BY risk) AS risks FROM predictions GROUP BY ALL"""
    groups = run_sql(sample_dir, sql).to_pylist()
    assert len(rows) == 5 * len(groups)
    for group in groups:
        risks = np.array(group["risks"])
        for percentile in (5, 25, 50, 75, 95):
            row = rows[group["model_name"], group["label"], percentile]
            ranks = np.flatnonzero(risks == row.risk) + 1
            assert row.predictions == len(risks)
            assert (
                abs(ranks - percentile * len(risks) / 100).min()
                <= 0.001 * len(risks) + 1
            )


def test_bootstrap_interval_matches_normal_approximation(
    spark, sample_dir, sample_cases
):
    rows = collect_by_key(
        analysis.bootstrap_contact_lift(spark, sample_dir), "known_contact"
    )
    counts = sample_cases.groupby("known_contact")["label"].agg(["size", "sum"])
    baseline_cases, baseline_positives = counts.loc[0]
    assert set(rows) == {1, 2}
    for code, row in rows.items():
        cases, positives = counts.loc[code]
        std_error = sqrt(
            1 / positives - 1 / cases + 1 / baseline_positives - 1 / baseline_cases
        )
        assert (row.cases, row.positives) == (cases, positives)
        assert row.lift == pytest.approx(
            (positives / cases) / (baseline_positives / baseline_cases)
        )
        assert log(row.lift_low / row.lift) == pytest.approx(
            -1.96 * std_error, abs=0.6 * std_error
        )
        assert log(row.lift_high / row.lift) == pytest.approx(
            1.96 * std_error, abs=0.6 * std_error
        )
