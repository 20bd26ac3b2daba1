"""Tests for insights on row-level and aggregated input, large counts and undefined statistics."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from swabwise.operators import correlation, estimates, feature_selection, insights
from swabwise.operators.tally import expand_counts, aggregate_case_counts
from swabwise.plans.inputs import load_encoded_cases
from swabwise.schema import FEATURES
from swabwise.sources.small_frames import materialize
from tests import yardsticks
from tests.support import (
    assert_tables_equal,
    collect_by_key,
    make_counts_df,
    collect_tuples,
)

FEVER = {"fever": 1}


@pytest.mark.parametrize(
    "operator",
    [
        insights.insight_report,
        insights.symptom_ranking,
        insights.contact_lift,
        insights.indicator_strength,
        insights.symptom_combination_rates,
        insights.segment_totals,
        correlation.correlation_matrix,
        correlation.ranked_label_correlations,
    ],
)
def test_aggregated_and_row_level_input_give_same_result(spark, awkward_dir, operator):
    cases = load_encoded_cases(spark, awkward_dir)
    assert_tables_equal(
        operator(materialize(aggregate_case_counts(cases))).toArrow(),
        operator(cases).toArrow(),
    )


def test_expand_counts_spreads_frequent_profile_across_partitions(spark):
    counts = make_counts_df(spark, [({}, 0, 10_001), (FEVER, 1, 100), (FEVER, 0, 1)])
    cases = expand_counts(counts, rows_per_partition=100)
    assert collect_tuples(aggregate_case_counts(cases)) == collect_tuples(counts)
    assert max(
        collect_tuples(cases.groupBy(F.spark_partition_id()).count(), "count")
    ) < (1000,)


def test_expand_counts_interleaves_labels_from_start_of_each_partition(spark):
    cases = expand_counts(
        make_counts_df(spark, [({}, 0, 30_000), (FEVER, 1, 10_000)]), 10_000
    )
    for _, partition in (
        cases.withColumn("part", F.spark_partition_id()).toPandas().groupby("part")
    ):
        assert partition["label"].sum() == 2_500
        assert partition["label"].head(400).mean() == pytest.approx(0.25, abs=0.08)


def test_statistics_retain_precision_for_trillions_of_cases(spark):
    a = 10**12 + 1
    b = 10**12
    c = 3 * 10**12
    d = 3 * 10**12
    counts = make_counts_df(
        spark, [(FEVER, 1, a), (FEVER, 0, b), ({}, 1, c), ({}, 0, d)]
    )
    phi_squared = Fraction((a * d - b * c) ** 2, (a + b) * (c + d) * (a + c) * (b + d))
    strength = collect_by_key(insights.indicator_strength(counts), "indicator")["fever"]
    pearson = collect_by_key(correlation.compute_label_correlations(counts), "feature")[
        "fever"
    ].correlation
    assert strength.chi_square == pytest.approx(
        float(phi_squared * (a + b + c + d)), rel=1e-9, abs=0
    )
    assert pearson == pytest.approx(float(phi_squared) ** 0.5, rel=1e-9, abs=0)


def test_seventy_percent_lift_threshold_is_exclusive(spark):
    positives_by_contact = {0: 30, 1: 51, 2: 52}
    cells = [
        ({"known_contact": code}, label, cases)
        for code, count in positives_by_contact.items()
        for label, cases in ((1, count), (0, 100 - count))
    ]
    lifts = insights.contact_lift(make_counts_df(spark, cells))
    assert collect_tuples(lifts, "known_contact", "over_70_percent") == [
        (0, False),
        (1, False),
        (2, True),
    ]


def test_prevalence_and_lift_are_null_without_positives(spark):
    counts = make_counts_df(spark, [({}, 0, 5), ({"known_contact": 2, **FEVER}, 0, 3)])
    assert collect_tuples(insights.symptom_prevalence(counts)) == [(None,) * 5]
    assert (
        collect_tuples(insights.symptom_ranking(counts), "prevalence") == [(None,)] * 5
    )
    assert (
        collect_tuples(insights.contact_lift(counts), "lift", "over_70_percent")
        == [(None, None)] * 2
    )
    assert collect_tuples(estimates.estimate_contact_lift_interval(counts)) == [
        (2, 3, 0, None, None, None)
    ]


def test_constant_features_have_null_correlation_and_rank_last(spark):
    counts = make_counts_df(spark, [({}, 1, 4), (FEVER, 0, 4)])
    ranked = correlation.ranked_label_correlations(counts).orderBy("place").collect()
    constant_features = sorted(set(FEATURES) - {"fever"})
    assert [row.column_name for row in ranked] == ["label", "fever", *constant_features]
    assert [row.correlation for row in ranked] == [1, -1, *[None] * 7]
    selected = feature_selection.screen_by_correlation(counts).filter("kept")
    assert collect_tuples(selected, "feature") == [("fever",)]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_backward_elimination_matches_row_level_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cases = yardsticks.register_cases(data_dir)
    remaining = set(FEATURES)
    steps = collect_tuples(
        feature_selection.run_backward_elimination(load_encoded_cases(spark, data_dir))
    )
    assert len(steps) == len(FEATURES)
    for _, dropped, error, accuracy in steps:
        errors = {
            name: yardsticks.best_mean_squared_error(cases, remaining - {name})
            for name in remaining
        }
        min_error = min(errors.values())
        assert dropped == min(
            name for name in remaining if errors[name] <= min_error + 1e-12
        )
        remaining.remove(dropped)
        assert (error, accuracy) == pytest.approx(
            (min_error, yardsticks.best_accuracy(cases, remaining))
        )


def test_backward_elimination_breaks_ties_by_feature_name(spark):
    steps = feature_selection.run_backward_elimination(
        make_counts_df(spark, [({}, 0, 3), (FEVER, 1, 1)])
    )
    dropped = [name for _, name in collect_tuples(steps, "round_no", "dropped")]
    assert dropped == [*sorted(set(FEATURES) - {"fever"}), "fever"]
