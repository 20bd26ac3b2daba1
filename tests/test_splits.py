"""Splits have exact sizes, are unbiased and do not depend on row order or partitioning."""

from collections import Counter
from fractions import Fraction
from math import ceil

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swabwise.operators.draws import (
    sample_without_replacement,
    exact_split_tally,
    random_split_tally,
    bootstrap_counts,
)
from swabwise.operators.splits import (
    HOLDOUT,
    HOLDOUT_THEN_UNSTRATIFIED,
    TRAIN_VAL_TEST,
    assign_folds,
    exact_split,
    allocate_stratum_quotas,
    random_split,
)
from swabwise.operators.tally import aggregate_case_counts
from tests.support import make_df, make_counts_df, collect_tuples

STRATUM_SIZES = st.lists(st.integers(0, 10**14), min_size=1, max_size=6)


def make_labelled_cases(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id * 7919 - 50 AS case_id", "int(id % 7 = 0) AS label"
    )


def count_cases_by(counts, *columns):
    return {
        row[:-1]: row[-1]
        for row in collect_tuples(counts.groupBy(*columns).sum("cases"))
    }


@given(STRATUM_SIZES, st.fractions(0, 1, max_denominator=20))
def test_quotas_sum_to_sample_size_and_are_proportional_within_one(sizes, fraction):
    quotas = allocate_stratum_quotas(dict(enumerate(sizes)), fraction)
    sample_size = ceil(sum(sizes) * fraction)
    assert sum(quotas.values()) == sample_size
    for stratum, size in enumerate(sizes):
        assert (
            abs(quotas[stratum] - Fraction(size * sample_size, max(sum(sizes), 1))) < 1
        )


@pytest.mark.parametrize("rows", [0, 1, 2, 6, 11, 200_003])
@pytest.mark.parametrize(
    ("cuts", "one_in"), [(TRAIN_VAL_TEST, 4), (HOLDOUT_THEN_UNSTRATIFIED, 5)]
)
def test_split_sizes_are_exact_for_any_row_count(spark, rows, cuts, one_in):
    split_df = exact_split(make_labelled_cases(spark, rows), cuts)
    sizes = Counter(dict(collect_tuples(split_df.groupBy("split").count())))
    assert sizes["test"] == ceil(rows / 5)
    assert sizes["validation"] == ceil((rows - sizes["test"]) / one_in)
    assert sizes.total() == rows


def test_extra_histogram_refinement_passes_do_not_change_split(spark, monkeypatch):
    cases = make_labelled_cases(spark, 5000)
    expected = collect_tuples(exact_split(cases, TRAIN_VAL_TEST))
    monkeypatch.setattr("swabwise.operators.splits._BIN_SHIFTS", (63, 60, 57, 54, 0))
    assert collect_tuples(exact_split(cases, TRAIN_VAL_TEST)) == expected


def test_exact_split_handles_single_label(spark):
    split_df = exact_split(
        make_labelled_cases(spark, 23).withColumn("label", F.lit(1)), HOLDOUT
    )
    assert collect_tuples(split_df.groupBy("split").count()) == [
        ("test", 5),
        ("train", 18),
    ]


@pytest.mark.parametrize("split", [random_split, exact_split])
def test_split_depends_on_seed_but_not_row_order(spark, split):
    cases = make_labelled_cases(spark, 3000)
    reordered_df = cases.repartition(5).sortWithinPartitions(F.desc("case_id"))
    assert collect_tuples(split(cases)) == collect_tuples(split(reordered_df))
    assert collect_tuples(split(cases)) != collect_tuples(split(cases, seed=43))


def test_split_and_fold_assignments_are_stable_when_cases_are_added(spark):
    def get_assignments(num_rows):
        return set(
            collect_tuples(
                assign_folds(random_split(make_labelled_cases(spark, num_rows)), 3)
            )
        )

    assert get_assignments(500) < get_assignments(900)
    assert {row[-1] for row in get_assignments(500)} == {0, 1, 2}


@given(STRATUM_SIZES, st.floats(0, 1))
def test_sampling_returns_exact_sample_size(sizes, fraction):
    sample_size = int(sum(sizes) * fraction)
    sampled_counts = sample_without_replacement(
        np.array(sizes), sample_size, np.random.default_rng(1)
    )
    assert sampled_counts.sum() == sample_size
    assert ((sampled_counts >= 0) & (sampled_counts <= sizes)).all()


def test_sampling_follows_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    frequencies = Counter(
        sample_without_replacement(np.array([3, 2, 5]), 4, rng)[0] for _ in range(8000)
    )
    expected_pmf = [35 / 210, 105 / 210, 63 / 210, 7 / 210]
    assert [frequencies[count] / 8000 for count in range(4)] == pytest.approx(
        expected_pmf, abs=0.02
    )


def test_aggregated_counts_in_the_trillions_are_split_exactly(spark):
    counts = make_counts_df(
        spark, [({}, 0, 8 * 10**12), ({"fever": 1}, 1, 2 * 10**12), ({}, 1, 1)]
    )
    split_df = exact_split_tally(counts, HOLDOUT)
    assert count_cases_by(split_df, "split") == {
        ("test",): 2 * 10**12 + 1,
        ("train",): 8 * 10**12,
    }
    assert (
        collect_tuples(aggregate_case_counts(split_df))
        == collect_tuples(aggregate_case_counts(random_split_tally(counts)))
        == collect_tuples(counts)
    )


@pytest.mark.parametrize(
    ("data_type", "groups"),
    [("string", ["North", None, ""]), ("bigint", [2**62 + 1, None, 2**62 + 2])],
)
def test_aggregated_counts_are_split_independently_per_group(spark, data_type, groups):
    count_rows = [(group, label, 10 + label) for group in groups for label in (0, 1)]
    counts = make_df(spark, f"place {data_type}, label int, cases bigint", count_rows)
    test_df = exact_split_tally(counts, HOLDOUT, by=["place"]).filter("split = 'test'")
    assert count_cases_by(test_df, "place") == {(group,): 5 for group in groups}


def test_bootstrap_resamples_preserve_sample_size(spark):
    counts = make_counts_df(spark, [({}, 0, 70), ({}, 1, 29), ({"fever": 1}, 1, 1)])
    resampled_df = bootstrap_counts(counts, resamples=30)
    assert count_cases_by(resampled_df, "resample") == {
        (index,): 100 for index in range(31)
    }
    assert collect_tuples(
        resampled_df.filter("resample = 0").drop("resample")
    ) == collect_tuples(counts)
