"""Data leakage tests: every model must be fitted on exactly its training split.

Spies record the case counts passed to each fit and the output of the split step. The tests
compare the two, so training on even a single held-out case causes a failure.
"""

from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import pytest

from swabwise.jobs import (
    forest_studies,
    forest_training,
    network_studies,
    resumable_training,
)
from swabwise.models import selection
from swabwise.models.network import Network
from swabwise.models.untrained import Untrained
from swabwise.operators.splits import assign_folds, random_split
from swabwise.operators.tally import aggregate_case_counts
from swabwise.plans import features, modelling, studies, triage
from swabwise.plans.inputs import load_encoded_cases
from swabwise.schema import FEATURES, FEATURES_WITHOUT_SEX
from swabwise.streaming import retraining


def counted(rows, columns=FEATURES):
    """Count cases by feature values and label in a row-level or aggregated pandas DataFrame."""
    weighted = rows.assign(cases=rows.get("cases", 1))
    return +Counter(weighted.groupby([*columns, "label"])["cases"].sum().to_dict())


def normalize_counts(counters):
    return sorted(sorted(counts.items()) for counts in counters)


@pytest.fixture
def spy(monkeypatch):
    """Record each fit's case counts in `fits`; `results_of` captures a function's return values."""
    fits, original_initial = [], Network.initial

    def fake_fit_forest(cases, spec):
        fits.append(
            counted(
                aggregate_case_counts(cases, spec.features).toPandas(), spec.features
            )
        )
        return Untrained(spec.features)

    def fake_init_network(cases, spec):
        fake_fit_forest(cases, spec)
        return original_initial(cases, replace(spec, steps_per_epoch=1))

    def capture_results(module, name):
        original, results = getattr(module, name), []

        def wrapper(*args, **kwargs):
            result = original(*args, **kwargs)
            results.append(result.toPandas())
            return result

        monkeypatch.setattr(module, name, wrapper)
        return results

    for module in (forest_studies, forest_training, modelling, retraining, selection):
        monkeypatch.setattr(module, "fit_forest", fake_fit_forest)
    monkeypatch.setattr(Network, "initial", fake_init_network)
    return SimpleNamespace(fits=fits, results_of=capture_results)


@pytest.mark.parametrize(
    ("query", "module", "splitter", "share", "models"),
    [
        (studies.forest_study_job, forest_studies, "random_split_tally", 0.8, 1),
        (studies.shallow_forest_job, forest_studies, "random_split_tally", 0.8, 1),
        (studies.balanced_forest_job, forest_studies, "pinned_split", 0.6, 1),
        (studies.net_holdout_job, network_studies, "pinned_split", 0.8, 1),
        (studies.reduced_net_job, network_studies, "pinned_split", 0.8, 1),
        (modelling.forest_predictions, modelling, "random_split", 0.8, 1),
        (modelling.net_predictions, modelling, "exact_split", 0.64, 1),
        (modelling.forest_feature_importance, modelling, "random_split", 0.8, 1),
        (modelling.net_feature_importance, modelling, "pinned_split", 0.64, 1),
        (modelling.balanced_risk_table, modelling, "pinned_split", 0.6, 1),
        (modelling.explain_verdicts, modelling, "random_split", 0.8, 1),
        (modelling.batch_score_requests, forest_training, "random_split", 0.8, 1),
        (
            modelling.net_training_resume,
            resumable_training,
            "exact_split_tally",
            0.64,
            1,
        ),
        (modelling.compare_models, selection, "pinned_split", 0.8, 5),
        (triage.forest_versus_triage, triage, "random_split", 0.8, 1),
    ],
)
def test_models_are_fitted_on_training_split_only(
    spark, awkward_dir, spy, query, module, splitter, share, models
):
    splits = spy.results_of(module, splitter)
    query(spark, awkward_dir)
    [split] = splits
    train = split[split["split"] == "train"]
    assert counted(train, []).total() == pytest.approx(
        share * counted(split, []).total(), rel=0.1
    )
    assert len(spy.fits) == models
    for fit_counts in spy.fits:
        has_sex_feature = len(next(iter(fit_counts))) > len(FEATURES)
        assert fit_counts == counted(
            train, FEATURES if has_sex_feature else FEATURES_WITHOUT_SEX
        )


def test_final_test_set_is_disjoint_from_training_data(spark, awkward_dir, spy):
    input_cases = spy.results_of(network_studies, "delivered_cases")
    loaded_splits = spy.results_of(network_studies, "read_split_part")
    splits = spy.results_of(network_studies, "pinned_split")
    studies.net_holdout_job(spark, awkward_dir)
    train_val, final_test = map(counted, loaded_splits)
    assert final_test and train_val + final_test == counted(*input_cases)
    assert counted(*splits) == train_val


def test_balanced_study_correlations_use_training_split_only(spark, awkward_dir, spy):
    splits = spy.results_of(forest_studies, "pinned_split")
    rankings = spy.results_of(forest_studies, "ranked_label_correlations")
    studies.balanced_forest_job(spark, awkward_dir)
    train = splits[0].query("split == 'train'")
    expected = train.loc[
        train.index.repeat(train["cases"]), [*FEATURES, "label"]
    ].corr()["label"]
    actual = rankings[0].set_index("column_name")["correlation"]
    assert actual.to_dict() == pytest.approx(expected.to_dict())


def test_train_correlation_matrix_uses_training_split_only(
    spark, sample_dir, sample_cases
):
    split_assignments = (
        features.split_three_way(spark, sample_dir)
        .select("case_id", "split")
        .toPandas()
    )
    train = sample_cases.merge(split_assignments, on="case_id").query(
        "split == 'train'"
    )
    expected = train[[*FEATURES, "label"]].corr().stack().to_dict()
    actual = features.train_correlation_matrix(spark, sample_dir).collect()
    assert {(row[0], row[1]): row.correlation for row in actual} == pytest.approx(
        expected
    )


def test_depth_search_excludes_validation_fold_from_training(spark, awkward_dir, spy):
    modelling.forest_depth_search(spark, awkward_dir)
    cases = assign_folds(
        load_encoded_cases(spark, awkward_dir), selection.FOLDS
    ).toPandas()
    train_counts = [
        counted(cases[cases["fold"] != fold]) for fold in range(selection.FOLDS)
    ]
    assert normalize_counts(spy.fits) == normalize_counts(
        [*train_counts * len(selection.DEPTHS), counted(cases)]
    )


def test_backtest_trains_on_strictly_earlier_months(
    spark, sample_dir, sample_cases, spy
):
    months = modelling.monthly_retrain_backtest(spark, sample_dir).toPandas()[
        "month_start"
    ]
    report_dates = sample_cases["reported_at"].dt.date
    assert len(months) > 3
    assert normalize_counts(spy.fits) == normalize_counts(
        counted(sample_cases[report_dates < month]) for month in months
    )


def test_each_district_forest_is_fitted_on_its_own_training_split(
    spark, sample_dir, spy
):
    splits = spy.results_of(forest_training, "exact_split_tally")
    modelling.district_forests(spark, sample_dir)
    districts = [group for _, group in splits[0].groupby("district", dropna=False)]
    eligible_districts = [
        group
        for group in districts
        if group["cases"].sum() >= selection.MIN_TRAINING_CASES
    ]
    expected = [
        counted(group[group["split"] == "train"]) for group in eligible_districts
    ]
    assert len(eligible_districts) > 3 and normalize_counts(
        spy.fits
    ) == normalize_counts(expected)


def test_challenger_is_fitted_on_training_split_only(spark, awkward_dir, tmp_path, spy):
    counts = aggregate_case_counts(
        random_split(load_encoded_cases(spark, awkward_dir)), by=["split"]
    )
    retraining.promote_if_better(counts, str(tmp_path))
    assert spy.fits == [counted(counts.filter("split = 'train'").toPandas())]
