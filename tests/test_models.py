"""Models fitted on aggregated case counts match models fitted on row-level data."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from swabwise.jobs import resumable_training
from swabwise.jobs.serving import ask
from swabwise.models.forest import Forest, ForestSpec, fit_forest, training_rows
from swabwise.models.importance import compute_permutation_importance
from swabwise.models.inputs import generate_all_profiles, build_profile_grid
from swabwise.models.network import (
    Network,
    NetworkSpec,
    fit_network,
    get_layer_views,
    compute_loss_gradient,
)
from swabwise.models.scoring import predict
from swabwise.models.store import load_model, publish_model
from swabwise.operators.evaluation import compute_accuracy_and_loss
from swabwise.operators.tally import aggregate_case_counts
from swabwise.plans.inputs import load_encoded_cases
from swabwise.schema import FEATURES
from tests.support import collect_by_key, make_df, make_counts_df, collect_tuples

SMALL_FOREST = ForestSpec(trees=10, features=("known_contact", "fever"))


@pytest.fixture
def either_but_not_both(spark):
    """Return XOR case counts: 90% positive with fever or travel alone, 10% with both or neither."""
    count_rows = [
        (
            {"fever": fever, "known_contact": abroad},
            label,
            900 if label == fever ^ abroad else 100,
        )
        for fever in (0, 1)
        for abroad in (0, 1)
        for label in (0, 1)
    ]
    return make_counts_df(spark, count_rows)


def test_forest_on_aggregated_counts_matches_row_level_forest(spark, sample_dir):
    cases = load_encoded_cases(spark, sample_dir)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier = RandomForestClassifier(numTrees=100, maxDepth=10, seed=1)
    row_level_forest = Forest(
        Pipeline(stages=[assembler, classifier]).fit(cases), cases.count()
    )
    expected_df = predict(cases, row_level_forest.risk_table(spark)).withColumnRenamed(
        "p_positive", "expected"
    )
    comparison_df = predict(
        expected_df.drop("prediction"), fit_forest(cases).risk_table(spark)
    )
    assert (
        comparison_df.agg(F.expr("avg(abs(p_positive - expected))")).first()[0] < 0.01
    )


@pytest.mark.parametrize("balanced", [False, True])
def test_training_rows_are_bounded_and_preserve_total_weight(spark, balanced):
    counts = (
        generate_all_profiles(spark)
        .selectExpr("*", "explode(array(0, 1)) AS label")
        .withColumn(
            "cases", F.expr("bigint(pow(10, 9 + fever + headache + sex - label))")
        )
    )
    train_df = training_rows(counts, ForestSpec(balanced=balanced))
    case_totals, weight_totals = (
        [total for _, total in collect_tuples(df.groupBy("label").sum(column))]
        for df, column in ((counts, "cases"), (train_df, "weight"))
    )
    assert train_df.count() < 9000
    assert (
        training_rows(counts, ForestSpec(bundle_budget=500, min_bundles=1)).count()
        <= 500 + 768
    )
    assert weight_totals == pytest.approx(
        [sum(case_totals) / 2] * 2 if balanced else case_totals
    )


@pytest.mark.parametrize(("label", "cases"), [(0, 50), (1, 50), (1, 1)])
def test_forest_trained_on_single_label_always_predicts_it(spark, label, cases):
    counts = make_counts_df(
        spark, [({}, label, cases), ({"fever": 1}, label, cases - 1)]
    )
    forest = fit_forest(counts, SMALL_FOREST)
    assert set(
        collect_tuples(forest.risk_table(spark), "p_positive", "prediction")
    ) == {(label, label)}
    assert collect_tuples(forest.importances(spark)) == [
        ("fever", 0, 1),
        ("known_contact", 0, 2),
    ]


@pytest.mark.parametrize("cases", [1, 2, 3])
def test_forest_on_tiny_dataset_uses_one_training_row_per_case(spark, cases):
    counts = make_counts_df(
        spark, [({"known_contact": code}, code % 2, 1) for code in range(cases)]
    )
    assert (
        collect_tuples(training_rows(counts, SMALL_FOREST), "weight")
        == [(1.0,)] * cases
    )
    forest = fit_forest(counts, SMALL_FOREST)
    assert forest.training_cases == cases
    assert all(
        0 <= risk <= 1
        for [risk] in collect_tuples(forest.risk_table(spark), "p_positive")
    )


def test_forest_is_independent_of_partitioning(spark, either_but_not_both):
    first, second = (
        fit_forest(either_but_not_both.repartition(num_partitions), SMALL_FOREST)
        for num_partitions in (1, 7)
    )
    assert collect_tuples(first.risk_table(spark)) == collect_tuples(
        second.risk_table(spark)
    )


def test_gradient_on_counts_matches_row_level_finite_differences():
    rng = np.random.default_rng(2)
    spec = NetworkSpec(features=("fever", "known_contact"))
    grid = build_profile_grid(spec.features).astype(float)
    counts = rng.integers(0, 5, (2, len(grid)))
    parameters = rng.normal(
        0, 0.4, sum((fan_in + 1) * units for fan_in, units in spec.layer_shapes)
    )

    def log_loss(params):
        *hidden_layers, (output_weights, output_bias) = get_layer_views(params, spec)
        losses = []
        for (label, profile_index), num_cases in np.ndenumerate(counts):
            activations = grid[profile_index]
            for weights, bias in hidden_layers:
                activations = np.maximum(activations @ weights + bias, 0)
            risk = 1 / (1 + np.exp(-(activations @ output_weights + output_bias)[0]))
            losses += [-np.log(risk if label else 1 - risk)] * num_cases
        return np.mean(losses)

    steps = np.eye(len(parameters)) * 1e-6
    numerical_gradient = [
        (log_loss(parameters + step) - log_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    gradient = compute_loss_gradient(get_layer_views(parameters, spec), grid, counts)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


@pytest.mark.parametrize("scale", [1, 10**9])
def test_network_learns_xor_interaction_at_any_scale(spark, either_but_not_both, scale):
    counts = either_but_not_both.withColumn("cases", F.col("cases") * scale)
    metrics = compute_accuracy_and_loss(
        predict(counts, fit_network(counts)[-1].risk_table(spark))
    ).first()
    assert metrics.accuracy == pytest.approx(0.9)
    assert metrics.loss == pytest.approx(
        -0.9 * np.log(0.9) - 0.1 * np.log(0.1), abs=0.01
    )


def test_network_is_invariant_to_scaling_case_counts(spark, awkward_dir):
    counts = aggregate_case_counts(load_encoded_cases(spark, awkward_dir))
    scaled_counts = counts.withColumn("cases", F.col("cases") * 10**6)
    risks, scaled_risks = (
        fit_network(df)[-1].risks() for df in (counts, scaled_counts)
    )
    assert scaled_risks == pytest.approx(risks, abs=1e-9)


def test_permutation_importance_equals_mean_over_all_permutations(spark):
    risk_by_profile = {
        (0, 0): 0.1,
        (0, 1): 0.3,
        (0, 2): 0.6,
        (1, 0): 0.5,
        (1, 1): 0.2,
        (1, 2): 0.9,
    }
    fevers = (1, 1, 0, 0, 0)
    contacts = (2, 0, 1, 0, 0)
    labels = (1, 1, 1, 0, 0)

    def log_loss(fevers, contacts):
        risks = np.array(
            [risk_by_profile[profile] for profile in zip(fevers, contacts)]
        )
        return -np.log(np.where(labels, risks, 1 - risks)).mean()

    count_rows = [
        ({"fever": fever, "known_contact": contact}, label, 1)
        for fever, contact, label in zip(fevers, contacts, labels)
    ]
    risk_rows = [(*profile, risk) for profile, risk in risk_by_profile.items()]
    risk_df = make_df(
        spark, "fever int, known_contact int, p_positive double", risk_rows
    )
    rows = collect_by_key(
        compute_permutation_importance(make_counts_df(spark, count_rows), risk_df),
        "feature",
    )
    permuted_losses = {
        "fever": np.mean(
            [log_loss(permuted, contacts) for permuted in permutations(fevers)]
        ),
        "known_contact": np.mean(
            [log_loss(fevers, permuted) for permuted in permutations(contacts)]
        ),
        "sex": log_loss(fevers, contacts),
    }
    for feature, permuted_loss in permuted_losses.items():
        assert rows[feature].loss_rise == pytest.approx(
            permuted_loss - log_loss(fevers, contacts)
        )


@pytest.mark.parametrize(
    "fit",
    [
        lambda cases: fit_forest(cases, SMALL_FOREST),
        lambda cases: fit_network(cases)[-1],
    ],
    ids=["forest", "network"],
)
def test_reloaded_model_returns_same_predictions(
    spark, tmp_path, either_but_not_both, fit
):
    model = fit(either_but_not_both)
    publish_model(spark, model, str(tmp_path))
    reloaded = load_model(spark, str(tmp_path))
    assert collect_tuples(reloaded.risk_table(spark)) == collect_tuples(
        model.risk_table(spark)
    )
    assert ask(spark, str(tmp_path), fever=True).startswith("High Likelihood (")
    assert ask(spark, str(tmp_path), fever=True, contact="Abroad").startswith(
        "Low Likelihood ("
    )
    with pytest.raises(ValueError, match="contact must be one of"):
        ask(spark, str(tmp_path), contact="abroad")


def test_training_resumes_after_mid_epoch_crash(
    spark, tmp_path, awkward_dir, monkeypatch
):
    state_dir = f"{tmp_path}/state"
    model_dir = f"{tmp_path}/model"
    register_path = f"{awkward_dir}/case_records.parquet"
    resumable_training.begin_training(
        spark, register_path, state_dir, NetworkSpec(epochs=5)
    )
    original_save = Network.save

    def crash_in_third_epoch(network, *args):
        original_save(network, *args)
        if network.epoch == 3:
            raise OSError("stopped midway")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="stopped midway"
    ):
        patched.setattr(Network, "save", crash_in_third_epoch)
        resumable_training.continue_training(spark, state_dir, model_dir=model_dir)
    resumable_training.continue_training(spark, state_dir, model_dir=model_dir)

    initial_checkpoint, *epoch_checkpoints = resumable_training.load_checkpoints(
        spark, state_dir
    )
    *_, uninterrupted_network = initial_checkpoint.network.remaining_epochs()
    progress = [(network.epoch, attempt) for attempt, network in epoch_checkpoints]
    assert progress == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 2)]
    assert (
        load_model(spark, model_dir).parameters == uninterrupted_network.parameters
    ).all()
