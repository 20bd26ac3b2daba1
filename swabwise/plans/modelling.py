"""Queries that train models on the case records."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from swabwise.jobs import forest_training, resumable_training, serving
from swabwise.models import selection
from swabwise.models.forest import BALANCED_FOREST, DEEP_FOREST, fit_forest
from swabwise.models.importance import (
    compute_permutation_importance,
    compute_shapley_values,
)
from swabwise.models.network import (
    FULL_NETWORK,
    Network,
    fit_network,
    build_risk_tables,
)
from swabwise.models.scoring import look_up_requests, predict, with_label_counts
from swabwise.operators.draws import pinned_split
from swabwise.operators.evaluation import compute_accuracy_and_loss
from swabwise.operators.splits import (
    HOLDOUT_THEN_UNSTRATIFIED,
    TEST,
    TRAIN_VAL_TEST,
    TRAIN,
    exact_split,
    part,
    random_split,
)
from swabwise.plans.inputs import load_encoded_cases
from swabwise.sources.folders import create_work_folder
from swabwise.sources.small_frames import from_rows, materialize
from swabwise.sources.tables import read_table, table_path
from swabwise.sources.versions import read_current


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's main random forest prediction and `split_random` assignment."""
    return _predict_cases(
        random_split(load_encoded_cases(spark, data_dir)), DEEP_FOREST
    )


def net_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's neural network prediction and `split_holdout_then_plain` assignment."""
    split = exact_split(load_encoded_cases(spark, data_dir), HOLDOUT_THEN_UNSTRATIFIED)
    return _predict_cases(split, FULL_NETWORK)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for the main random forest."""
    train = part(random_split(load_encoded_cases(spark, data_dir)), TRAIN)
    return fit_forest(train, DEEP_FOREST).importances(spark)


def net_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance for the neural network on the test set."""
    counts = pinned_split(
        load_encoded_cases(spark, data_dir), HOLDOUT_THEN_UNSTRATIFIED
    )
    network = fit_network(part(counts, TRAIN), FULL_NETWORK)[-1]
    return compute_permutation_importance(part(counts, TEST), network.risk_table(spark))


def balanced_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature combination with the balanced forest and add observed label counts."""
    counts = pinned_split(load_encoded_cases(spark, data_dir), TRAIN_VAL_TEST)
    forest = fit_forest(part(counts, TRAIN), BALANCED_FOREST)
    return with_label_counts(forest.risk_table(spark), counts)


def batch_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the main forest, then reload it to score the deduplicated requests."""
    folder = create_work_folder(spark, "batch_score_requests")
    model_dir = f"{folder}/model"
    output_dir = f"{folder}/output"
    forest_training.train_forest(spark, table_path(data_dir, "case_records"), model_dir)
    serving.score_requests(
        spark, model_dir, table_path(data_dir, "score_requests"), output_dir
    )
    return read_current(spark, output_dir, "answers")


def explain_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main forest's Shapley values per request, with a blank form as the baseline."""
    train = part(random_split(load_encoded_cases(spark, data_dir)), TRAIN)
    shapley_values = materialize(
        compute_shapley_values(fit_forest(train, DEEP_FOREST).risk_table(spark))
    )
    return look_up_requests(
        read_table(spark, data_dir, "score_requests"), shapley_values
    )


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate forests of depth 5 and 10, then refit the best on all cases and save it."""
    model_dir = create_work_folder(spark, "forest_depth_search")
    forest_training.tune_forest(spark, table_path(data_dir, "case_records"), model_dir)
    return read_current(spark, model_dir, "depths").drop("correct")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three random forests and two neural networks on the same test set."""
    metrics = selection.compare_models(load_encoded_cases(spark, data_dir))
    return metrics.withColumnRenamed("cases", "test_cases").drop("positives")


def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forest retrained at the start of each month on that month's cases."""
    return selection.backtest_monthly(load_encoded_cases(spark, data_dir))


def district_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a separate forest for each district with enough cases."""
    output_dir = create_work_folder(spark, "district_forests")
    forest_training.train_district_forests(
        spark,
        table_path(data_dir, "case_records"),
        table_path(data_dir, "test_sites"),
        output_dir,
    )
    return read_current(spark, output_dir, "districts").drop("folder")


def net_training_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-epoch loss of a run resumed from a midway checkpoint and an uninterrupted run."""
    state_dir = create_work_folder(spark, "net_training_resume")
    resumable_training.begin_training(
        spark, table_path(data_dir, "case_records"), state_dir
    )
    resumable_training.continue_training(
        spark, state_dir, epochs=FULL_NETWORK.epochs // 2
    )
    resumable_training.continue_training(spark, state_dir)
    initial, *checkpoints = resumable_training.load_checkpoints(spark, state_dir)
    train_counts = initial.network.training_tally(spark)

    def compute_losses(networks: Iterable[Network], loss_col: str) -> DataFrame:
        metrics = compute_accuracy_and_loss(
            predict(train_counts, build_risk_tables(spark, networks)), ["epoch"]
        )
        return metrics.selectExpr("epoch", f"loss AS {loss_col}")

    attempts = [(network.epoch, attempt) for attempt, network in checkpoints]
    return (
        from_rows(spark, attempts, "epoch int, attempt int")
        .join(
            compute_losses([checkpoint.network for checkpoint in checkpoints], "loss"),
            "epoch",
            "left",
        )
        .join(
            compute_losses(initial.network.remaining_epochs(), "unbroken_loss"),
            "epoch",
            "left",
        )
    )


def _predict_cases(split: DataFrame, spec: selection.Spec) -> DataFrame:
    predictions = selection.fit_and_predict(part(split, TRAIN), split, spec)
    return predictions.select("case_id", "label", "split", "p_positive", "prediction")
