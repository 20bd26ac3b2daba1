"""Queries that evaluate the logged risk scores of triage models against laboratory results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swabwise.models import scoring
from swabwise.models.forest import DEEP_FOREST
from swabwise.models.selection import fit_and_predict
from swabwise.operators import (
    disagreement,
    estimates,
    evaluation,
    ranking,
    recalibration,
)
from swabwise.operators.insights import SEGMENT_COLUMNS
from swabwise.operators.splits import TEST, TRAIN, part, random_split
from swabwise.plans.inputs import load_encoded_cases
from swabwise.sources.tables import read_table

_MODEL_GROUP_COLUMNS = ("model_name",)


def score_accuracy_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and log loss per model."""
    metrics = evaluation.compute_accuracy_and_loss(
        _load_predictions(spark, data_dir), _MODEL_GROUP_COLUMNS
    )
    return metrics.withColumnsRenamed({"cases": "predictions", "loss": "log_loss"})


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and label, as accuracy hides false negatives."""
    return evaluation.compute_classification_report(
        _load_predictions(spark, data_dir), _MODEL_GROUP_COLUMNS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model at decision thresholds from 0% to 100% and flag the most accurate."""
    return evaluation.sweep_thresholds(
        _load_predictions(spark, data_dir), _MODEL_GROUP_COLUMNS
    )


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent ranking metrics (ROC AUC, average precision) per model."""
    scores = evaluation.filter_valid_scores(
        read_table(spark, data_dir, "triage_scores")
    )
    bucket_edges = ranking.compute_bucket_edges(scores)
    return ranking.compute_ranking_metrics(
        _load_predictions(spark, data_dir), _MODEL_GROUP_COLUMNS, bucket_edges
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's calibration: predicted risk versus the observed positive rate."""
    return evaluation.compute_calibration(
        _load_predictions(spark, data_dir), _MODEL_GROUP_COLUMNS
    )


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each logged risk score to its model's observed positive rate at that risk."""
    scores = read_table(spark, data_dir, "triage_scores")
    bucket_edges = ranking.compute_bucket_edges(evaluation.filter_valid_scores(scores))
    calibrated = recalibration.recalibrate(
        scores, _load_predictions(spark, data_dir), bucket_edges
    )
    return calibrated.select("score_id", "model_name", "calibrated_risk")


def segment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, miss rate and false alarm rate by age, sex and exposure."""
    return evaluation.compute_error_rates(
        _load_predictions(spark, data_dir, SEGMENT_COLUMNS),
        [*_MODEL_GROUP_COLUMNS, *SEGMENT_COLUMNS],
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate risk score quantiles per model and label."""
    return estimates.estimate_risk_quantiles(
        _load_predictions(spark, data_dir), [*_MODEL_GROUP_COLUMNS, "label"]
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of models disagrees on shared cases, and which one is correct."""
    scores = read_table(spark, data_dir, "triage_scores")
    return disagreement.compute_model_disagreement(
        scores, load_encoded_cases(spark, data_dir, features=())
    )


def forest_versus_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main forest with each triage model on scored cases held out from training."""
    split = random_split(load_encoded_cases(spark, data_dir))
    test_predictions = fit_and_predict(
        part(split, TRAIN), part(split, TEST), DEEP_FOREST
    )
    return evaluation.compare_tools_to_model(
        read_table(spark, data_dir, "triage_scores"), test_predictions
    )


def render_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the user-facing prediction, risk percentage and verdict for each logged score."""
    rendered = scoring.render_verdicts(read_table(spark, data_dir, "triage_scores"))
    return rendered.select("score_id", "prediction", "risk_percent", "verdict")


def _load_predictions(
    spark: SparkSession, data_dir: str, features: Sequence[str] = ()
) -> DataFrame:
    scores = read_table(spark, data_dir, "triage_scores")
    return evaluation.join_scores_to_cases(
        scores, load_encoded_cases(spark, data_dir, features)
    )
