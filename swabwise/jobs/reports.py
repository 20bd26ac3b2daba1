"""Jobs that generate multiple reports from a single scan of the register."""

from pyspark.sql import SparkSession

from swabwise.jobs.inputs import read_registered_cases
from swabwise.operators import correlation, estimates, evaluation, insights, ranking
from swabwise.operators.tally import aggregate_case_counts
from swabwise.sources.small_frames import materialize
from swabwise.sources.tables import read_table_at, write_and_reload
from swabwise.sources.versions import new_version, publish_version, write_tables


def report_insights(spark: SparkSession, register_dir: str, output_dir: str) -> None:
    """Write aggregated case counts (`tally`) and derived insights from one scan of the register."""
    counts = materialize(
        aggregate_case_counts(read_registered_cases(spark, register_dir))
    )
    publish_version(
        spark,
        output_dir,
        tally=counts,
        **insights.build_standard_insights(counts),
        symptom_ranking=insights.symptom_ranking(counts),
        symptom_combinations=insights.symptom_combination_rates(counts),
        contact_lift=insights.contact_lift(counts),
        indicator_strength=insights.indicator_strength(counts),
        segment_totals=insights.segment_totals(counts),
        correlation_matrix=correlation.correlation_matrix(counts),
    )


def report_triage(
    spark: SparkSession, score_dir: str, register_dir: str, output_dir: str
) -> None:
    """Join triage scores to test results once, then write `predictions` and per-model metrics."""
    scores = read_table_at(spark, score_dir, "triage_scores")
    cases = read_registered_cases(spark, register_dir, insights.SEGMENT_COLUMNS)
    model_keys = ["model_name"]
    segment_keys = ["model_name", *insights.SEGMENT_COLUMNS]
    scored_cases = evaluation.join_scores_to_cases(scores, cases).select(
        "score_id", *segment_keys, "label", "p_positive", "prediction"
    )
    with new_version(spark, output_dir) as version_dir:
        predictions = write_and_reload(version_dir, scored_cases, "predictions")
        reports = {
            "accuracy": evaluation.compute_accuracy_and_loss(predictions, model_keys),
            "class_report": evaluation.compute_classification_report(
                predictions, model_keys
            ),
            "thresholds": evaluation.sweep_thresholds(predictions, model_keys),
            "calibration": evaluation.compute_calibration(predictions, model_keys),
            "segments": evaluation.compute_error_rates(predictions, segment_keys),
            "ranking": ranking.compute_ranking_metrics(predictions, model_keys),
            "quantiles": estimates.estimate_risk_quantiles(
                predictions, [*model_keys, "label"]
            ),
        }
        write_tables(spark, version_dir, reports)
