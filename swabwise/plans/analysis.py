"""Descriptive analytics queries over the case records."""

from pyspark.sql import DataFrame, SparkSession

from swabwise.models.logistic import compute_adjusted_odds_ratios
from swabwise.operators import drift, estimates, insights, regions
from swabwise.operators.tally import aggregate_case_counts
from swabwise.plans.inputs import load_encoded_cases
from swabwise.schema import FEATURES_WITHOUT_SEX, SYMPTOMS
from swabwise.sources.tables import read_table


def total_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cases with a conclusive (positive or negative) test result."""
    return insights.total_cases(load_encoded_cases(spark, data_dir, features=()))


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative cases."""
    return insights.count_by_outcome(load_encoded_cases(spark, data_dir, features=()))


def symptom_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prevalence of each symptom among positive cases."""
    return insights.symptom_prevalence(load_encoded_cases(spark, data_dir, SYMPTOMS))


def age_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by age group (under 60, or 60 and over) and outcome."""
    group_cols = ["age_60_above"]
    return insights.count_by_outcome(
        load_encoded_cases(spark, data_dir, group_cols), group_cols
    )


def contact_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by exposure type and outcome."""
    group_cols = ["known_contact"]
    return insights.count_by_outcome(
        load_encoded_cases(spark, data_dir, group_cols), group_cols
    )


def case_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by feature combination and label, which is all the insights and models need."""
    return aggregate_case_counts(load_encoded_cases(spark, data_dir))


def insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total, symptom prevalence and outcomes (overall, by age, by exposure) in one scan."""
    return insights.insight_report(
        load_encoded_cases(spark, data_dir, FEATURES_WITHOUT_SEX)
    )


def symptom_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symptoms by prevalence among positive cases."""
    return insights.symptom_ranking(load_encoded_cases(spark, data_dir, SYMPTOMS))


def contact_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in positive rate per exposure type and flag increases above 70%."""
    return insights.contact_lift(load_encoded_cases(spark, data_dir, ["known_contact"]))


def bootstrap_contact_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for the lift of travel and of confirmed contact."""
    return estimates.estimate_contact_lift_interval(
        load_encoded_cases(spark, data_dir, ["known_contact"])
    )


def indicator_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary indicator's risk ratio, odds ratio and chi-square against the label."""
    return insights.indicator_strength(load_encoded_cases(spark, data_dir))


def adjusted_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's odds ratio, adjusted for all other indicators."""
    return compute_adjusted_odds_ratios(load_encoded_cases(spark, data_dir))


def symptom_combination_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive rate and share of all positives for each symptom combination."""
    return insights.symptom_combination_rates(
        load_encoded_cases(spark, data_dir, SYMPTOMS)
    )


def risk_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts, positive rate and prevalence over a cube of age, sex and exposure."""
    return insights.segment_totals(load_encoded_cases(spark, data_dir))


def top_symptoms_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most frequent symptoms among positive cases per district and age group."""
    cases = load_encoded_cases(spark, data_dir, [*SYMPTOMS, "age_60_above"])
    return regions.get_top_symptoms(cases, read_table(spark, data_dir, "test_sites"))


def site_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics per test site and compare its positive rate to the overall rate."""
    cases = load_encoded_cases(spark, data_dir, FEATURES_WITHOUT_SEX)
    return regions.compute_site_insights(
        cases, read_table(spark, data_dir, "test_sites")
    )


def district_positivity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and a rolling seven-day positive rate per district."""
    cases = load_encoded_cases(spark, data_dir, features=())
    return regions.compute_positivity_trend(
        cases, read_table(spark, data_dir, "test_sites")
    )


def approx_people_tested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of people tested and testing positive, per site and overall."""
    return estimates.estimate_people_tested(
        load_encoded_cases(spark, data_dir, features=())
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly feature drift between scoring requests and the training population."""
    requests = read_table(spark, data_dir, "score_requests")
    return drift.compute_monthly_request_drift(
        requests, load_encoded_cases(spark, data_dir)
    )
