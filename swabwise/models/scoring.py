"""Scoring with a risk table: a model's precomputed predictions for every profile (up to 384 rows).

The model runs once per profile rather than once per row. Batch and streaming scoring then reduce to
a broadcast join on a single integer key, and identical inputs always get identical scores.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.functions.coding import encode_profile_id
from swabwise.functions.stats import is_probability
from swabwise.functions.verdicts import (
    SHORT_TEMPLATES,
    VerdictTemplates,
    predict_label,
    to_percent,
    format_verdict,
)
from swabwise.operators.encode import encode_requests
from swabwise.operators.tally import CaseAggregator
from swabwise.schema import FEATURES


def predict(encoded_df: DataFrame, risks_df: DataFrame) -> DataFrame:
    """Add a risk table's `p_positive` and `prediction` to encoded rows or aggregated counts."""
    keyed_df = encoded_df.withColumn(
        "profile", encode_profile_id(_get_feature_columns(risks_df))
    )
    return _join_on_profile(keyed_df, risks_df)


def answer_requests(
    requests_df: DataFrame,
    risks_df: DataFrame,
    templates: VerdictTemplates = SHORT_TEMPLATES,
    distinct: bool = True,
) -> DataFrame:
    """Return (request_id, p_positive, prediction, verdict), deduplicating requests if `distinct`."""
    verdict = format_verdict(F.col("prediction"), F.col("p_positive"), templates)
    return look_up_requests(
        requests_df, risks_df.withColumn("verdict", verdict), distinct
    )


def look_up_requests(
    requests_df: DataFrame, lookup_df: DataFrame, distinct: bool = True
) -> DataFrame:
    """Join each `request_id` to its entry in a lookup table with one row per profile."""
    keyed_df = encode_requests(requests_df).select(
        "request_id",
        encode_profile_id(_get_feature_columns(lookup_df)).alias("profile"),
    )
    return _join_on_profile(keyed_df.distinct() if distinct else keyed_df, lookup_df)


def with_label_counts(risks_df: DataFrame, cases_df: DataFrame) -> DataFrame:
    """Add each profile's observed `positives` and `negatives` counts to a risk table."""
    features = _get_feature_columns(risks_df)
    aggregator = CaseAggregator(cases_df)
    label_counts_df = cases_df.groupBy(*features).agg(
        aggregator.positives().alias("positives"),
        aggregator.negatives().alias("negatives"),
    )
    return (
        risks_df.join(label_counts_df, features, "left")
        .fillna(0, ["positives", "negatives"])
        .select(*features, "positives", "negatives", "p_positive", "prediction")
    )


def render_verdicts(
    scores_df: DataFrame, templates: VerdictTemplates = SHORT_TEMPLATES
) -> DataFrame:
    """Add `prediction`, `risk_percent` and `verdict`; null if `risk` is not a valid probability."""
    risk = F.when(is_probability(F.col("risk")), F.col("risk"))
    return scores_df.withColumns(
        {
            "prediction": predict_label(risk),
            "risk_percent": to_percent(risk),
            "verdict": format_verdict(predict_label(risk), risk, templates),
        }
    )


def _get_feature_columns(risks_df: DataFrame) -> list[str]:
    return [column for column in risks_df.columns if column in FEATURES]


def _join_on_profile(keyed_df: DataFrame, risks_df: DataFrame) -> DataFrame:
    features = _get_feature_columns(risks_df)
    lookup_df = risks_df.withColumn("profile", encode_profile_id(features)).drop(
        *features
    )
    return keyed_df.join(F.broadcast(lookup_df), "profile", "left").drop("profile")
