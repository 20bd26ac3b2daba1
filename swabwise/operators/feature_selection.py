"""Feature selection: identify which form questions help predict the label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.functions.coding import encode_profile_id
from swabwise.operators.correlation import compute_label_correlations
from swabwise.operators.tally import CaseAggregator, aggregate_case_counts
from swabwise.schema import FEATURES
from swabwise.sources.small_frames import from_rows

MIN_CORRELATION = 0.05

# Errors within this tolerance of the minimum are treated as ties.
_TIE_TOLERANCE = 1e-12
_ELIMINATION_SCHEMA = (
    "round_no int, dropped string, squared_error double, best_accuracy double"
)


def screen_by_correlation(
    cases: DataFrame, threshold: float = MIN_CORRELATION
) -> DataFrame:
    """Return (feature, correlation, kept); kept if absolute label correlation meets `threshold`."""
    meets_threshold = F.coalesce(F.abs("correlation") >= threshold, F.lit(False))
    return compute_label_correlations(cases).select(
        "feature", "correlation", meets_threshold.alias("kept")
    )


def compute_subset_errors(
    cases: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute error and accuracy for every feature subset; bit i of `subset` marks feature i.

    Cases are grouped by the features in the subset. `squared_error` comes from predicting each
    group's positive rate, and `best_accuracy` from predicting its majority label.
    """
    masked_features = {
        feature: F.expr(f"{feature} * bit_get(subset, {bit})")
        for bit, feature in enumerate(features)
    }
    masked_counts = (
        aggregate_case_counts(cases, features)
        .selectExpr("*", f"explode(sequence(0, {2 ** len(features) - 1})) AS subset")
        .withColumns(masked_features)
    )
    aggregator = CaseAggregator(masked_counts)
    return (
        masked_counts.groupBy("subset", encode_profile_id(features))
        .agg(
            aggregator.total().alias("cases"), aggregator.positives().alias("positives")
        )
        .groupBy("subset")
        .agg(
            F.expr(
                "sum(positives / cases * (cases - positives)) / sum(cases) AS squared_error"
            ),
            F.expr(
                "sum(greatest(positives, cases - positives)) / sum(cases) AS best_accuracy"
            ),
        )
    )


def run_backward_elimination(
    cases: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Repeatedly drop the feature whose removal increases the error least.

    Ties are broken alphabetically. A single scan scores all subsets (at most 256), and the
    elimination order is derived from those scores. Returns no rows for empty input.
    """
    scores = {
        row["subset"]: row for row in compute_subset_errors(cases, features).collect()
    }
    remaining = {feature: 1 << bit for bit, feature in enumerate(features)}
    steps = []
    while remaining and scores:
        candidates = {
            feature: scores[sum(remaining.values()) - mask]
            for feature, mask in remaining.items()
        }
        error_cutoff = (
            min(score["squared_error"] for score in candidates.values())
            + _TIE_TOLERANCE
        )
        dropped = min(
            name
            for name, score in candidates.items()
            if score["squared_error"] <= error_cutoff
        )
        metrics = candidates[dropped]
        steps.append(
            (
                len(steps) + 1,
                dropped,
                metrics["squared_error"],
                metrics["best_accuracy"],
            )
        )
        del remaining[dropped]
    return from_rows(cases.sparkSession, steps, _ELIMINATION_SCHEMA)
