"""Exact ROC AUC and average precision, without sorting a model's predictions in one task."""

from collections.abc import Sequence
from math import inf

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swabwise.operators.skew import get_chunk_count
from swabwise.operators.tally import CaseAggregator

_MAX_QUANTILES = 1000


def compute_bucket_edges(
    scores: DataFrame, num_buckets: int | None = None
) -> list[float]:
    """Compute edges that split `p_positive` into buckets with roughly equal row counts.

    Defaults to a few buckets per shuffle partition. Above `_MAX_QUANTILES` buckets the edges are
    interpolated, so that the quantile sketch does not grow with the cluster.
    """
    num_buckets = num_buckets or get_chunk_count(scores.sparkSession)
    probabilities = np.linspace(0, 1, min(num_buckets, _MAX_QUANTILES) + 1)
    quantiles = scores.approxQuantile(
        "p_positive", probabilities.tolist(), 0.25 / len(probabilities)
    )
    if not quantiles:
        return []
    return np.interp(
        np.arange(1, num_buckets + 1) / num_buckets, probabilities, quantiles
    ).tolist()


def build_bucketizer(edges: Sequence[float]) -> Bucketizer:
    """Build a Bucketizer that writes the bucket index of `p_positive` to `slice`."""
    splits = sorted({-inf, 0.0, *edges, inf})
    return Bucketizer(splits=splits, inputCol="p_positive", outputCol="slice")


def compute_ranking_metrics(
    predictions: DataFrame, by: Sequence[str] = (), edges: Sequence[float] | None = None
) -> DataFrame:
    """Compute `positives`, `negatives`, `roc_auc` and `average_precision` for each group.

    `edges` only affect partitioning, never the result, so they may be computed from a cheaper
    DataFrame than `predictions`.
    """
    if edges is None:
        edges = compute_bucket_edges(predictions)
    tp_sql = "positives_above + positives"
    fp_sql = "negatives_above + negatives"
    totals = (
        _with_cumulative_counts(_count_by_score(predictions, by, edges))
        .groupBy("group")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.expr("sum(negatives * (positives_above + positives / 2))").alias(
                "ordered_pairs"
            ),
            F.expr(f"sum(({tp_sql}) / ({tp_sql} + {fp_sql}) * positives)").alias(
                "precisions"
            ),
        )
    )
    return totals.selectExpr(
        *[f"`group`.{column}" for column in by],
        "positives",
        "negatives",
        "try_divide(ordered_pairs, double(positives) * negatives) AS roc_auc",
        "try_divide(precisions, positives) AS average_precision",
    )


def _count_by_score(
    predictions: DataFrame, by: Sequence[str], edges: Sequence[float]
) -> DataFrame:
    """Count positives and negatives per `group` and distinct score, with the bucket in `slice`."""
    aggregator = CaseAggregator(predictions)
    score_counts = predictions.groupBy(*by, "p_positive").agg(
        aggregator.positives().alias("positives"),
        aggregator.negatives().alias("negatives"),
    )
    bucketed = build_bucketizer(edges).transform(score_counts)
    # The struct is never null, so it is a null-safe join key even if a `by` column is null.
    group_key = F.struct(F.lit(True).alias("_any"), *by).alias("group")
    return bucketed.select(group_key, "slice", "p_positive", "positives", "negatives")


def _with_cumulative_counts(score_counts: DataFrame) -> DataFrame:
    """Add `positives_above` and `negatives_above`, the group's counts at strictly higher scores.

    Each is a running sum within the score's bucket, plus the totals of all higher buckets.
    """
    count_columns = ("positives", "negatives")
    group_window = Window.partitionBy("group").orderBy(F.desc("slice"))
    bucket_window = Window.partitionBy("group", "slice").orderBy(F.desc("p_positive"))
    offsets = (
        score_counts.groupBy("group", "slice")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .withColumns(
            {
                f"{name}_offset": _exclusive_running_sum(name, group_window)
                for name in count_columns
            }
        )
        .drop(*count_columns)
    )
    cumulative_counts = {
        f"{name}_above": F.col(f"{name}_offset")
        + _exclusive_running_sum(name, bucket_window)
        for name in count_columns
    }
    return score_counts.join(offsets, ["group", "slice"]).withColumns(cumulative_counts)


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))
