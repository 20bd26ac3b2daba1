"""Exact isotonic calibration of risk scores, without sorting a model's predictions in one task.

The pool adjacent violators algorithm (PAVA) gives the same curve regardless of merge order. Score
buckets are therefore pooled in parallel, and only the resulting pools are merged in one task per
model. Pools have distinct positive rates, so n predictions yield at most about n^(2/3) pools, and
usually far fewer.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.functions.stats import is_probability
from swabwise.operators.ranking import build_bucketizer
from swabwise.operators.tally import CaseAggregator
from swabwise.sources.small_frames import materialize

# Pickle this module by value, so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POOL_SCHEMA = (
    "model_name string, low double, high double, cases bigint, positives bigint"
)
_CURVE_SCHEMA = (
    "model_name string, slice double, risks array<double>, levels array<double>"
)


def recalibrate(
    scores: DataFrame, predictions: DataFrame, edges: Sequence[float]
) -> DataFrame:
    """Add `calibrated_risk` by evaluating each model's isotonic calibration curve at `risk`.

    The curve is the non-decreasing least-squares fit to the model's `predictions`. It is linearly
    interpolated between their scores and constant outside their range. The result is null if `risk`
    is not a valid probability or the model has no predictions. `edges` only affect partitioning.
    """
    bucketizer = build_bucketizer(edges)
    splits = np.array(bucketizer.getSplits())
    aggregator = CaseAggregator(predictions)
    score_counts = predictions.groupBy(
        "model_name", F.abs("p_positive").alias("p_positive")
    ).agg(aggregator.total().alias("cases"), aggregator.positives().alias("positives"))
    curves = materialize(
        bucketizer.transform(score_counts)
        .withColumns({"low": F.col("p_positive"), "high": F.col("p_positive")})
        .groupBy("model_name", "slice")
        .applyInPandas(pool_violators, _POOL_SCHEMA)
        .groupBy("model_name")
        .applyInPandas(
            lambda pools: _get_knots_by_bucket(pool_violators(pools), splits),
            _CURVE_SCHEMA,
        )
    )

    risk = F.col("p_positive")
    validated_scores = scores.withColumn(
        "p_positive", F.when(is_probability(F.col("risk")), F.abs("risk"))
    )
    join_key = F.struct("model_name", "slice").alias("_curve")
    joined = bucketizer.transform(validated_scores).select("*", join_key)
    joined = joined.join(curves.select(join_key, "risks", "levels"), "_curve", "left")
    upper_index = F.size(F.filter("risks", lambda knot: knot <= risk))
    x0, x1, y0, y1 = (
        F.get(name, upper_index + i) for name in ("risks", "levels") for i in (-1, 0)
    )
    interpolated = y0 + (y1 - y0) * ((risk - x0) / (x1 - x0))
    return joined.select(*scores.columns, interpolated.alias("calibrated_risk"))


def pool_violators(pools: pd.DataFrame) -> pd.DataFrame:
    """Merge one model's adjacent pools until their positive rates are strictly increasing."""
    merged = []
    columns = ["low", "high", "cases", "positives"]
    for low, high, cases, positives in pools.sort_values("low")[columns].itertuples(
        index=False
    ):
        while merged and merged[-1][3] * cases >= positives * merged[-1][2]:
            low, _, prev_cases, prev_positives = merged.pop()
            cases = cases + prev_cases
            positives = positives + prev_positives
        merged.append((low, high, cases, positives))
    return pd.DataFrame(merged, columns=columns).assign(
        model_name=pools["model_name"].iloc[0]
    )


def _get_knots_by_bucket(pools: pd.DataFrame, splits: np.ndarray) -> pd.DataFrame:
    """Return the curve's knots in each bucket, plus the nearest knot on either side."""
    endpoints = pools[["low", "high"]].to_numpy().ravel()
    risks, first_indices = np.unique(
        np.pad(endpoints, 1, constant_values=(-1, 2)), return_index=True
    )
    levels = np.pad(np.repeat(pools["positives"] / pools["cases"], 2), 1, mode="edge")[
        first_indices
    ]
    bounds = np.searchsorted(risks, splits)
    spans = [
        slice(max(start - 1, 0), end + 1) for start, end in zip(bounds, bounds[1:])
    ]
    return pd.DataFrame(
        {
            "model_name": pools["model_name"].iloc[0],
            "slice": np.arange(len(spans), dtype=float),
            "risks": [risks[span] for span in spans],
            "levels": [levels[span] for span in spans],
        }
    )
