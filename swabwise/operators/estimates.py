"""Estimates with a known error: distinct person counts, quantiles and bootstrap intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.functions.coding import NO_EXPOSURE
from swabwise.operators.draws import bootstrap_counts
from swabwise.operators.insights import contact_lift
from swabwise.operators.splits import SEED
from swabwise.operators.tally import aggregate_case_counts

PERCENTILES = (5, 25, 50, 75, 95)

# 2^14 registers give a standard error of 0.8%; a quantile's rank error is at most 1/10,000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 10_000


def estimate_people_tested(cases: DataFrame) -> DataFrame:
    """Estimate the distinct people tested and found positive, per site and overall.

    One scan builds a HyperLogLog sketch per site; merging them deduplicates people across sites.
    """
    person_id = F.col("person_id")
    sketch_inputs = {
        "people": person_id,
        "positive_people": F.when(F.col("label") == 1, person_id),
    }
    per_site = cases.groupBy("site_id").agg(
        F.count("*").alias("cases"),
        *[
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ],
    )
    overall = per_site.agg(
        F.coalesce(F.sum("cases"), F.lit(0)).alias("cases"),
        *[F.hll_union_agg(name).alias(name) for name in sketch_inputs],
    )
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in sketch_inputs]
    return (
        per_site.withColumn("scope", F.lit("site"))
        .unionByName(
            overall.withColumn("scope", F.lit("all")), allowMissingColumns=True
        )
        .select("scope", "site_id", "cases", *estimates)
    )


def estimate_risk_quantiles(
    predictions: DataFrame, by: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles of predicted risk per group, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    risk_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "risks")
    return (
        predictions.groupBy(*by)
        .agg(
            F.count("*").alias("predictions"),
            F.percentile_approx("p_positive", fractions, _QUANTILE_ACCURACY).alias(
                "risks"
            ),
        )
        .select(
            *by,
            "predictions",
            F.explode(risk_by_percentile).alias("percent_point", "risk"),
        )
        .select(*by, "percent_point", "predictions", "risk")
    )


def estimate_contact_lift_interval(
    cases: DataFrame, resamples: int = 1000, seed: int = SEED
) -> DataFrame:
    """Estimate each exposure's lift with a 95% bootstrap interval, `lift_low` to `lift_high`.

    Resamples the aggregated counts of all cases. Resamples with an undefined lift are skipped.
    """
    resampled = bootstrap_counts(
        aggregate_case_counts(cases, ["known_contact"]), resamples, seed=seed
    )
    is_observed = F.col("resample") == 0
    bootstrap_lift = F.when(~is_observed, F.col("lift"))
    return (
        contact_lift(resampled, by=["resample"])
        .filter(F.col("known_contact") != NO_EXPOSURE)
        .groupBy("known_contact")
        .agg(
            *[
                F.max(F.when(is_observed, F.col(column))).alias(column)
                for column in ("cases", "positives", "lift")
            ],
            F.percentile(bootstrap_lift, 0.025).alias("lift_low"),
            F.percentile(bootstrap_lift, 0.975).alias("lift_high"),
        )
    )
