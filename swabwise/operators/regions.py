"""Insights by test site and district.

Cases are always pre-aggregated per site before joining to the sites table, so the join handles only
a few rows per site and high-volume sites cause no skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swabwise.functions.columns import alias_columns
from swabwise.operators.insights import (
    RISK_GROUPS,
    prevalence_aggregates,
    symptom_ranking,
)
from swabwise.operators.tally import CaseAggregator, aggregate_case_counts
from swabwise.schema import FEATURES, SYMPTOMS
from swabwise.sources.small_frames import materialize


def count_by_district(
    cases: DataFrame, sites: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Aggregate case counts per `district`, which is null if the site or district is unknown."""
    return aggregate_case_counts(
        _with_district(cases, sites, features), features, by=["district"]
    )


def compute_site_insights(cases: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the standard insights for every site that appears in `sites` or `cases`.

    `rate_ratio` is the site's positive rate divided by the overall positive rate.
    """
    aggregator = CaseAggregator(cases)
    count_exprs = {"cases": aggregator.total(), "positives": aggregator.positives()}
    for group in ("age60", "confirmed"):
        count_exprs[f"{group}_cases"] = aggregator.where(RISK_GROUPS[group])
        count_exprs[f"{group}_positives"] = aggregator.positives(RISK_GROUPS[group])
    site_stats = materialize(
        cases.groupBy("site_id").agg(
            *alias_columns(count_exprs), *prevalence_aggregates(aggregator)
        )
    )

    rate = F.try_divide("positives", "cases")
    overall_rate = site_stats.agg(
        F.try_divide(F.sum("positives"), F.sum("cases"))
    ).scalar()
    return site_stats.join(sites, "site_id", "full").select(
        "site_id",
        "site_name",
        "district",
        *[F.expr(f"coalesce({name}, 0) AS {name}") for name in count_exprs],
        rate.alias("positive_rate"),
        F.try_divide(rate, overall_rate).alias("rate_ratio"),
        *[f"avg_{symptom}" for symptom in SYMPTOMS],
    )


def get_top_symptoms(cases: DataFrame, sites: DataFrame, top_n: int = 2) -> DataFrame:
    """Return the `top_n` most frequent symptoms among positives per district and age group."""
    site_counts = _with_district(
        cases.filter("label = 1"), sites, ["age_60_above", *SYMPTOMS]
    )
    return (
        symptom_ranking(site_counts, by=["district", "age_60_above"])
        .filter((F.col("place") <= top_n) & (F.col("positives_with") > 0))
        .select(
            "district",
            "age_60_above",
            "place",
            "symptom",
            "positives_with",
            "prevalence",
        )
    )


def compute_positivity_trend(cases: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute daily cases and positives per district, with trailing 7-day totals and rate."""
    site_counts = _with_district(
        cases.filter("test_date IS NOT NULL"), sites, ["test_date"]
    )
    aggregator = CaseAggregator(site_counts)
    window_7d = (
        Window.partitionBy("district")
        .orderBy(F.unix_date("test_date"))
        .rangeBetween(-6, 0)
    )
    return (
        site_counts.groupBy("district", "test_date")
        .agg(
            aggregator.total().alias("cases"), aggregator.positives().alias("positives")
        )
        .withColumns(
            {
                f"{name}_7d": F.sum(name).over(window_7d)
                for name in ("cases", "positives")
            }
        )
        .withColumn("positive_rate_7d", F.expr("positives_7d / cases_7d"))
    )


def _with_district(
    cases: DataFrame, sites: DataFrame, columns: Sequence[str]
) -> DataFrame:
    site_counts = aggregate_case_counts(cases, columns, by=["site_id"])
    return site_counts.join(sites.select("site_id", "district"), "site_id", "left")
