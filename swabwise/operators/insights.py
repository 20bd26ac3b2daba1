"""Aggregate reports on outcomes, symptoms, age and exposure.

Each report is a single low-cardinality aggregation over encoded cases or pre-aggregated counts.
Unpivots and window functions run after the aggregation, so they only process a few rows.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swabwise.functions.coding import (
    ABROAD,
    CONFIRMED_CONTACT,
    FEATURE_CARDINALITIES,
    NO_EXPOSURE,
    OUTCOME_CODES,
    decode_outcome,
)
from swabwise.functions.columns import alias_columns, explode_rows
from swabwise.functions.stats import chi_square, exact_product
from swabwise.operators.tally import CaseAggregator, aggregate_case_counts
from swabwise.schema import FEATURES, OUTCOME, SYMPTOMS

SEGMENT_COLUMNS = ("age_60_above", "sex", "known_contact")
PREVIEW_ROWS = 5

# Risk groups used in reports, as SQL predicates on encoded cases.
RISK_GROUPS = {
    "age60": "age_60_above = 1",
    "abroad": f"known_contact = {ABROAD}",
    "confirmed": f"known_contact = {CONFIRMED_CONTACT}",
}

# The nine binary indicators, as SQL predicates on encoded cases.
INDICATORS = {
    **{
        feature: f"{feature} = 1"
        for feature in FEATURES
        if FEATURE_CARDINALITIES[feature] == 2
    },
    "abroad": RISK_GROUPS["abroad"],
    "confirmed_contact": RISK_GROUPS["confirmed"],
}

# An exposure is flagged if it raises the positive rate by more than 70%.
LIFT_THRESHOLD = Fraction(17, 10)


def preview(
    cases: DataFrame, key: str = "case_id", num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `num_rows` cases ordered by `key`.

    The upper bound is computed from the key column alone and pushed down to the scan of the other
    columns, which can then skip all files beyond it.
    """
    max_key = cases.select(key).orderBy(key).limit(num_rows).agg(F.max(key)).scalar()
    return cases.filter(F.col(key) <= max_key).orderBy(key).limit(num_rows)


def filter_high_risk_cases(cases: DataFrame) -> DataFrame:
    """Return the cases of people aged 60 or over, regardless of outcome."""
    return cases.filter(RISK_GROUPS["age60"]).drop("age_60_above")


def total_cases(cases: DataFrame) -> DataFrame:
    """Return a single row with the total case count."""
    return cases.agg(CaseAggregator(cases).total().alias("cases"))


def count_by_outcome(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count cases grouped by the `by` columns and outcome."""
    return aggregate_case_counts(cases, by).select(
        *by, decode_outcome().alias(OUTCOME), "cases"
    )


def rate_aggregates(aggregator: CaseAggregator) -> list[Column]:
    """Build the `cases`, `positives` and `positive_rate` aggregate expressions."""
    return [
        aggregator.total().alias("cases"),
        aggregator.positives().alias("positives"),
        aggregator.share("label = 1").alias("positive_rate"),
    ]


def prevalence_aggregates(aggregator: CaseAggregator) -> list[Column]:
    """Build `avg_<symptom>` aggregates for each symptom's prevalence among positive cases."""
    return alias_columns(
        {
            f"avg_{name}": aggregator.share(f"{name} = 1", "label = 1")
            for name in SYMPTOMS
        }
    )


def summary_aggregates(aggregator: CaseAggregator) -> list[Column]:
    """Build the aggregate expressions that summarise the standard insights in a single row."""
    columns = [
        aggregator.total().alias("total"),
        aggregator.positives().alias("positives"),
        aggregator.negatives().alias("negatives"),
        *prevalence_aggregates(aggregator),
    ]
    for group, condition in RISK_GROUPS.items():
        columns.append(aggregator.positives(condition).alias(f"{group}_positives"))
        columns.append(aggregator.negatives(condition).alias(f"{group}_negatives"))
    return columns


def compute_positive_rates(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `cases`, `positives` and `positive_rate` grouped by the `by` columns."""
    return cases.groupBy(*by).agg(*rate_aggregates(CaseAggregator(cases)))


def symptom_prevalence(cases: DataFrame) -> DataFrame:
    """Return one row with each symptom's prevalence among positives, or nulls if there are none."""
    positives = cases.filter("label = 1")
    return positives.agg(*prevalence_aggregates(CaseAggregator(positives)))


def build_standard_insights(counts: DataFrame) -> dict[str, DataFrame]:
    """Build the five standard tables, keyed by name. Pass materialized counts to avoid rescans."""
    return {
        "total": total_cases(counts),
        "outcome_counts": count_by_outcome(counts),
        "symptom_prevalence": symptom_prevalence(counts),
        "age_by_outcome": count_by_outcome(counts, ["age_60_above"]),
        "contact_by_outcome": count_by_outcome(counts, ["known_contact"]),
    }


def insight_report(cases: DataFrame) -> DataFrame:
    """Return the five standard insights as rows of (insight, item, outcome, cases, prevalence).

    The total and the five symptom rows are always included; other rows only if they have cases.
    """
    conditions = {("total", "all", "all"): "true"}
    for outcome, label in OUTCOME_CODES.items():
        conditions["outcome", "all", outcome] = f"label = {label}"
        for insight, feature in (("age", "age_60_above"), ("contact", "known_contact")):
            for code in range(FEATURE_CARDINALITIES[feature]):
                conditions[insight, str(code), outcome] = (
                    f"label = {label} AND {feature} = {code}"
                )
    for symptom in SYMPTOMS:
        conditions["symptom", symptom, "positive"] = f"label = 1 AND {symptom} = 1"

    aggregator = CaseAggregator(cases)
    report_rows = explode_rows(
        {
            "insight": insight,
            "item": item,
            "outcome": outcome,
            "cases": aggregator.where(condition),
        }
        for (insight, item, outcome), condition in conditions.items()
    )
    prevalence = F.when(
        F.col("insight") == "symptom", F.try_divide("cases", "positives")
    )
    return (
        cases.agg(report_rows, aggregator.positives().alias("positives"))
        .withColumn("prevalence", prevalence)
        .drop("positives")
        .filter("cases > 0 OR insight IN ('total', 'symptom')")
    )


def symptom_ranking(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank the five symptoms by frequency among positive cases, breaking ties by name.

    If `by` is given, symptoms are ranked within each group that has positive cases.
    """
    positives = cases.filter("label = 1")
    aggregator = CaseAggregator(positives)
    wide_counts = positives.groupBy(*by).agg(
        aggregator.total().alias("positives"),
        *alias_columns({name: aggregator.sum(name) for name in SYMPTOMS}),
    )
    rank_window = Window.partitionBy(*by).orderBy(F.desc("positives_with"), "symptom")
    return wide_counts.unpivot(
        [*by, "positives"], None, "symptom", "positives_with"
    ).select(
        *by,
        "symptom",
        "positives_with",
        F.try_divide("positives_with", "positives").alias("prevalence"),
        F.row_number().over(rank_window).alias("place"),
    )


def contact_lift(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each exposure's positive rate and its `lift` over cases with no known exposure.

    The 70% threshold is checked on integer counts, so floating-point rounding can never flag a
    lift of exactly 1.7.
    """
    baseline = F.when(
        F.expr(f"known_contact = {NO_EXPOSURE} AND positives > 0"),
        F.struct("cases", "positives", "positive_rate"),
    )
    observed = exact_product(f"positives * {LIFT_THRESHOLD.denominator}", "base.cases")
    threshold = exact_product(f"cases * {LIFT_THRESHOLD.numerator}", "base.positives")
    return (
        compute_positive_rates(cases, [*by, "known_contact"])
        .withColumn("base", F.max(baseline).over(Window.partitionBy(*by)))
        .withColumn("lift", F.expr("positive_rate / base.positive_rate"))
        .withColumn("over_70_percent", observed > threshold)
        .drop("base")
    )


def indicator_strength(cases: DataFrame) -> DataFrame:
    """Compute each binary indicator's contingency table, risk ratio, odds ratio and chi-square."""
    aggregator = CaseAggregator(cases)
    indicator_counts = explode_rows(
        {
            "indicator": name,
            "with_positive": aggregator.positives(condition),
            "with_negative": aggregator.negatives(condition),
        }
        for name, condition in INDICATORS.items()
    )
    totals = alias_columns(
        {"positives": aggregator.positives(), "negatives": aggregator.negatives()}
    )
    contingency_table = cases.agg(indicator_counts, *totals).selectExpr(
        "indicator",
        "with_positive",
        "with_negative",
        "positives - with_positive AS without_positive",
        "negatives - with_negative AS without_negative",
    )
    a, b, c, d = contingency_table.columns[1:]
    rate_with, rate_without = (
        F.expr(f"try_divide({x}, {x} + {y})") for x, y in ((a, b), (c, d))
    )
    return contingency_table.withColumns(
        {
            "risk_ratio": F.try_divide(rate_with, rate_without),
            "odds_ratio": F.expr(f"try_divide(double({a}) * {d}, double({b}) * {c})"),
            "chi_square": chi_square(a, b, c, d),
        }
    )


def symptom_combination_rates(cases: DataFrame) -> DataFrame:
    """Rank observed symptom combinations by positive rate and add their share of all positives."""
    total_positives = F.sum("positives").over(Window.partitionBy())
    return compute_positive_rates(cases, SYMPTOMS).withColumns(
        {
            "share_of_positives": F.try_divide("positives", total_positives),
            "place": F.rank().over(Window.orderBy(F.desc("positive_rate"))),
        }
    )


def segment_totals(cases: DataFrame) -> DataFrame:
    """Compute counts, positive rate and prevalence by age, sex and exposure; null marks a subtotal.

    The cube expands each input row into eight, so the cases are pre-aggregated first.
    """
    counts = aggregate_case_counts(cases)
    aggregator = CaseAggregator(counts)
    return counts.cube(*SEGMENT_COLUMNS).agg(
        *rate_aggregates(aggregator), *prevalence_aggregates(aggregator)
    )
