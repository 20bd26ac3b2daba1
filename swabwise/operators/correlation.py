"""Pearson correlations between encoded columns, computed from integer sums in a single scan.

The sums are exact, so results do not depend on partitioning and independent columns give exactly
zero. A constant column gives null, whereas Spark's built-in `corr` fails in ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swabwise.functions.columns import unpivot_columns, alias_columns, explode_rows
from swabwise.functions.stats import pearson
from swabwise.operators.tally import (
    CaseAggregator,
    aggregate_case_counts,
    with_empty_groups,
)
from swabwise.schema import FEATURES


def correlation_matrix(
    cases: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return (column_a, column_b, correlation) for every ordered pair of the features and label.

    Cases are aggregated before columns are paired. For empty input, all correlations are null.
    """
    columns = [*features, "label"]
    column_pairs = (
        with_empty_groups(aggregate_case_counts(cases, features), "label", [0])
        .select("*", unpivot_columns(columns).alias("column_a", "x"))
        .select("*", unpivot_columns(columns).alias("column_b", "y"))
    )
    aggregator = CaseAggregator(column_pairs)
    terms = {"n": "1", "x": "x", "y": "y", "xx": "x * x", "yy": "y * y", "xy": "x * y"}
    return (
        column_pairs.groupBy("column_a", "column_b")
        .agg(
            *alias_columns({name: aggregator.sum(term) for name, term in terms.items()})
        )
        .select("column_a", "column_b", pearson(*terms).alias("correlation"))
    )


def compute_label_correlations(
    cases: DataFrame, columns: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Correlate each column with the label, giving (feature, cases, correlation) per `by` group."""
    aggregator = CaseAggregator(cases)
    sums = explode_rows(
        {
            "feature": column,
            "x": aggregator.sum(column),
            "xx": aggregator.sum(f"{column} * {column}"),
            "xy": aggregator.sum(f"{column} * label"),
        }
        for column in columns
    )
    # The label is 0 or 1, so its sum and its sum of squares are both the number of positives.
    correlation = pearson("cases", "x", "positives", "xx", "positives", "xy")
    return (
        cases.groupBy(*by)
        .agg(
            aggregator.total().alias("cases"),
            aggregator.positives().alias("positives"),
            sums,
        )
        .select(*by, "feature", "cases", correlation.alias("correlation"))
    )


def ranked_label_correlations(cases: DataFrame) -> DataFrame:
    """Rank the features and the label itself by descending correlation with the label."""
    rank_window = Window.orderBy(F.desc_nulls_last("correlation"), "column_name")
    return (
        compute_label_correlations(cases, [*FEATURES, "label"])
        .withColumnRenamed("feature", "column_name")
        .withColumn("place", F.row_number().over(rank_window))
    )
