"""Pre-aggregated case counts: one row per combination of encoded values, with a count in `cases`.

The eight encoded features have 384 combinations, so grouping by features and label yields at most
768 rows regardless of input size, and loses no information that an insight or a model could use.
The counts are built in one scan. Partial aggregation limits each task's shuffle output to those 768
rows, so frequent combinations cause no skew.

Counting operators accept encoded cases or pre-aggregated counts, and give the same result for both.
"""

from collections.abc import Iterable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swabwise.schema import FEATURES
from swabwise.sources.small_frames import from_rows

ROWS_PER_PARTITION = 10_000_000
_MIN_ROWS_PER_CORE = 100_000


class CaseAggregator:
    """Builds aggregate expressions over encoded cases or pre-aggregated counts.

    Conditions are SQL expressions over the columns of `df`. When there are no cases, counts and
    sums are 0, and shares and means are null.
    """

    def __init__(self, df: DataFrame):
        self._weight = "cases" if "cases" in df.columns else "1"

    def sum(self, expr: str) -> Column:
        """Sum an integer SQL expression over all cases."""
        return F.expr(f"coalesce(sum(({expr}) * {self._weight}), 0)")

    def total(self) -> Column:
        """Count all cases."""
        return self.sum("1")

    def where(self, condition: str) -> Column:
        """Count the cases that match `condition`."""
        return self.sum(f"if({condition}, 1, 0)")

    def positives(self, condition: str = "true") -> Column:
        """Count the positive cases that match `condition`."""
        return self.where(f"label = 1 AND ({condition})")

    def negatives(self, condition: str = "true") -> Column:
        """Count the negative cases that match `condition`."""
        return self.where(f"label = 0 AND ({condition})")

    def share(self, condition: str, among: str = "true") -> Column:
        """Compute the fraction of cases matching `among` that also match `condition`."""
        return F.try_divide(
            self.where(f"({among}) AND ({condition})"), self.where(among)
        )

    def mean(self, column: Column) -> Column:
        """Compute the mean of a column over all cases."""
        return F.try_divide(F.sum(column * F.expr(self._weight)), self.total())


def aggregate_case_counts(
    cases: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Count the cases for each combination of the `by` columns, the features and the label."""
    return cases.groupBy(*by, *features, "label").agg(
        CaseAggregator(cases).total().alias("cases")
    )


def count_cases(cases: DataFrame) -> int:
    """Return the total case count from encoded cases or pre-aggregated counts."""
    return cases.agg(CaseAggregator(cases).total()).first()[0]


def with_empty_groups(counts: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Append a zero-count row for each value, so that grouping by `column` includes them all."""
    zero_rows = [
        [value if name == column else 0 for name in counts.columns] for value in values
    ]
    return counts.unionByName(from_rows(counts.sparkSession, zero_rows, counts.schema))


def expand_counts(
    counts: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION, seed: int = 42
) -> DataFrame:
    """Expand materialized counts into one row per case, in a seeded random order.

    Each count is distributed evenly across partitions before it is exploded. Every partition thus
    has a similar distribution, frequent combinations are generated by all tasks, and the expanded
    rows are never shuffled across the network.
    """
    keys = [column for column in counts.columns if column != "cases"]
    total = count_cases(counts)
    num_cores = counts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(total / rows_per_partition),
        min(num_cores, total // _MIN_ROWS_PER_CORE + 1),
    )
    # Offset each count's remainder by a key hash, so no partition gets all the rare combinations.
    repeat_count_sql = f"int((cases + pmod(bigint(piece) + hash({', '.join(keys)}), {num_partitions})) DIV {num_partitions})"
    return (
        counts.selectExpr("*", f"explode(sequence(0, {num_partitions - 1})) AS piece")
        .repartitionById(num_partitions, "piece")
        .selectExpr(*keys, "piece", f"posexplode(array_repeat(0, {repeat_count_sql}))")
        .sortWithinPartitions(F.xxhash64(F.lit(seed), *keys, "piece", "pos"))
        .select(*keys)
    )
