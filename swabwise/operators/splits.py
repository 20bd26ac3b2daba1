"""Deterministic train, validation and test splits for cases that have a key.

Each row is assigned using a 64-bit hash of the seed and its key. Unlike `DataFrame.randomSplit`,
the assignment depends only on these hashes, never on row order, partitioning or task retries.
No split sorts or shuffles the rows. For cases without a key see `swabwise.operators.draws`.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate, groupby
from math import ceil
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
IS_TEST = f"split = '{TEST}'"


class SplitSpec(NamedTuple):
    """A named split that takes the fraction `share` of the still unassigned cases, rounded up."""

    name: str
    share: Fraction
    stratified: bool = True


# The remaining rows form the training split: 80%, 80%, 60% and 64% respectively.
HOLDOUT = (SplitSpec(TEST, Fraction(1, 5)),)
UNSTRATIFIED_VALIDATION = (SplitSpec(VALIDATION, Fraction(1, 5), stratified=False),)
TRAIN_VAL_TEST = (*HOLDOUT, SplitSpec(VALIDATION, Fraction(1, 4)))
HOLDOUT_THEN_UNSTRATIFIED = (*HOLDOUT, *UNSTRATIFIED_VALIDATION)

# Hashes are binned by their top 12 bits, and a bin is refined by 16 more bits at a time.
_BIN_SHIFTS = (52, 36, 20, 4, 0)


class _Bin(NamedTuple):
    low: int
    high: int
    rows: int


def part(cases: DataFrame, name: str) -> DataFrame:
    """Return the rows assigned to the split `name`."""
    return cases.filter(F.col("split") == name)


def random_split(
    cases: DataFrame,
    test_share: float = TEST_FRACTION,
    key: str = "case_id",
    seed: int = SEED,
) -> DataFrame:
    """Add `split`: each row is independently 'test' with probability `test_share`, else 'train'."""
    uniform = F.shiftrightunsigned(_seeded_hash(key, seed, "chance"), 11) / float(2**53)
    return cases.withColumn(
        "split", F.when(uniform < test_share, TEST).otherwise(TRAIN)
    )


def assign_folds(
    cases: DataFrame, num_folds: int, key: str = "case_id", seed: int = SEED
) -> DataFrame:
    """Add a `fold` index, uniformly distributed over [0, `num_folds`)."""
    return cases.withColumn(
        "fold", F.pmod(_seeded_hash(key, seed, "fold"), F.lit(num_folds)).cast("int")
    )


def exact_split(
    cases: DataFrame,
    cuts: Sequence[SplitSpec] = HOLDOUT,
    key: str = "case_id",
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column with exactly the split sizes specified by `cuts`.

    Each split takes the rows with the lowest hashes, per label if it is stratified. Its hash cutoff
    is computed eagerly, from histograms of bounded size over the key and label columns: two scans
    up to about 10^8 rows, three up to about 10^13. The returned DataFrame is a plain projection.
    Rows that share a key stay together, so sizes are exact only for a unique key.
    """
    split = F.lit(None).cast("string")
    for stratified, spec_group in groupby(cuts, key=lambda spec: spec.stratified):
        specs = list(spec_group)
        key_hash = _seeded_hash(key, seed, specs[0].name)
        stratum = F.col("label") if stratified else F.lit(0)
        unassigned = cases.filter(split.isNull()).select(
            stratum.alias("stratum"), key_hash.alias("ticket")
        )
        assignments = [
            F.when((stratum == value) & (key_hash <= cutoff), name)
            for name, value, cutoff in _find_hash_cutoffs(unassigned, specs)
        ]
        split = F.coalesce(split, *assignments)
    return cases.withColumn("split", F.coalesce(split, F.lit(TRAIN)))


def allocate_stratum_quotas(
    sizes: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate `fraction` of all rows, rounded up, across strata in proportion to their sizes.

    Uses the largest remainder method: quotas are rounded down, then the strata with the largest
    remainders each get one extra row.
    """
    total = sum(sizes.values())
    if total == 0:
        return dict(sizes)
    target_rows = ceil(total * fraction)
    quotas = {stratum: size * target_rows // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(sizes[stratum] * target_rows % total), stratum)
    )
    for stratum in by_remainder[: target_rows - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _seeded_hash(key: str, seed: int, namespace: str) -> Column:
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), F.col(key))


def _find_hash_cutoffs(
    hashes: DataFrame, specs: Sequence[SplitSpec]
) -> list[tuple[str, int, int]]:
    """Return (split name, stratum, inclusive hash cutoff) for consecutive splits in hash order."""
    bins = _build_hash_histogram(hashes, _BIN_SHIFTS[0])
    sizes = {
        stratum: sum(bin_.rows for bin_ in stratum_bins)
        for stratum, stratum_bins in bins.items()
    }
    remaining, cutoff_ranks = dict(sizes), []
    for spec in specs:
        for stratum, quota in allocate_stratum_quotas(remaining, spec.share).items():
            remaining[stratum] -= quota
            if quota:
                cutoff_ranks.append(
                    (spec.name, stratum, sizes[stratum] - remaining[stratum])
                )

    for shift in _BIN_SHIFTS[1:]:
        cutoff_bins = [
            (stratum, *_find_bin_at_rank(bins[stratum], rank))
            for _, stratum, rank in cutoff_ranks
        ]
        bins_to_refine = {
            (stratum, bin_) for stratum, bin_, is_exact in cutoff_bins if not is_exact
        }
        if not bins_to_refine:
            break
        bin_filters = [
            (F.col("stratum") == stratum) & F.col("ticket").between(bin_.low, bin_.high)
            for stratum, bin_ in bins_to_refine
        ]
        for stratum, refined_bins in _build_hash_histogram(
            hashes.filter(reduce(or_, bin_filters)), shift
        ).items():
            unchanged_bins = [
                bin_ for bin_ in bins[stratum] if (stratum, bin_) not in bins_to_refine
            ]
            bins[stratum] = sorted(unchanged_bins + refined_bins)
    return [
        (name, stratum, _find_bin_at_rank(bins[stratum], rank)[0].high)
        for name, stratum, rank in cutoff_ranks
    ]


def _build_hash_histogram(hashes: DataFrame, shift: int) -> dict[int, list[_Bin]]:
    """Return each stratum's non-empty bins in hash order, using a bin width of 2**shift."""
    histogram = hashes.groupBy("stratum", F.shiftright("ticket", shift)).agg(
        F.min("ticket").alias("low"),
        F.max("ticket").alias("high"),
        F.count("*").alias("rows"),
    )
    bins: dict[int, list[_Bin]] = {}
    for row in histogram.select("stratum", "low", "high", "rows").toArrow().to_pylist():
        bins.setdefault(row.pop("stratum"), []).append(_Bin(**row))
    return {stratum: sorted(stratum_bins) for stratum, stratum_bins in bins.items()}


def _find_bin_at_rank(bins: Sequence[_Bin], rank: int) -> tuple[_Bin, bool]:
    """Return the bin with the `rank`-th lowest hash, and whether that hash is the bin's maximum."""
    cumulative_counts = list(accumulate(bin_.rows for bin_ in bins))
    index = bisect_left(cumulative_counts, rank)
    return (
        bins[index],
        cumulative_counts[index] == rank or bins[index].low == bins[index].high,
    )
