"""Random splits and bootstrap resampling on aggregated counts instead of individual cases.

Cases with the same codes and label are interchangeable, so sampling a count for each combination
has exactly the same distribution as sampling individual cases. It needs no extra scan and no row
key, which the source files lack. A task processes one group's counts: at most 768 rows.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType

from swabwise.operators import splits
from swabwise.operators.splits import (
    HOLDOUT,
    SEED,
    TEST,
    TEST_FRACTION,
    TRAIN,
    SplitSpec,
    allocate_stratum_quotas,
)
from swabwise.operators.tally import aggregate_case_counts, with_empty_groups
from swabwise.schema import FEATURES
from swabwise.sources.small_frames import materialize

# Pickle these modules by value so the library need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(splits)

_Sampler = Callable[[pd.DataFrame, np.random.Generator], dict[object, np.ndarray]]


def random_split_tally(
    counts: DataFrame,
    test_fraction: float = TEST_FRACTION,
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Split counts: a case's `split` is 'test' with probability `test_fraction`, else 'train'."""

    def sample(pdf: pd.DataFrame, rng: np.random.Generator) -> dict:
        sizes = pdf["cases"].to_numpy()
        test_sizes = rng.binomial(sizes, test_fraction)
        return {TRAIN: sizes - test_sizes, TEST: test_sizes}

    return _sample_per_group(counts, by, seed, "split", StringType(), sample)


def exact_split_tally(
    counts: DataFrame,
    split_specs: Sequence[SplitSpec] = HOLDOUT,
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Split each `by` group's counts into the exact sizes in `split_specs`, labelled by `split`."""

    def sample(pdf: pd.DataFrame, rng: np.random.Generator) -> dict:
        remaining, split_counts = pdf["cases"].to_numpy(), {}
        for spec in split_specs:
            strata = (
                pdf["label"].to_numpy() if spec.stratified else np.zeros_like(remaining)
            )
            sizes = {
                stratum: int(remaining[strata == stratum].sum())
                for stratum in np.unique(strata)
            }
            sampled = np.zeros_like(remaining)
            for stratum, quota in allocate_stratum_quotas(sizes, spec.share).items():
                sampled[strata == stratum] = sample_without_replacement(
                    remaining[strata == stratum], quota, rng
                )
            split_counts[spec.name], remaining = sampled, remaining - sampled
        return {TRAIN: remaining, **split_counts}

    return _sample_per_group(counts, by, seed, "split", StringType(), sample)


def pinned_split(
    cases: DataFrame,
    split_specs: Sequence[SplitSpec],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Eagerly materialize an exact split of the case counts. Every split appears, even if empty."""
    split_counts = exact_split_tally(
        aggregate_case_counts(cases, features), split_specs
    )
    return materialize(
        with_empty_groups(
            split_counts, "split", [TRAIN, *(spec.name for spec in split_specs)]
        )
    )


def bootstrap_counts(
    counts: DataFrame, resamples: int, by: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Bootstrap case counts: `resample` 0 is the original; 1 and up are full-size resamples."""

    def sample(pdf: pd.DataFrame, rng: np.random.Generator) -> dict:
        sizes = pdf["cases"].to_numpy()
        samples = rng.multinomial(sizes.sum(), sizes / sizes.sum(), size=resamples)
        return dict(enumerate([sizes, *samples]))

    return _sample_per_group(counts, by, seed, "resample", IntegerType(), sample)


def sample_without_replacement(
    sizes: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-category counts of a uniform sample of exactly `sample_size` cases.

    NumPy's hypergeometric samplers are limited to 10^9 cases. This takes a Bernoulli sample
    instead, then randomly adds or removes cases until the size is exact. Every iteration treats
    cases equally, so the sample is uniform, and shrinks the size error to about its square root.
    """
    sampled = np.zeros_like(sizes)
    while shortfall := sample_size - int(sampled.sum()):
        pool = sizes - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _sample_per_group(
    counts: DataFrame,
    by: Sequence[str],
    seed: int,
    output_column: str,
    data_type: DataType,
    sampler: _Sampler,
) -> DataFrame:
    """Replace each group's counts with the samples from `sampler`, keyed by `output_column`."""
    sort_columns = sorted(set(counts.columns) - {*by, "cases"})
    schema = StructType([*counts.schema, StructField(output_column, data_type)])

    def sample_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(sort_columns)
        samples = sampler(pdf, np.random.default_rng(seed))
        rows = pdf.iloc[np.tile(np.arange(len(pdf)), len(samples))].assign(
            cases=np.concatenate(list(samples.values())),
            **{output_column: np.repeat(list(samples), len(pdf))},
        )
        return rows[rows["cases"] > 0]

    return counts.groupBy(*by or [F.lit("all")]).applyInPandas(sample_group, schema)
