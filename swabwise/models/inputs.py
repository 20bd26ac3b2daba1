"""Model inputs: feature vectors, class weights and the grid of all feature profiles."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swabwise.functions.coding import FEATURE_CARDINALITIES
from swabwise.operators.tally import aggregate_case_counts
from swabwise.schema import FEATURES, columns_to_ddl
from swabwise.sources.small_frames import from_rows


def build_profile_grid(features: Sequence[str]) -> np.ndarray:
    """Return all profiles as rows of feature codes, with the last feature varying fastest."""
    cardinalities = [FEATURE_CARDINALITIES[feature] for feature in features]
    return np.indices(cardinalities, dtype=np.int32).reshape(len(cardinalities), -1).T


def generate_all_profiles(
    spark: SparkSession, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row for every possible combination of feature codes."""
    return from_rows(
        spark, build_profile_grid(features).tolist(), columns_to_ddl(features, "int")
    )


def with_feature_vectors(
    cases_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a `features` column holding the codes as an array of doubles, in the given order."""
    return cases_df.withColumn("features", F.array(*features).cast("array<double>"))


def compute_class_weights(cases_df: DataFrame) -> DataFrame:
    """Return (label, cases, weight) with equal total weight per class and a mean case weight of 1."""
    global_window = Window.partitionBy()
    weight = F.sum("cases").over(global_window) / (
        F.count("*").over(global_window) * F.col("cases")
    )
    return aggregate_case_counts(cases_df, features=()).withColumn("weight", weight)


def with_class_weights(cases_df: DataFrame) -> DataFrame:
    """Add each row's class `weight`. The broadcast side has at most two rows."""
    return cases_df.join(
        F.broadcast(compute_class_weights(cases_df).drop("cases")), "label"
    )
