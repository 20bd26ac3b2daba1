"""Feature engineering queries: correlations, feature selection, splits and class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swabwise.jobs import preparation
from swabwise.models import inputs
from swabwise.operators import correlation, feature_selection, splits
from swabwise.plans.inputs import load_encoded_cases
from swabwise.schema import FEATURES
from swabwise.sources.folders import create_work_folder
from swabwise.sources.split_files import FINAL_TEST, TRAIN_VAL, read_split_part
from swabwise.sources.tables import table_path
from swabwise.sources.versions import require_current_version, read_current


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the eight features and the label."""
    return correlation.correlation_matrix(load_encoded_cases(spark, data_dir))


def train_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix on the `split_three_way` training set to avoid leakage."""
    return correlation.correlation_matrix(_load_training_cases(spark, data_dir))


def train_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by correlation with the label on the `split_three_way` training set."""
    ranked = correlation.ranked_label_correlations(
        _load_training_cases(spark, data_dir)
    )
    return ranked.withColumnRenamed("cases", "train_cases")


def site_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature-label correlations per site to check consistency across sites."""
    return correlation.compute_label_correlations(
        load_encoded_cases(spark, data_dir), by=["site_id"]
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cases without weakly correlated features and return the screening results."""
    output_dir = create_work_folder(spark, "select_features")
    preparation.select_features(spark, table_path(data_dir, "case_records"), output_dir)
    return read_current(spark, output_dir, "screening")


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination, dropping the least useful feature at each step."""
    return feature_selection.run_backward_elimination(
        load_encoded_cases(spark, data_dir)
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cases to a reproducible random 80/20 split."""
    return splits.random_split(_load_labels(spark, data_dir))


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cases to an exact 80/20 split stratified by label."""
    return splits.exact_split(_load_labels(spark, data_dir), splits.HOLDOUT)


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cases to an exact 60/20/20 train/validation/test split stratified by label."""
    return splits.exact_split(_load_labels(spark, data_dir), splits.TRAIN_VAL_TEST)


def split_holdout_then_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a stratified 20% for test, then an unstratified 20% of the rest for validation."""
    return splits.exact_split(
        _load_labels(spark, data_dir), splits.HOLDOUT_THEN_UNSTRATIFIED
    )


def write_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified 80/20 split as CSV, read it back and count cases by features and label."""
    split_dir = create_work_folder(spark, "write_split_files")
    preparation.write_split_files(
        spark, table_path(data_dir, "case_records"), split_dir
    )
    version = require_current_version(spark, split_dir)
    parts = (TRAIN_VAL, FINAL_TEST)
    train_val, final_test = (
        read_split_part(spark, version, part).withColumn("part", F.lit(part))
        for part in parts
    )
    return (
        train_val.unionByName(final_test)
        .groupBy(*FEATURES, "label")
        .agg(
            F.count("*").alias("cases"),
            *[
                F.count_if(F.col("part") == part).alias(f"{part}_cases")
                for part in parts
            ],
        )
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights, giving both labels the same total weight."""
    return inputs.compute_class_weights(
        load_encoded_cases(spark, data_dir, features=())
    )


def weighted_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's feature vector, label and balanced class weight."""
    vectors = inputs.with_feature_vectors(load_encoded_cases(spark, data_dir))
    return inputs.with_class_weights(vectors).select(
        "case_id", "features", "label", "weight"
    )


def _load_training_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    split = splits.exact_split(
        load_encoded_cases(spark, data_dir), splits.TRAIN_VAL_TEST
    )
    return splits.part(split, splits.TRAIN)


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_encoded_cases(spark, data_dir, features=()).select("case_id", "label")
