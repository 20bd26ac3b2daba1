"""Queries that run an end-to-end study on the delivered files and return its main table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swabwise.jobs import forest_studies, network_studies
from swabwise.plans.inputs import delivered_files
from swabwise.sources.case_files import Layout
from swabwise.sources.folders import create_work_folder
from swabwise.sources.tables import table_path
from swabwise.sources.versions import read_current


def forest_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main study and return one row of insights, test accuracy and scored request count."""
    output_dir = _run_with_requests(spark, data_dir, forest_studies.forest_study)
    scored_count = read_current(spark, output_dir, "answers").agg(F.count("*")).scalar()
    return read_current(spark, output_dir, "summary").withColumn(
        "requests_scored", scored_count
    )


def shallow_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the depth-5 random forest study and return a short verdict for each request."""
    output_dir = _run_with_requests(
        spark, data_dir, forest_studies.shallow_forest_study
    )
    return read_current(spark, output_dir, "answers")


def balanced_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the class-balanced forest study and return its train, validation and test metrics."""
    output_dir = _run_with_requests(
        spark, data_dir, forest_studies.balanced_forest_study
    )
    return read_current(spark, output_dir, "evaluation").drop(
        "false_positives", "false_negatives"
    )


def net_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the neural network study and return accuracy and loss per epoch and on the test set."""
    output_dir = create_work_folder(spark, "network_study")
    with delivered_files(spark, data_dir) as case_dir:
        network_studies.network_study(spark, case_dir, output_dir, Layout.RESTORED)
    history = read_current(spark, output_dir, "history")
    return history.unionByName(read_current(spark, output_dir, "test_scores")).drop(
        "correct"
    )


def reduced_net_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the neural network study without the `sex` feature and return the scored requests."""
    output_dir = _run_with_requests(
        spark, data_dir, network_studies.reduced_network_study
    )
    return read_current(spark, output_dir, "answers")


def _run_with_requests(
    spark: SparkSession, data_dir: str, study: Callable[..., None]
) -> str:
    output_dir = create_work_folder(spark, study.__name__)
    request_dir = table_path(data_dir, "score_requests")
    with delivered_files(spark, data_dir) as case_dir:
        study(spark, case_dir, request_dir, output_dir, Layout.RESTORED)
    return output_dir
