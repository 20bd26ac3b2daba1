"""Versioned model storage. Each version directory holds a forest or a network.

Each model is stored with its training case count and its risk table, which is all that a stream
or a web form needs to serve predictions.
"""

from pyspark.sql import DataFrame, SparkSession

from swabwise.models.forest import Forest
from swabwise.models.network import Network
from swabwise.models.untrained import Untrained
from swabwise.parallel import run_concurrently
from swabwise.sources import folders
from swabwise.sources.versions import (
    require_current_version,
    find_current_version,
    new_version,
    write_tables,
)

Model = Forest | Network | Untrained

_ARTIFACT_NAMES = {
    Forest: "forest",
    Network: "network.json",
    Untrained: "untrained.json",
}


class UntrainedModelError(ValueError):
    """Raised when an operation requires a trained model but the model had no training cases."""


def publish_model(
    spark: SparkSession, model: Model, model_dir: str, **tables: DataFrame
) -> None:
    """Publish a model and any derived tables as the current version of `model_dir`.

    `risk_table` is computed unless provided. Trying to replace a trained model with an untrained
    one raises `UntrainedModelError` and leaves the directory unchanged.
    """
    if not model.training_cases:
        current_version = find_current_version(spark, model_dir)
        if current_version and load_training_case_count(spark, current_version):
            raise UntrainedModelError(
                f"there were no training cases, so {current_version} stays current"
            )
    if "risk_table" not in tables:
        tables["risk_table"] = model.risk_table(spark)
    with new_version(spark, model_dir) as version_dir:
        folders.write_text(
            spark, f"{version_dir}/training_cases", str(model.training_cases)
        )
        run_concurrently(
            spark,
            lambda: model.save(spark, f"{version_dir}/{_ARTIFACT_NAMES[type(model)]}"),
            lambda: write_tables(spark, version_dir, tables),
        )


def load_model(spark: SparkSession, model_dir: str) -> Model:
    """Load the current model from `model_dir`."""
    version_dir = require_current_version(spark, model_dir)
    for model_class, artifact_name in _ARTIFACT_NAMES.items():
        if folders.exists(spark, f"{version_dir}/{artifact_name}"):
            return model_class.load(spark, f"{version_dir}/{artifact_name}")
    raise FileNotFoundError(f"{version_dir} holds no model")


def load_risk_table(spark: SparkSession, version_dir: str) -> DataFrame:
    """Load the risk table of a model version."""
    return spark.read.parquet(f"{version_dir}/risk_table")


def load_training_case_count(spark: SparkSession, version_dir: str) -> int:
    """Load the number of cases that a model version was trained on."""
    return int(folders.read_text(spark, f"{version_dir}/training_cases"))
