"""CSV storage for the train/validation and final test splits of encoded cases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swabwise.parallel import map_concurrently
from swabwise.schema import FEATURES, columns_to_ddl
from swabwise.sources.versions import new_version

TRAIN_VAL = "train_val"
FINAL_TEST = "final_test"


def write_split_pair(
    train_val: DataFrame,
    final_test: DataFrame,
    folder: str,
    features: Sequence[str] = FEATURES,
) -> None:
    """Atomically replace both splits by writing a new version of `folder`.

    The files contain a header, the encoded features and the label, but no ID. Both splits are
    committed together, so one run's test set is never paired with another run's training set.
    """
    spark = train_val.sparkSession
    splits = {TRAIN_VAL: train_val, FINAL_TEST: final_test}
    with new_version(spark, folder) as version:

        def write_split(split: str) -> None:
            splits[split].select(*features, "label").write.csv(
                f"{version}/{split}", header=True
            )

        map_concurrently(spark, write_split, splits)


def read_split_part(
    spark: SparkSession, version: str, split: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read one split as integer columns, failing on a header mismatch or a malformed row."""
    return spark.read.csv(
        f"{version}/{split}",
        schema=columns_to_ddl([*features, "label"], "int"),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
