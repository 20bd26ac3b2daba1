"""Input loaders shared across queries."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from swabwise.jobs.inputs import read_registered_cases
from swabwise.schema import FEATURES
from swabwise.sources.case_files import export_lines
from swabwise.sources.folders import staging_folder
from swabwise.sources.tables import read_table, table_path


def load_encoded_cases(
    spark: SparkSession, data_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Load encoded cases from the `case_records` table in `data_dir`."""
    return read_registered_cases(spark, table_path(data_dir, "case_records"), features)


@contextmanager
def delivered_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Export the archived lines as CSV files and yield their folder, which is deleted on exit."""
    with staging_folder(spark, "delivered") as folder:
        export_lines(read_table(spark, data_dir, "case_file_lines"), f"{folder}/files")
        yield f"{folder}/files"
