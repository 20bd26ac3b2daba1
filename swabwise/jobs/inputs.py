"""Read and encode cases from the register or from raw CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swabwise.operators.encode import encode_cases
from swabwise.schema import FEATURES
from swabwise.sources.case_files import Layout, read_case_files
from swabwise.sources.tables import read_table_at


def read_registered_cases(
    spark: SparkSession, register_dir: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read and encode cases from a register."""
    return encode_cases(read_table_at(spark, register_dir, "case_records"), features)


def delivered_cases(
    spark: SparkSession, case_dir: str, layout: Layout = Layout.LINES
) -> DataFrame:
    """Read and encode cases from raw CSV files."""
    return encode_cases(read_case_files(spark, case_dir, layout))
