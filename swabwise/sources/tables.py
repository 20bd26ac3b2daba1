"""Parquet tables, always read with a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from swabwise.schema import TABLE_SCHEMAS

# By default Spark silently skips files that are more than a week older than the latest one.
# Micro-batches are capped at 1 TiB so that a failure reprocesses only part of a backlog.
STREAM_SOURCE_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxFileAge": "36500d",
    "maxBytesPerTrigger": str(2**40),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at `path` with the schema of table `name`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`."""
    return read_table_at(spark, table_path(data_dir, name), name)


def stream_table(spark: SparkSession, inbox: str, name: str) -> DataFrame:
    """Stream Parquet files arriving anywhere under `inbox` with the schema of table `name`."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**STREAM_SOURCE_OPTIONS)
        .parquet(inbox)
    )


def write_and_reload(folder: str, df: DataFrame, name: str = "rows") -> DataFrame:
    """Materialize `df` as a new Parquet table in `folder` and read it back."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
