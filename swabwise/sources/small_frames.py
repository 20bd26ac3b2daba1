"""Small DataFrames embedded in the query plan as local relations, so they need no scan."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swabwise.sources.folders import create_work_folder
from swabwise.sources.tables import write_and_reload

MAX_LOCAL_ROWS = 100_000


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows. Reading it starts no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def materialize(df: DataFrame, max_local_rows: int = MAX_LOCAL_ROWS) -> DataFrame:
    """Eagerly compute a small aggregate so that reusing it does not rescan its input.

    Results of up to `max_local_rows` rows become a single-partition local relation, so further
    aggregation needs no shuffle. Larger results are written to the shared checkpoint folder and
    stay distributed. In both cases the result survives executor loss.
    """
    spark = df.sparkSession
    head = df.limit(max_local_rows + 1).toArrow()
    if head.num_rows <= max_local_rows:
        return spark.createDataFrame(head.combine_chunks(), df.schema).coalesce(1)
    return write_and_reload(create_work_folder(spark, "pinned"), df)
