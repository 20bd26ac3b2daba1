"""Map-side combine for streaming operators that have no partial aggregation.

A streaming `dropDuplicates` shuffles every input row by key, and adaptive query execution
cannot split a stateful partition.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

ROWS_PER_COMBINE = 500_000


def combine_duplicates(
    df: DataFrame, count_as: str, rows_per_combine: int = ROWS_PER_COMBINE
) -> DataFrame:
    """Collapse identical rows within each chunk of a partition into one row with a count.

    This uses no shuffle or state, so some duplicates remain; their counts sum to the total.
    """
    columns = df.columns

    def combine_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(batches).group_by(columns, use_threads=False)
        counts = groups.aggregate([([], "count_all")]).select([*columns, "count_all"])
        return counts.rename_columns([*columns, count_as]).to_batches()

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= rows_per_combine:
                yield from combine_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from combine_batches(buffer)

    schema = StructType([*df.schema, StructField(count_as, LongType())])
    return df.mapInArrow(combine_partition, schema)
