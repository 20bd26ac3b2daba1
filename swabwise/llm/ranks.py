"""Exact distributed ranking within arbitrarily large groups.

The caller range-partitions each group into a bounded number of ascending slices, which are sorted
in parallel. A row's rank is its position in its slice plus the row count of all preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_slice_offsets(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each slice's size (`slice_rows`), offset (`rows_before`) and group size (`group_rows`)."""
    group_window = Window.partitionBy(*group_cols)
    slice_size = F.col("slice_rows")
    sizes_df = df.groupBy(*group_cols, "slice").agg(F.count("*").alias("slice_rows"))
    return sizes_df.withColumns(
        {
            "rows_before": F.sum(slice_size).over(group_window.orderBy("slice"))
            - slice_size,
            "group_rows": F.sum(slice_size).over(group_window),
        }
    )


def with_group_rank(
    df: DataFrame,
    offsets_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
) -> DataFrame:
    """Add each row's zero-based `rank` within its group and `group_rows`, and drop `slice`."""
    slice_keys = [*group_cols, "slice"]
    row_number = F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy(*order_cols)
    )
    return (
        df.join(offsets_df, slice_keys)
        .withColumn("rank", F.col("rows_before") + row_number - 1)
        .drop("slice", "slice_rows", "rows_before")
    )
