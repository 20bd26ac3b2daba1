"""Stratified sharding that interleaves sources so each shard has the corpus's source distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swabwise.llm.ranks import with_group_rank, compute_slice_offsets
from swabwise.llm.rows import nest_columns, unnest_columns, uniform_hash
from swabwise.llm.staging import get_shuffle_partitions, materialize

_SLICES_PER_PARTITION = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 42,
    shuffle_by: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add each row's zero-based `shard` and its contiguous, zero-based `slot` within that shard.

    Rows are ranked within each source by a seeded hash of `shuffle_by`. A global sort on rank divided
    by source size interleaves the sources evenly, and the result is split into shards whose row
    counts differ by at most one. Both sorts run in slices, so no task has to hold an entire source
    or shard, and the result is independent of input partitioning.

    A null source is its own stratum, and null IDs and texts are hashed like any other value. Rows
    that tie on `shuffle_by`, such as duplicates, get distinct, widely separated slots. Some shards
    are empty if there are fewer rows than shards, and empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    draw = uniform_hash(F.lit(seed), *shuffle_by)
    nested_df = nest_columns(
        docs,
        stratum=F.xxhash64(F.lit(seed), "source"),
        draw=draw,
        slice=F.floor(draw * num_slices),
    )
    source_offsets_df = materialize(
        compute_slice_offsets(nested_df, ["stratum"]), "source-slices"
    )
    ranked_df = with_group_rank(nested_df, source_offsets_df, ["stratum"], ["draw"])

    # Generate ranks from the slice counts to get the second sort's offsets without rescanning the input.
    offset = F.col("rows_before")
    size = F.col("slice_rows")
    all_ranks_df = source_offsets_df.repartition("stratum", "slice").withColumn(
        "rank", F.explode(F.sequence(offset, offset + size - 1))
    )
    fraction = _fractional_rank(num_shards)
    sort_cols = [
        fraction.alias("fraction"),
        F.floor(fraction * num_slices).alias("slice"),
    ]
    corpus_offsets_df = materialize(
        compute_slice_offsets(all_ranks_df.select(*sort_cols), []), "corpus-slices"
    )
    interleaved_df = with_group_rank(
        ranked_df.select("row", "stratum", *sort_cols),
        corpus_offsets_df,
        [],
        ["fraction", "stratum"],
    )

    rank = F.col("rank")
    total_rows = F.col("group_rows")
    shard = _integer_divide(rank * num_shards, total_rows)
    slot = rank - _integer_divide(
        shard * total_rows + num_shards - 1, F.lit(num_shards)
    )
    return unnest_columns(interleaved_df, shard=shard.cast("int"), slot=slot)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard` with each file sorted by `slot`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _fractional_rank(num_buckets: int) -> Column:
    """Return a row's relative position within its source, between 0 and 1.

    Ranks are distributed round-robin over `num_buckets` buckets, which are then concatenated to spread
    out duplicate rows. A seeded offset per source keeps tiny sources from clustering at one position.
    """
    rank = F.col("rank")
    size = F.col("group_rows")
    num_buckets = F.lit(num_buckets)
    bucket = rank % num_buckets
    position = (
        bucket * _integer_divide(size, num_buckets)
        + F.least(bucket, size % num_buckets)
        + _integer_divide(rank, num_buckets)
    )
    return (position + uniform_hash("stratum")) / size


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
