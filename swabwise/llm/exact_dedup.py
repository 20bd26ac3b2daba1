"""Exact deduplication that avoids shuffling duplicates of the most frequent texts.

A Misra-Gries summary finds candidate hot digests. An exact count verifies them and selects the
`doc_id` to keep for each. The result is broadcast so that their duplicates can be dropped map-side.
The remaining rows are deduplicated in a regular shuffle, which no longer has hot keys.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swabwise.llm.rows import nest_columns, unnest_columns
from swabwise.llm.staging import get_shuffle_partitions, materialize

_MIN_COUNTERS = 1024
_SUMMARY_SCHEMA = pa.schema([("digest", pa.binary()), ("count", pa.int64())])


def find_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are compared by the SHA-256 of the full text after ASCII lowercasing, with null treated as
    empty. Each duplicate group keeps exactly one row, even if that row is itself repeated: the one
    with the largest `doc_id`, with null ranking lowest. Empty input returns no rows.

    The Misra-Gries summary has `counters` entries, by default two per shuffle partition and at
    least 1,024. This bounds the broadcast size and ensures that no text left to the shuffle makes
    up more than 1 / `counters` of all rows. It does not affect the result.
    """
    digests = _stage_digests(docs)
    flagged = _flag_duplicates(digests, aggregate_hot_digests(digests, counters))
    sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return flagged.select("doc_id", "keep_id", "group_size", "kept", sha256)


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, unchanged."""
    hot_digests = aggregate_hot_digests(_stage_digests(docs), counters)
    return unnest_columns(
        _flag_duplicates(nest_columns(docs, **_build_dedup_keys()), hot_digests).where(
            "kept"
        )
    )


def aggregate_hot_digests(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return exact `keep_id` and `group_size` for up to `counters` digests, including all hot ones."""
    counters = counters or max(
        _MIN_COUNTERS, 2 * get_shuffle_partitions(digests.sparkSession)
    )
    summaries = digests.select("digest").mapInArrow(
        lambda batches: misra_gries(batches, counters), "digest binary, count long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    candidates = (
        merged.orderBy(F.desc("count"), "digest").limit(counters).select("digest")
    )
    verified = (
        digests.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(verified.where(F.col("group_size") > 1), "frequent-texts")


def misra_gries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield counts for up to `counters` digests, each undercounted by at most rows / (counters + 1).

    When a batch overflows the summary, the (counters + 1)-th largest count is subtracted from all
    counts. Partition summaries can be summed, and the same bound then holds over all their rows.
    """
    summary = _SUMMARY_SCHEMA.empty_table()
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=_SUMMARY_SCHEMA
        )
        groups = pa.concat_tables([summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        totals = groups.aggregate([("count", "sum")])
        counts = totals["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], counts], schema=_SUMMARY_SCHEMA).filter(
            counts > 0
        )
    yield from summary.to_batches()


def _build_dedup_keys() -> dict[str, Column]:
    """Return the digest column and the columns that rank rows within a duplicate group."""

    @F.arrow_udf("binary")
    def compute_digests(texts: pa.Array) -> pa.Array:
        normalized = pc.ascii_lower(texts.fill_null(""))
        return pa.array(
            [hashlib.sha256(text.as_buffer()).digest() for text in normalized],
            pa.binary(),
        )

    return {
        "doc_id": F.col("doc_id"),
        "spelling": F.xxhash64("text"),
        "digest": compute_digests("text"),
    }


def _stage_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        nest_columns(docs, **_build_dedup_keys()).drop("row"), "text-digests"
    )


def _flag_duplicates(keyed_docs: DataFrame, hot_digests: DataFrame) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`.

    Rows that match a hot digest's `keep_id` are still shuffled, as they may be repeated.
    """
    joined = keyed_docs.join(F.broadcast(hot_digests), "digest", "left")
    is_hot_duplicate = F.col("group_size").isNotNull() & ~F.col("doc_id").eqNullSafe(
        F.col("keep_id")
    )
    rank_window = Window.partitionBy("digest").orderBy(
        F.desc_nulls_last("doc_id"), "spelling"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = joined.where(~is_hot_duplicate).withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": F.coalesce("group_size", F.count("*").over(group_window)),
            "kept": F.row_number().over(rank_window) == 1,
        }
    )
    return ranked.unionByName(
        joined.where(is_hot_duplicate).withColumn("kept", F.lit(False))
    )
