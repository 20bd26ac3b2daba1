"""Hot key detection and salting for skewed joins."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swabwise.sources.small_frames import from_rows

_CHUNKS_PER_PARTITION = 4
_MIN_CHUNK_ROWS = 32
_SALTS_PER_CHUNK = 2

# Tracking this many keys per chunk bounds the frequent-items sketch's error at a third of a chunk,
# so no key that fills a chunk is missed. Spark allows at most a million tracked keys.
_KEYS_TRACKED_PER_CHUNK = 8
_MAX_KEYS_TRACKED = 1_000_000


def get_chunk_count(spark: SparkSession) -> int:
    """Return how many chunks a group needs to hash evenly across the shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions")) * _CHUNKS_PER_PARTITION


def find_hot_keys(df: DataFrame, key: str) -> dict[object, int]:
    """Map each value of `key` with more than one chunk of rows to the number of chunks it needs.

    Scans only the key column and returns at most `get_chunk_count` keys. The estimates only affect
    partitioning, never query results.
    """
    num_chunks = get_chunk_count(df.sparkSession)
    max_tracked = min(_KEYS_TRACKED_PER_CHUNK * num_chunks, _MAX_KEYS_TRACKED)
    top_k_sql = f"approx_top_k({key}, {min(num_chunks, max_tracked)}, {max_tracked})"
    total_rows, top_keys = (
        df.filter(f"{key} IS NOT NULL").selectExpr("count(*)", top_k_sql).first()
    )
    chunk_size = max(_MIN_CHUNK_ROWS, total_rows / num_chunks)
    return {
        value: ceil(count / chunk_size)
        for value, count in top_keys
        if count > chunk_size
    }


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent broadcasting a DataFrame that grows with the data.

    Spark estimates a few narrow columns of a wide, well compressed table at a tenth of their true
    size or less, and would otherwise broadcast millions of rows.
    """
    return df.hint("merge")


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, row_id: str
) -> DataFrame:
    """Perform a many-to-one inner join, salting the hot keys of `skewed_df`.

    `join_key` must be unique in `lookup_df`. Rows with a hot key are salted by a hash of `row_id`,
    and the matching lookup row is replicated for each salt. Other keys are joined as usual.
    """
    hot_keys = find_hot_keys(skewed_df, join_key)
    if not hot_keys:
        return skewed_df.join(with_shuffle_hint(lookup_df), join_key)
    schema = StructType([skewed_df.schema[join_key]]).add("_pieces", "integer")
    chunk_counts = F.broadcast(
        from_rows(skewed_df.sparkSession, hot_keys.items(), schema)
    )
    num_salts = F.coalesce(F.col("_pieces") * _SALTS_PER_CHUNK, F.lit(1))
    skewed_df, lookup_df = (
        df.join(chunk_counts, join_key, "left") for df in (skewed_df, lookup_df)
    )
    salted_df = skewed_df.withColumn("_salt", F.pmod(F.hash(row_id), num_salts)).drop(
        "_pieces"
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_pieces")
    return salted_df.join(with_shuffle_hint(replicated_df), [join_key, "_salt"]).drop(
        "_salt"
    )
