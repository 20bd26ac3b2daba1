"""A salted join that spreads skewed join keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.llm.staging import get_shuffle_partitions

_MIN_ROWS_PER_SALT = 64


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join `df` and `lookup`, salting the hot keys of `df` to spread them across tasks.

    A key is hot if it has more rows than an average shuffle partition, so there are fewer hot keys
    than partitions. Only these keys are broadcast. Their rows are salted with a hash of
    `salt_columns`, and their lookup rows are replicated for each salt. If the row `count` per key
    is already available, pass it as `counts` to avoid an extra scan of `df`.
    """
    join_keys = list(join_keys)
    counts = df.groupBy(*join_keys).count() if counts is None else counts
    rows_per_partition = F.sum("count") / get_shuffle_partitions(df.sparkSession)
    rows_per_salt = counts.select(
        F.greatest(rows_per_partition, F.lit(_MIN_ROWS_PER_SALT))
    ).scalar()
    salt_counts = counts.select(
        *join_keys, F.ceil(F.col("count") / rows_per_salt).alias("salts")
    )
    hot_keys = F.broadcast(salt_counts.where(F.col("salts") > 1))

    num_salts = F.coalesce("salts", F.lit(1))
    salted = df.join(hot_keys, join_keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*salt_columns), num_salts)
    )
    replicated = lookup.join(hot_keys, join_keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*join_keys, "salt"])
        .drop("salt")
    )
