"""Mix sources to target weights by upsampling and downsampling their documents.

Measure sources with `compute_source_sizes`, assign weights with `with_named_weights` or
`with_cyclic_weights`, derive rates with `compute_sampling_rates`, and resample with `mix_sources`.
A null source is treated like any other source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swabwise.llm.joins import salted_join
from swabwise.llm.ranks import with_group_rank, compute_slice_offsets
from swabwise.llm.rows import WORD_PATTERN, nest_columns, unnest_columns
from swabwise.llm.staging import materialize

MAX_BROADCAST_BYTES = 16 << 20
_RATE_ROW_BYTES = 96
_SAMPLING_HASH_DIGITS = 13


def count_words(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Return one row per `source` with its row count (`documents`) and word count (`source_size`)."""
    sizes_df = docs.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum(count_words("text")).alias("source_size")
    )
    return materialize(sizes_df, "source-sizes")


def with_named_weights(
    sizes_df: DataFrame, weights: Mapping[str | None, float], default: float = 0.0
) -> DataFrame:
    """Add each source's `weight` from `weights`, falling back to `default`."""
    source = F.col("source")
    cases = [
        F.when(source.eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return sizes_df.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))


def with_cyclic_weights(sizes_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a `weight` by cycling `weights` over the sources in code point order, nulls last."""
    order = F.col("source").asc_nulls_last()
    sliced_df = materialize(
        sizes_df.repartitionByRange(order).withColumn("slice", F.spark_partition_id()),
        "source-order",
    )
    weight = F.lit([float(weight) for weight in weights])[F.col("rank") % len(weights)]
    ranked_df = with_group_rank(
        sliced_df, compute_slice_offsets(sliced_df, []), [], [order]
    )
    return ranked_df.select(*sizes_df.columns, weight.alias("weight"))


def compute_sampling_rates(
    weighted_df: DataFrame, volume: float, max_rate: float
) -> DataFrame:
    """Add each source's `target` word count and the sampling `rate` needed to reach it.

    A budget of `volume` times the total word count is allocated by weight. Each target is capped at
    `max_rate` times its source size, and the excess is redistributed by weight until no source
    exceeds its cap. If every source is capped, the mix falls short of the budget. A source with no
    words or zero weight has rate 0.
    """
    weighted_df = materialize(weighted_df, "source-weights")
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_rate)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        budget = F.sum(size) * float(volume) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        [estimate] = weighted_df.select(
            F.try_divide(budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if estimate is None or estimate <= words_per_weight:
            break
        words_per_weight = estimate
    target = F.least(cap, weight * words_per_weight)
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return weighted_df.withColumns({"target": target, "rate": rate})


def count_copies(
    docs: DataFrame,
    rates_df: DataFrame,
    seed: int = 42,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add the number of `copies` to emit per row, along with `source_size`, `target` and `rate`.

    Each row gets floor(rate) copies, plus one if a hash of `seed` and its doc_id is below the
    fractional part of the rate. The text is hashed instead when doc_id is null. Sampling is therefore
    deterministic, and duplicate rows get the same count. Null and empty texts contribute no words
    but are sampled normally. Sources missing from `rates_df` are dropped, and empty input produces
    empty output.

    A rates table of up to `max_broadcast_bytes` is broadcast to avoid shuffling the documents.
    Above that size, the join salts large sources to mitigate skew.
    """
    sampling_key = F.coalesce(F.col("doc_id").cast("string"), "text")
    digest = F.md5(F.concat_ws("|", F.lit(seed), sampling_key))
    draw = (
        F.conv(F.left(digest, F.lit(_SAMPLING_HASH_DIGITS)), 16, 10).cast("double")
        / 16**_SAMPLING_HASH_DIGITS
    )
    join_key = F.struct(
        "source"
    )  # Wrapping the source in a struct makes the join null-safe.
    nested_df = nest_columns(docs, key=join_key, draw=draw)
    lookup_df = rates_df.select(join_key.alias("key"), "source_size", "target", "rate")

    row_bytes = F.coalesce(F.octet_length("source"), F.lit(0)) + _RATE_ROW_BYTES
    if (rates_df.select(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        joined_df = nested_df.join(F.broadcast(lookup_df), "key")
    else:
        counts_df = rates_df.select(
            join_key.alias("key"), F.col("documents").alias("count")
        )
        joined_df = salted_join(nested_df, lookup_df, ["key"], ["draw"], counts_df)

    rate = F.col("rate")
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    return unnest_columns(
        joined_df,
        source_size=F.col("source_size"),
        target=F.col("target"),
        rate=rate,
        copies=copies,
    )


def mix_sources(docs: DataFrame, rates_df: DataFrame, seed: int = 42) -> DataFrame:
    """Emit each row, unchanged, the number of times computed by `count_copies`."""
    sampling_cols = {name: F.col(name) for name in ("doc_id", "text", "source")}
    copies_df = count_copies(nest_columns(docs, **sampling_cols), rates_df, seed)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return unnest_columns(copies_df.select("row", exploded_copies))
