"""Split oversized buckets caused by texts that only share boilerplate, such as a footer.

This applies prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) to texts in oversized buckets.
With shingles sorted from rare to frequent, a text's *prefix* is the shingles that have at least the
threshold fraction of the text at or after them. The first shingle shared by two linked texts is in
both prefixes. Each rare prefix shingle therefore becomes a small bucket, and a text with no
frequent shingle in its prefix is removed from its oversized buckets. Linked texts still collide in
either a new bucket or an original one.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swabwise.llm.jaccard_blocks import assign_candidate_groups
from swabwise.llm.joins import salted_join
from swabwise.llm.minhash import JoinSpec
from swabwise.llm.staging import Stage
from swabwise.llm.words import to_list_array, unpack_binary_column


def split_oversized_buckets(
    node_groups: DataFrame, contents: DataFrame, spec: JoinSpec, stage: Stage
) -> DataFrame:
    """Split buckets larger than a block and regroup the nodes that still collide."""
    is_frequent = F.col("count") > spec.block_texts
    node_buckets = node_groups.select("node", F.explode("buckets").alias("bucket"))
    oversized = stage(node_buckets.groupBy("bucket").count().where(is_frequent))
    if oversized.isEmpty():
        return node_groups
    affected_nodes = stage(
        salted_join(node_buckets, oversized, ["bucket"], ["node"], counts=oversized)
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("crowded"))
    )
    prefixes = (
        _find_shared_prefixes(
            contents.join(affected_nodes, "node", "left_semi"), spec, stage
        )
        .groupBy("node")
        .agg(
            F.bool_or(is_frequent).alias("stays"),
            F.collect_list(F.when(~is_frequent, F.col("bucket"))).alias("rare"),
        )
    )
    oversized_buckets, rare_buckets = (
        F.coalesce(name, F.array()) for name in ("crowded", "rare")
    )
    small_buckets = F.array_except("buckets", oversized_buckets)
    buckets = F.concat(
        F.when(F.col("stays"), F.col("buckets")).otherwise(small_buckets), rare_buckets
    )
    nodes = node_groups.join(affected_nodes, "node", "left").join(
        prefixes, "node", "left"
    )
    return assign_candidate_groups(
        stage(nodes.select("node", "size", buckets.alias("buckets"))), stage
    )


def _find_shared_prefixes(
    contents: DataFrame, spec: JoinSpec, stage: Stage
) -> DataFrame:
    """Return each node's shared prefix shingles with their document frequency (`count`).

    Shingles that occur in the same set of nodes map to one `bucket`, so two long near-duplicates
    collide only once.
    """

    @F.arrow_udf("array<long>")
    def unpack_shingles(shingles: pa.Array) -> pa.Array:
        return to_list_array(
            unpack_binary_column(shingles, np.uint64),
            pc.binary_length(shingles).to_numpy() // 8,
        )

    node_shingles = contents.select(
        "node",
        (F.octet_length("shingles") / 8).alias("size"),
        unpack_shingles("shingles").alias("shingle"),
    ).withColumn("shingle", F.explode_outer("shingle"))
    shared_shingles = stage(
        node_shingles.groupBy("shingle")
        .agg(F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("bucket"))
        .where(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    return (
        salted_join(
            node_shingles,
            shared_shingles,
            ["shingle"],
            ["node"],
            counts=shared_shingles,
        )
        .groupBy("node", "size", "count", "bucket")
        .agg(F.count("*").alias("shingles"))
        .withColumn("reach", F.sum("shingles").over(frequency_window) / F.col("size"))
        .where(F.col("reach") >= spec.threshold)
    )
