"""Partition candidate comparisons into tasks of bounded size.

Each *node* (a distinct text) that shares a MinHash bucket is assigned to a *candidate group*
(`home`) with the nodes it collides with most. Groups are split into *blocks* of bounded size. Two
blocks that share a bucket form a *tile* (`low`, `high`), which is compared in one task. A node pair
belongs to exactly one tile however many buckets it shares, and a very large group of
near-duplicates is spread over many tiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swabwise.llm.joins import salted_join
from swabwise.llm.minhash import JoinSpec
from swabwise.llm.staging import Stage

# Groups with fewer blocks produce too few tiles to benefit from an extra pass.
_LARGE_GROUP_BLOCKS = 4


def assign_candidate_groups(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Return the colliding nodes with their shared `buckets` and candidate group (`home`).

    A node's primary bucket is its largest one. Its group is the largest primary bucket of any node
    in that bucket. This second step puts near-duplicates in a single group instead of one per band.
    All groups start with `connected` set to false, since no links have been verified yet.
    """
    node_buckets = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = stage(
        node_buckets.groupBy("bucket").count().where(F.col("count") > 1)
    )
    primary_buckets = stage(
        salted_join(
            node_buckets, shared_buckets, ["bucket"], ["node"], counts=shared_buckets
        )
        .groupBy("node", "size")
        .agg(
            F.max(F.struct("count", "bucket")).alias("favourite"),
            F.collect_list("bucket").alias("buckets"),
        )
    )
    bucket_groups = (
        primary_buckets.select(F.explode("buckets").alias("bucket"), "favourite")
        .groupBy("bucket")
        .agg(
            F.max("favourite")["bucket"].alias("home"), F.lit(False).alias("connected")
        )
    )
    candidates = primary_buckets.select("node", "size", "buckets", "favourite.bucket")
    return stage(
        salted_join(
            candidates, bucket_groups, ["bucket"], ["node"], counts=shared_buckets
        ).drop("bucket")
    )


def regroup_by_component(
    node_groups: DataFrame, roots: DataFrame, spec: JoinSpec
) -> DataFrame:
    """Move each component (`root`) larger than one block into its own `connected` group."""
    components = (
        node_groups.join(roots, "node").withColumn("home", F.col("root")).drop("root")
    )
    large_groups = _compute_group_sizes(components, spec).where(F.col("blocks") > 1)
    regrouped = salted_join(
        components, large_groups.select("home"), ["home"], ["node"], counts=large_groups
    )
    unchanged = node_groups.join(regrouped.select("node"), "node", "left_anti")
    return unchanged.unionByName(regrouped.withColumn("connected", F.lit(True)))


def assign_blocks(node_groups: DataFrame, spec: JoinSpec) -> DataFrame:
    """Hash-partition each group, adding the node's `block` and the group's number of `blocks`."""
    sizes = _compute_group_sizes(node_groups, spec)
    block_index = F.pmod(F.xxhash64(F.lit(spec.seed), "node"), "blocks")
    sized_groups = salted_join(
        node_groups, sizes.drop("count"), ["home"], ["node"], counts=sizes
    )
    return sized_groups.withColumn("block", _block_id(block_index))


def filter_large_groups(placed: DataFrame) -> DataFrame:
    """Return the nodes in groups large enough to benefit from a fast path."""
    return placed.where(F.col("blocks") >= _LARGE_GROUP_BLOCKS)


def first_block_id() -> Column:
    """Return the ID of the first block in a node's group, a random sample of that group."""
    return _block_id(F.lit(0))


def build_sample_tiles(large_groups: DataFrame) -> DataFrame:
    """Pair every block with its group's first block, which connects most near-duplicates."""
    return _build_tiles(large_groups, F.col("block"), first_block_id())


def all_tiles(placed: DataFrame, stage: Stage) -> DataFrame:
    """Build all tiles except those within a connected group, which are never enumerated."""
    block = F.col("block")
    comparison_key = (
        F.when(F.col("connected"), F.col("home")).otherwise(block).alias("party")
    )
    left_blocks = stage(
        placed.select(
            comparison_key, block, F.explode("buckets").alias("bucket")
        ).distinct()
    )
    right_blocks = left_blocks.selectExpr(
        "bucket", "party AS rival", "block AS rival_block"
    )
    collisions = stage(
        salted_join(
            left_blocks,
            right_blocks.drop("rival_block").distinct(),
            ["bucket"],
            ["block"],
        ).where(F.col("party") < F.col("rival"))
    )
    block_pairs = salted_join(collisions, right_blocks, ["bucket", "rival"], ["block"])
    diagonal_tiles = _build_tiles(placed.where(~F.col("connected")), block, block)
    return _build_tiles(block_pairs, block, F.col("rival_block")).union(diagonal_tiles)


def _compute_group_sizes(node_groups: DataFrame, spec: JoinSpec) -> DataFrame:
    size_in_blocks = F.greatest(
        F.count("*") / spec.block_texts, F.sum("size") / spec.block_shingles
    )
    return node_groups.groupBy("home").agg(
        F.count("*").alias("count"), F.ceil(size_in_blocks).alias("blocks")
    )


def _block_id(block_index: Column) -> Column:
    return F.xxhash64("home", block_index.cast("long"))


def _build_tiles(rows: DataFrame, block: Column, other: Column) -> DataFrame:
    tile_columns = F.least(block, other).alias("low"), F.greatest(block, other).alias(
        "high"
    )
    return rows.select(*tile_columns).distinct()
