"""Find and cluster near-duplicates with a self-join on the Jaccard similarity of word shingles.

1. Rows with the same words are deduplicated into one *node*, so they never expand into pairs.
2. MinHash banding assigns nodes to buckets. Nodes that share no bucket need no comparison.
3. The remaining nodes are compared tile by tile (see `jaccard_blocks`). Each task prunes the
   candidate pairs of two bounded blocks by posterior probability and verifies the rest exactly.
   A pair that meets the threshold is a *link*.
4. Each tile emits one row per linked node, from which the connected components are computed.

A bucket with thousands of texts would produce a quadratic number of tiles. Two exact bounds avoid
most of them: `jaccard_prefixes` for shared boilerplate and `jaccard_cliques` for near-duplicates.
"""

import hashlib
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swabwise.llm import jaccard_blocks as blocks
from swabwise.llm import minhash
from swabwise.llm.components import find_connected_components
from swabwise.llm.jaccard_cliques import clique_reports
from swabwise.llm.jaccard_prefixes import split_oversized_buckets
from swabwise.llm.joins import salted_join
from swabwise.llm.minhash import JoinSpec
from swabwise.llm.rows import (
    DOC_KEY_COLUMNS,
    decode_doc_id,
    nest_columns,
    nest_with_doc_key,
    unnest_columns,
)
from swabwise.llm.staging import Stage, scratch_tables, materialize
from swabwise.llm.words import (
    to_list_array,
    map_blocks,
    counts_to_offsets,
    unpack_binary_column,
)
from swabwise.operators.skew import with_shuffle_hint

_NODE_REPORT_SCHEMA = "node long, root long, links long"
_PAIR_REPORT_SCHEMA = "a long, b long, jaccard double"

# Takes the nodes of large groups and all contents; returns node reports for groups that skip tiling.
_FastPath = Callable[[DataFrame, DataFrame, JoinSpec, Stage], DataFrame]


class _VerifiedPairs(NamedTuple):
    """Verified pairs, stored as row indices into their tile."""

    a: np.ndarray
    b: np.ndarray
    jaccard: np.ndarray


def cluster_near_duplicates(
    docs: DataFrame, spec: JoinSpec = JoinSpec(), count_links: bool = True
) -> DataFrame:
    """Cluster rows by transitive similarity and count each row's `links` to other rows.

    `class_id` is the cluster's smallest doc_id (nulls last) and `class_size` is its row count.
    `kept` marks exactly one row per cluster, which has that ID. Text is lowercased and split on
    whitespace; a text shorter than a shingle counts as one shingle. Null texts and texts without
    words match nothing and are kept. Other repeated rows are linked like any duplicate, and
    different texts with the same ID are evaluated separately. Empty input produces empty output.

    Counting requires one comparison per link outside a clique (see `jaccard_cliques`). If
    `count_links` is false, the `links` column is omitted and comparisons within a large group stop
    once it is connected. The clusters are the same either way.
    """
    rows = nest_with_doc_key(docs)
    with scratch_tables(docs.sparkSession, "jaccard-join") as stage:
        sketches = stage(_compute_sketches(rows, spec))
        nodes = stage(_build_nodes(sketches))
        node_groups, contents = _find_candidates(rows, nodes, spec, stage)
        fast_path = clique_reports if count_links else _compute_sample_reports
        clusters = _build_clusters(
            nodes,
            _compute_link_reports(node_groups, contents, fast_path, spec, stage),
            stage,
        )
        digest_counts = clusters.select("digest", F.col("copies").alias("count"))
        doc_digests = sketches.select(*DOC_KEY_COLUMNS, "digest")
        assignments = salted_join(
            doc_digests, clusters, ["digest"], DOC_KEY_COLUMNS, digest_counts
        )
        assignments = materialize(
            assignments.drop("digest", "copies").distinct(), "similarity-classes"
        )

    canonical_key = F.coalesce("keeper", F.struct(*DOC_KEY_COLUMNS))
    is_first_row = (
        F.row_number().over(
            Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(*DOC_KEY_COLUMNS)
        )
        == 1
    )
    link_columns = {"links": F.coalesce("links", F.lit(0))} if count_links else {}
    return unnest_columns(
        rows.join(assignments, DOC_KEY_COLUMNS, "left"),
        class_id=decode_doc_id(canonical_key["doc"]),
        **link_columns,
        class_size=F.coalesce("class_size", F.lit(1)),
        kept=F.col("keeper").isNull()
        | ((canonical_key == F.struct(*DOC_KEY_COLUMNS)) & is_first_row),
    )


def drop_near_duplicates(docs: DataFrame, spec: JoinSpec = JoinSpec()) -> DataFrame:
    """Return the row that `cluster_near_duplicates` keeps for each cluster, unchanged."""
    rows = nest_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return unnest_columns(
        cluster_near_duplicates(rows, spec, count_links=False).where("kept")
    )


def find_similar_pairs(docs: DataFrame, spec: JoinSpec = JoinSpec()) -> DataFrame:
    """Return each similar pair of distinct texts once, as `doc_id`, `other_id` and exact `jaccard`.

    Texts are handled as in `cluster_near_duplicates`, and exact duplicates are represented by their
    smallest doc_id. Prefer that function for large groups of near-duplicates, where the number of
    pairs is inherently quadratic.
    """
    rows = nest_with_doc_key(docs)
    with scratch_tables(docs.sparkSession, "jaccard-join") as stage:
        nodes = stage(_build_nodes(stage(_compute_sketches(rows, spec))))
        node_groups, contents = _find_candidates(rows, nodes, spec, stage)
        tiles = _build_tiles_with_contents(
            stage(blocks.assign_blocks(node_groups, spec)), contents, stage
        )
        pairs = _compare_tiles(tiles, spec, _build_pair_report, _PAIR_REPORT_SCHEMA)
        return materialize(pairs, "similar-pairs").select(
            decode_doc_id(F.least("a", "b")).alias("doc_id"),
            decode_doc_id(F.greatest("a", "b")).alias("other_id"),
            "jaccard",
        )


def _compute_sketches(rows: DataFrame, spec: JoinSpec) -> DataFrame:
    """Compute each row's word `digest`, shingle count (`size`) and MinHash `buckets`."""

    def sketch_block(texts: pa.Array) -> pa.Array:
        shingles, counts = minhash.hash_shingles(texts, spec)
        digests = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(counts_to_offsets(counts))
        ]
        band_keys = minhash.compute_band_keys(
            minhash.signatures(shingles, counts, spec), spec
        )
        buckets = to_list_array(band_keys.ravel(), np.full(len(texts), spec.bands))
        columns = [pa.array(digests, pa.binary()), counts, buckets]
        return pa.StructArray.from_arrays(columns, ["digest", "size", "buckets"])

    @F.arrow_udf("digest binary, size long, buckets array<long>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        return map_blocks(sketch_block, texts)

    sketched = rows.withColumn("sketch", sketch_texts(F.make_valid_utf8("row.text")))
    return sketched.select(*DOC_KEY_COLUMNS, "sketch.*")


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Deduplicate texts with words into nodes with a row count (`copies`) and min key (`first`)."""
    return (
        sketches.where(F.col("size") > 0)
        .groupBy("digest")
        .agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_candidates(
    rows: DataFrame, nodes: DataFrame, spec: JoinSpec, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate groups of colliding nodes, and those nodes' shingles and signatures."""
    node_groups = blocks.assign_candidate_groups(nodes, stage)
    candidates = nodes.join(node_groups, "node", "left_semi").select(
        "node", "first.*", "copies"
    )
    texts = rows.select(*DOC_KEY_COLUMNS, "row.text").join(
        with_shuffle_hint(candidates), DOC_KEY_COLUMNS
    )
    contents = stage(_with_shingles(texts.dropDuplicates(DOC_KEY_COLUMNS), spec))
    return split_oversized_buckets(node_groups, contents, spec, stage), contents


def _compute_link_reports(
    node_groups: DataFrame,
    contents: DataFrame,
    fast_path: _FastPath,
    spec: JoinSpec,
    stage: Stage,
) -> DataFrame:
    """Compute node reports via `fast_path` for the large groups it resolves, otherwise via tiles."""
    node_blocks = stage(blocks.assign_blocks(node_groups, spec))
    large_groups = blocks.filter_large_groups(node_blocks)
    if large_groups.isEmpty():
        return _compute_tile_reports(node_blocks, contents, spec, stage)
    fast_reports = fast_path(large_groups, contents, spec, stage)
    regrouped = stage(
        blocks.regroup_by_component(
            node_groups, fast_reports.select("node", "root"), spec
        )
    )
    node_blocks = stage(blocks.assign_blocks(regrouped, spec))
    resolved_reports = fast_reports.join(
        node_blocks.where("connected"), "node", "left_semi"
    )
    return resolved_reports.unionByName(
        _compute_tile_reports(node_blocks, contents, spec, stage)
    )


def _compute_sample_reports(
    crowded: DataFrame, contents: DataFrame, spec: JoinSpec, stage: Stage
) -> DataFrame:
    """Find connected components from sample tiles. `links` is only a flag here, not a count."""
    sample_tiles = _join_tile_contents(
        stage(blocks.build_sample_tiles(crowded)), crowded, contents
    )
    roots = find_connected_components(
        stage(
            _compare_tiles(sample_tiles, spec, _build_node_report, _NODE_REPORT_SCHEMA)
        ),
        stage,
    )
    members = roots.unionByName(roots.selectExpr("root AS node", "root").distinct())
    return members.withColumn("links", F.lit(1))


def _compute_tile_reports(
    node_blocks: DataFrame, contents: DataFrame, spec: JoinSpec, stage: Stage
) -> DataFrame:
    tiles = _build_tiles_with_contents(node_blocks, contents, stage)
    return stage(_compare_tiles(tiles, spec, _build_node_report, _NODE_REPORT_SCHEMA))


def _build_tiles_with_contents(
    node_blocks: DataFrame, contents: DataFrame, stage: Stage
) -> DataFrame:
    return _join_tile_contents(
        stage(blocks.all_tiles(node_blocks, stage)), node_blocks, contents
    )


def _join_tile_contents(
    tiles: DataFrame, node_blocks: DataFrame, contents: DataFrame
) -> DataFrame:
    """Join each tile to the contents of both its blocks."""
    tile_blocks = tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )
    block_contents = contents.join(node_blocks.select("node", "block"), "node")
    return salted_join(tile_blocks, block_contents, ["block"], ["low", "high"])


def _with_shingles(nodes: DataFrame, spec: JoinSpec) -> DataFrame:
    def shingle_block(texts: pa.Array) -> pa.Array:
        shingles, counts = minhash.hash_shingles(texts, spec)
        shingle_sets = [
            np.unique(shingles[start:end])
            for start, end in pairwise(counts_to_offsets(counts))
        ]
        columns = [
            pa.array([values.tobytes() for values in column], pa.binary())
            for column in (shingle_sets, minhash.signatures(shingles, counts, spec))
        ]
        return pa.StructArray.from_arrays(columns, ["shingles", "signature"])

    @F.arrow_udf("shingles binary, signature binary")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        return map_blocks(shingle_block, texts)

    shingled = nodes.withColumn("content", shingle_texts(F.make_valid_utf8("text")))
    return shingled.select("node", "doc", "copies", "content.*")


def _compare_tiles(
    tiles: DataFrame,
    spec: JoinSpec,
    build_report: Callable[[pa.Table, _VerifiedPairs], pa.Table],
    schema: str,
) -> DataFrame:
    """Find the similar pairs in each tile and convert them to rows with `build_report`."""
    pruning_plan = spec.pruning_plan()

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        block = minhash.Block(
            unpack_binary_column(tile["signature"], np.uint32).reshape(len(tile), -1),
            unpack_binary_column(tile["shingles"], np.uint64),
            counts_to_offsets(pc.binary_length(tile["shingles"]).to_numpy() // 8),
        )
        is_low, is_high = (
            pc.equal(tile["block"], tile[x]).to_numpy() for x in ("low", "high")
        )
        a, b = minhash.find_candidate_pairs(
            block, np.flatnonzero(is_low), np.flatnonzero(is_high), spec
        )
        dedup_mask = (a < b) | ~is_high[a]
        a, b = minhash.prune_candidate_pairs(
            block, a[dedup_mask], b[dedup_mask], pruning_plan
        )
        jaccard = minhash.exact_jaccard(block, a, b)
        is_match = jaccard >= spec.threshold
        return build_report(
            tile, _VerifiedPairs(a[is_match], b[is_match], jaccard[is_match])
        )

    return tiles.groupBy("low", "high").applyInArrow(compare_tile, schema)


def _build_pair_report(tile: pa.Table, links: _VerifiedPairs) -> pa.Table:
    doc_ids = tile["doc"].to_numpy()
    return pa.table(
        {"a": doc_ids[links.a], "b": doc_ids[links.b], "jaccard": links.jaccard}
    )


def _build_node_report(tile: pa.Table, links: _VerifiedPairs) -> pa.Table:
    """Return each linked node with its linked row count and the smallest node in its component."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate([links.a, links.b])
    dst = np.concatenate([links.b, links.a])
    roots = np.arange(len(tile))
    while (roots[links.a] != roots[links.b]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    return pa.table({"node": nodes, "root": nodes[roots], "links": counts}).filter(
        counts > 0
    )


def _build_clusters(nodes: DataFrame, reports: DataFrame, stage: Stage) -> DataFrame:
    """Return `links`, `class_size` and the canonical key (`keeper`) per linked or repeated text."""
    link_counts = reports.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = stage(
        nodes.select("node", "digest", "first", "copies")
        .join(link_counts, "node", "left")
        .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .where(F.col("links") > 0)
        .join(find_connected_components(reports, stage), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    clusters = linked_nodes.groupBy("root").agg(
        F.min("first").alias("keeper"),
        F.sum("copies").alias("class_size"),
        F.count("*").alias("count"),
    )
    members = salted_join(linked_nodes, clusters, ["root"], ["node"], counts=clusters)
    return stage(members.select("digest", "copies", "links", "class_size", "keeper"))
