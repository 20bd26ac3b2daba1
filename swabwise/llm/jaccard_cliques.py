"""Count the links in a large group of near-duplicates without pairwise comparisons.

Take any set of c shingles as a *centroid*. Two texts that lack m1 and m2 of them and have e1 and e2
extra shingles have a Jaccard similarity of at least (c - m1 - m2) / (c + e1 + e2). All texts with
(c - 2m) / (c + 2e) at or above the threshold are therefore linked to each other and form a clique.
A group's centroid consists of the shingles found in a majority of the texts in its first block.
A poor centroid affects only performance, not correctness.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.llm.jaccard_blocks import first_block_id
from swabwise.llm.joins import salted_join
from swabwise.llm.minhash import JoinSpec
from swabwise.llm.staging import Stage
from swabwise.llm.words import unpack_binary_column


def clique_reports(
    crowded: DataFrame, contents: DataFrame, spec: JoinSpec, stage: Stage
) -> DataFrame:
    """Return each clique `node`, the clique's smallest node as `root`, and in-clique `links`."""

    def compute_centroid(block: pa.Table) -> pa.Table:
        shingles, doc_freqs = np.unique(
            unpack_binary_column(block["shingles"], np.uint64), return_counts=True
        )
        centroid = shingles[2 * doc_freqs > len(block)].tobytes()
        return pa.table({"home": block["home"][:1], "centre": [centroid]})

    @F.arrow_udf("boolean")
    def in_clique(shingles: pa.Array, centroids: pa.Array) -> pa.Array:
        shingle_sets = (
            [np.frombuffer(x.as_buffer(), np.uint64) for x in column]
            for column in (shingles, centroids)
        )
        return pa.array(
            [is_central(*pair, spec.threshold) for pair in zip(*shingle_sets)],
            pa.bool_(),
        )

    sample_nodes = crowded.where(F.col("block") == first_block_id()).select(
        "node", "home"
    )
    centroids = stage(
        sample_nodes.join(contents.select("node", "shingles"), "node")
        .groupBy("home")
        .applyInArrow(compute_centroid, "home long, centre binary")
    )
    candidates = contents.join(crowded.select("node", "home"), "node")
    members = stage(
        salted_join(
            candidates, centroids, ["home"], ["node"], crowded.groupBy("home").count()
        )
        .where(in_clique("shingles", "centre"))
        .select("home", "node", "copies")
    )
    cliques = members.groupBy("home").agg(
        F.min("node").alias("root"),
        F.sum("copies").alias("rows"),
        F.count("*").alias("count"),
    )
    reports = salted_join(members, cliques, ["home"], ["node"], counts=cliques)
    return stage(
        reports.select("node", "root", (F.col("rows") - F.col("copies")).alias("links"))
    )


def is_central(shingles: np.ndarray, centroid: np.ndarray, threshold: float) -> bool:
    """Check if a set is close enough to the centroid that any two such sets meet `threshold`."""
    overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
    num_missing = len(centroid) - overlap
    num_extra = len(shingles) - overlap
    return (len(centroid) - 2 * num_missing) / (
        len(centroid) + 2 * num_extra
    ) >= threshold
