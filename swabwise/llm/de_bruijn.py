"""Compact the repeated edges of a corpus's de Bruijn graph into nonbranching paths.

Each word k-gram is an edge from its (k - 1)-word prefix to its (k - 1)-word suffix, and a document
is a walk through this graph. A repeated edge is identified by its source coordinates: the document
and word offset of an earlier visit. Edge i of a source connects its nodes i and i + 1, so a path is
an integer range, and compaction takes a fixed number of joins regardless of path length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swabwise.functions.columns import explode_rows
from swabwise.llm.edges import EDGES_PER_PAGE
from swabwise.llm.rows import DOC_KEY_COLUMNS

PAGE_KEY = ["source_doc", "source_twin", "page"]


def merge_segments_into_walks(segments: DataFrame) -> DataFrame:
    """Merge each document's contiguous segments into maximal walks within one source page.

    Each segment's exit is joined to the next segment's entry, and unmatched endpoints delimit the
    walks. A walk spans source nodes `entry` to `exit` and begins at word `start` of its document.
    """
    alignment_key = [*DOC_KEY_COLUMNS, *PAGE_KEY, "shift"]
    segments = segments.selectExpr(
        "*", f"entry DIV {EDGES_PER_PAGE} AS page", "start - entry AS shift"
    )
    entries, exits = (
        segments.select(*alignment_key, F.col(endpoint).alias("node"), endpoint)
        for endpoint in ("entry", "exit")
    )
    return (
        entries.join(exits, [*alignment_key, "node"], "full")
        .where(F.col("entry").isNull() | F.col("exit").isNull())
        .withColumn(
            "exit",
            F.lead("node").over(Window.partitionBy(*alignment_key).orderBy("node")),
        )
        .where(F.col("entry").isNotNull())
        .selectExpr(
            *DOC_KEY_COLUMNS, "entry + shift AS start", *PAGE_KEY, "entry", "exit"
        )
    )


def compact_paths(walks: DataFrame) -> DataFrame:
    """Return the nonbranching paths of repeated edges per source page, from node `head` to `tail`.

    Joining each walk to its successor finds the nodes where repeated text forks or merges. These
    nodes, and those where repeated edges start or end, are the path boundaries. Joining consecutive
    boundaries collapses the edges between them into a single row.
    """
    entry, exit_ = F.col("entry"), F.col("exit")
    page = F.struct(*PAGE_KEY)
    walk_exits = walks.select(
        *DOC_KEY_COLUMNS,
        (F.col("start") + exit_ - entry).alias("start"),
        F.struct(page.alias("on"), exit_.alias("node")).alias("fork"),
    )
    walk_entries = walks.select(
        *DOC_KEY_COLUMNS,
        "start",
        F.struct(page.alias("on"), entry.alias("node")).alias("merge"),
    )
    branch_nodes = (
        walk_exits.join(walk_entries, [*DOC_KEY_COLUMNS, "start"])
        .select(F.inline(F.array("fork", "merge")))
        .select(
            "on.*", "node", F.lit(0).alias("arrivals"), F.lit(True).alias("branches")
        )
    )
    endpoints = explode_rows(
        [{"node": entry, "arrivals": 1}, {"node": exit_, "arrivals": -1}]
    )
    nodes = (
        walks.select(*PAGE_KEY, endpoints, F.lit(False).alias("branches"))
        .unionByName(branch_nodes)
        .groupBy(*PAGE_KEY, "node")
        .agg(F.sum("arrivals").alias("arrivals"), F.max("branches").alias("branches"))
    )

    page_window = Window.partitionBy(*PAGE_KEY).orderBy("node")
    active_walks = F.col("onward")
    boundaries = (
        nodes.withColumn("onward", F.sum("arrivals").over(page_window))
        .where(
            F.col("branches")
            | (active_walks == 0)
            | (active_walks == F.col("arrivals"))
        )
        .withColumn("number", F.row_number().over(page_window))
    )
    heads = boundaries.where(active_walks > 0).select(
        *PAGE_KEY, "number", F.col("node").alias("head")
    )
    tails = boundaries.select(
        *PAGE_KEY, (F.col("number") - 1).alias("number"), F.col("node").alias("tail")
    )
    return heads.join(tails, [*PAGE_KEY, "number"]).drop("number")
