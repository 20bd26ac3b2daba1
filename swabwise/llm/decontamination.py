"""Detect benchmark items in documents by greedy string tiling, even if their parts are reordered.

A seed is an n-gram of `min_match` tokens. A single scan reduces each document to an excerpt: the
tokens of the seeds that pass a Bloom filter of the benchmark. Joining excerpts to items on seeds
produces candidate pairs, which are then tiled. The benchmark can be any size: a saturated filter
only yields more false positives, and no other benchmark data has a broadcast hint.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swabwise.llm.joins import salted_join
from swabwise.llm.rows import (
    DOC_KEY_COLUMNS,
    decode_doc_id,
    nest_with_doc_key,
    unnest_columns,
)
from swabwise.llm.staging import scratch_tables, materialize
from swabwise.llm.tiling import find_greedy_tiles
from swabwise.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    to_list_array,
    map_blocks,
    ngrams,
    split_words,
)

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_GAP_TOKEN = 0
_TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)

# A seed's low bits select a 64-bit filter word. The six bits at each shift select a bit within it.
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class TilingSpec:
    """Parameters for leak detection.

    An item has leaked if tiles of at least `min_match` tokens cover at least `min_coverage` of it.
    The Bloom filter sent to every task has at most `max_filter_words` 64-bit words. Its size
    affects performance only, not the result.
    """

    min_match: int = 5
    min_coverage: float = 0.5
    max_filter_words: int = 1 << 22


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, spec: TilingSpec = TilingSpec()
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that it leaks.

    The columns are `doc_id`, `item_id`, `coverage` and `tiles`, with zero-based token offsets.
    Tokens are case-insensitive alphanumeric runs taken from the full text. Texts that are null,
    empty or shorter than `min_match` tokens never match. Null IDs are preserved, duplicate rows in
    either input count once, and the result is empty if either input is empty.
    """
    leaks = _compute_leaks(nest_with_doc_key(docs), benchmark, spec)
    return leaks.select(
        decode_doc_id(F.col("doc")).alias("doc_id"), "item_id", "coverage", "tiles"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, spec: TilingSpec = TilingSpec()
) -> DataFrame:
    """Annotate each row with a summary of its `find_leaks` results.

    Adds `contaminated`, the `leaked_items` count, and the `item_id`, `coverage` and `tiles` of the
    highest-coverage item, breaking ties by smallest `item_id`. Clean rows have coverage 0.
    """
    keyed_docs = nest_with_doc_key(docs)
    sort_key = F.struct(-F.col("coverage"), "item_id", "tiles", "coverage")
    leak_summary = (
        _compute_leaks(keyed_docs, benchmark, spec)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.count("*").alias("items"), F.min(sort_key).alias("leak"))
    )
    return unnest_columns(
        keyed_docs.join(leak_summary, DOC_KEY_COLUMNS, "left"),
        contaminated=F.col("items").isNotNull(),
        leaked_items=F.coalesce("items", F.lit(0)),
        item_id=F.col("leak.item_id"),
        coverage=F.coalesce("leak.coverage", F.lit(0.0)),
        tiles=F.col("leak.tiles"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, spec: TilingSpec = TilingSpec()
) -> DataFrame:
    """Return the rows with no `find_leaks` match, unchanged."""
    keyed_docs = nest_with_doc_key(docs)
    contaminated_keys = _compute_leaks(keyed_docs, benchmark, spec).select(
        *DOC_KEY_COLUMNS
    )
    return unnest_columns(
        keyed_docs.join(contaminated_keys, DOC_KEY_COLUMNS, "left_anti")
    )


def _compute_leaks(
    keyed_docs: DataFrame, benchmark: DataFrame, spec: TilingSpec
) -> DataFrame:
    with scratch_tables(keyed_docs.sparkSession, "tiling") as stage:
        items = stage(_prepare_benchmark_items(benchmark, spec))
        seeds = items.select(
            "item", "size", F.posexplode("seeds").alias("place", "seed")
        )
        excerpts = stage(
            _extract_excerpts(keyed_docs, _build_bloom_filter(seeds, spec), spec)
        )
        candidate_pairs = stage(
            _find_candidate_pairs(excerpts, stage(_build_seed_index(seeds, spec)), spec)
        )
        tiled_pairs = salted_join(
            candidate_pairs.join(excerpts.drop("seeds"), DOC_KEY_COLUMNS),
            items.drop("seeds"),
            ["item"],
            DOC_KEY_COLUMNS,
            counts=candidate_pairs.groupBy("item").count(),
        ).select(
            *DOC_KEY_COLUMNS, "item_id", "size", _compute_tiles(spec).alias("tiles")
        )
        covered_tokens = F.aggregate(
            "tiles", F.lit(0), lambda acc, tile: acc + tile.length
        )
        scored_pairs = stage(tiled_pairs).withColumn(
            "coverage", covered_tokens / F.col("size")
        )
        return materialize(
            scored_pairs.where(F.col("coverage") >= spec.min_coverage), "leaks"
        )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return split_words(normalized, ALPHANUMERIC)


def _prepare_benchmark_items(benchmark: DataFrame, spec: TilingSpec) -> DataFrame:
    """Return distinct items with a surrogate key, hashed `tokens` and `seeds`, and token count."""

    def hash_block(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        seeds = ngrams(tokens, spec.min_match)
        seed_lists = to_list_array(
            seeds.hashes, np.bincount(seeds.owners, minlength=len(texts))
        )
        token_lists = to_list_array(tokens.hashes, tokens.counts)
        return pa.StructArray.from_arrays(
            [token_lists, seed_lists], ["tokens", "seeds"]
        )

    @F.arrow_udf("tokens array<long>, seeds array<long>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return map_blocks(hash_block, texts)

    return (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", hash_texts(F.make_valid_utf8("text")).alias("hashed"))
        .select("item_id", "hashed.*", F.monotonically_increasing_id().alias("item"))
        .withColumn("size", F.size("tokens"))
    )


def _build_bloom_filter(seeds: DataFrame, spec: TilingSpec) -> np.ndarray:
    """Build a blocked Bloom filter with two words per seed, capped at `max_filter_words`."""
    bloom_filter = np.zeros(min(2 * seeds.count() + 1, spec.max_filter_words), np.int64)
    bit_masks = [
        F.expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")
        for shift in _BLOOM_BIT_SHIFTS
    ]
    nonzero_words = (
        seeds.groupBy(F.pmod("seed", F.lit(len(bloom_filter))).alias("word"))
        .agg(F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), bit_masks)).alias("bits"))
        .toArrow()
    )
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    words = bloom_filter[seeds % len(bloom_filter)]
    indices = np.arange(len(seeds))
    for shift in _BLOOM_BIT_SHIFTS:
        hits = np.flatnonzero(words >> (seeds >> shift & 63) & 1)
        words = words[hits]
        seeds = seeds[hits]
        indices = indices[hits]
    return indices


def _extract_excerpts(
    keyed_docs: DataFrame, bloom_filter: np.ndarray, spec: TilingSpec
) -> DataFrame:
    """Extract an excerpt from each document that has Bloom filter hits.

    Rows hold the matching `seeds`, their tokens (`excerpt`) and the token offsets (`places`). A gap
    token separates the spans of an excerpt so that no tile can cross omitted text.
    """

    def extract_block(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        all_seeds = ngrams(tokens, spec.min_match)
        hits = _probe_bloom_filter(bloom_filter, all_seeds.hashes.view(np.int64))
        seeds, doc_indices, offsets = (array[hits] for array in all_seeds)
        seed_starts = tokens.bounds[doc_indices] + offsets
        covered_indices = np.unique(seed_starts[:, None] + np.arange(spec.min_match))
        seed_ends = seed_starts + spec.min_match
        excerpt_indices = np.union1d(
            covered_indices, seed_ends[seed_ends < tokens.bounds[doc_indices + 1]]
        )
        lengths = np.diff(np.searchsorted(excerpt_indices, tokens.bounds))
        columns = [
            to_list_array(seeds, np.bincount(doc_indices, minlength=len(texts))),
            to_list_array(
                np.where(
                    np.isin(excerpt_indices, covered_indices),
                    tokens.hashes[excerpt_indices],
                    _GAP_TOKEN,
                ),
                lengths,
            ),
            to_list_array(
                (excerpt_indices - np.repeat(tokens.bounds[:-1], lengths)).astype(
                    np.int32
                ),
                lengths,
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["seeds", "excerpt", "places"])

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        excerpts = pa.RecordBatch.from_struct_array(
            map_blocks(extract_block, batch["text"])
        )
        for name in DOC_KEY_COLUMNS:
            excerpts = excerpts.append_column(name, batch[name])
        return excerpts.filter(pc.greater(pc.list_value_length(excerpts["seeds"]), 0))

    return (
        keyed_docs.select(*DOC_KEY_COLUMNS, F.make_valid_utf8("row.text").alias("text"))
        .mapInArrow(
            lambda batches: map(extract_batch, batches),
            "seeds array<long>, excerpt array<long>, places array<int>, doc long, twin long",
        )
        .dropDuplicates(DOC_KEY_COLUMNS)
    )


def _build_seed_index(seeds: DataFrame, spec: TilingSpec) -> DataFrame:
    """Build an inverted index of seeds, pruning frequent ones that cannot cause a leak alone.

    A seed shared by many items would join each of them to every document that contains it. To limit
    this fan-out, an item's most frequent seeds are pruned as long as the tokens they cover
    (`stock_tokens`) stay below `min_coverage`. Any leak must then match a remaining seed.
    """
    seed_counts = seeds.groupBy("seed").count()
    seeds_with_counts = salted_join(
        seeds, seed_counts, ["seed"], ["item", "place"], seed_counts
    )
    token_offsets = F.sequence("place", F.col("place") + spec.min_match - 1)
    frequency_window = Window.partitionBy("item").orderBy(F.desc("count"))
    cumulative_coverage = (
        seeds_with_counts.select(
            "item", "size", "count", F.explode(token_offsets).alias("token")
        )
        .groupBy("item", "size", "token")
        .agg(F.max("count").alias("count"))
        .withColumn("tokens", F.count("*").over(frequency_window))
    )
    is_prunable = F.col("tokens") / F.col("size") < spec.min_coverage
    cutoffs = cumulative_coverage.groupBy("item").agg(
        F.max(F.when(~is_prunable, F.col("count"))).alias("max_count"),
        F.max(F.when(is_prunable, F.col("tokens")).otherwise(0)).alias("stock_tokens"),
    )
    return (
        seeds_with_counts.join(cutoffs, "item")
        .where(F.col("count") <= F.col("max_count"))
        .groupBy("item", "size", "stock_tokens", "seed")
        .agg(F.count("*").alias("uses"))
    )


def _find_candidate_pairs(
    excerpts: DataFrame, seed_index: DataFrame, spec: TilingSpec
) -> DataFrame:
    """Return document-item pairs that could reach `min_coverage` if no shared seeds overlapped."""
    doc_seeds = excerpts.select(
        *DOC_KEY_COLUMNS, F.explode(F.array_distinct("seeds")).alias("seed")
    )
    coverage_upper_bound = (
        F.max("stock_tokens") + spec.min_match * F.sum("uses")
    ) / F.max("size")
    return (
        salted_join(doc_seeds, seed_index, ["seed"], DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS, "item")
        .agg(coverage_upper_bound.alias("reach"))
        .where(F.col("reach") >= spec.min_coverage)
        .drop("reach")
    )


def _compute_tiles(spec: TilingSpec) -> Column:
    """Return a column of the tiles that match an item's `tokens` to a document's `excerpt`."""

    def tile_pair(*lists: pa.ListScalar) -> list[tuple[int, int, int]]:
        item, excerpt, offsets = (scalar.values.to_numpy() for scalar in lists)
        tiles = find_greedy_tiles(
            item.view(np.uint64), excerpt.view(np.uint64), spec.min_match
        )
        return [
            (item_start, offsets[excerpt_start], length)
            for item_start, excerpt_start, length in sorted(tiles)
        ]

    @F.arrow_udf("array<struct<item_start: int, doc_start: int, length: int>>")
    def tile_batch(items: pa.Array, excerpts: pa.Array, offsets: pa.Array) -> pa.Array:
        return pa.array(map(tile_pair, items, excerpts, offsets), pa.list_(_TILE_TYPE))

    return tile_batch("tokens", "excerpt", "places")
