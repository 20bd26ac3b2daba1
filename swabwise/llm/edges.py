"""Find the edges of a corpus's de Bruijn graph that are visited more than once.

Each word k-gram is an edge, and each occurrence of it is a *visit*. One Spark row per visit would
be many times the size of the corpus, so edges are bucketed by their minimizer, the smallest hash of
their short n-grams. Adjacent edges usually share a minimizer and are shuffled as a single row.

Bucket skew has two causes. One is an edge with many visits, so each block of texts is deduplicated
map-side and emits only one visit per edge. The other is a hot minimizer shared by many distinct
edges; those edges are bucketed by their own hash instead.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.llm.rows import DOC_KEY_COLUMNS, uniform_hash
from swabwise.llm.staging import scratch_tables, get_shuffle_partitions
from swabwise.llm.words import (
    to_list_array,
    iter_block_slices,
    enumerate_runs,
    karp_rabin,
    ngrams,
    is_run_start,
    splitmix64_mix,
    split_words,
)

# Segments are split at multiples of this source offset, which bounds later row and group sizes.
EDGES_PER_PAGE = 256

_MINIMIZER_WORDS = 4
_BLOCK_BYTES = 4 << 20
_BUCKET_EDGES = 1 << 19
_BUCKETS_PER_PARTITION = 4
_SAMPLE_SHARE = 0.01
_MAX_HOT_MINIMIZERS = 1 << 20

# Visits are the columns of a matrix with rows (doc, twin, start, edge, minimizer). Revisits hold
# their own (doc, twin, start) and their source's, and advance by _NEXT_EDGE_OFFSET in a segment.
_PLACE, _EDGE, _MINIMIZER = slice(0, 3), 3, 4
_NEXT_EDGE_OFFSET = np.array([[0], [0], [1]] * 2)
_SEGMENT_COLUMNS = (
    "doc",
    "twin",
    "start",
    "source_doc",
    "source_twin",
    "entry",
    "exit",
)
_SHUFFLE_SCHEMA = (
    "bucket long, doc long, twin long, start long, settled boolean, content array<long>"
)


def find_repeated_segments(texts: DataFrame, k: int) -> DataFrame:
    """Find segments of previously visited edges in distinct documents (DOC_KEY_COLUMNS, `text`).

    A segment begins at word `start` and repeats the edges of its source (`source_doc`,
    `source_twin`) from word `entry` up to `exit`. Every visit except an edge's first belongs to
    exactly one segment. Edges are compared by 64-bit hash.
    """
    num_buckets, hot_minimizers = _plan_buckets(texts, k)

    def map_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for visits in _iter_visits_by_block(batches, k):
            first_visits, segments = _deduplicate_visits(visits)
            keys = np.where(
                np.isin(first_visits[_MINIMIZER], hot_minimizers),
                first_visits[_EDGE],
                first_visits[_MINIMIZER],
            )
            run_starts = np.flatnonzero(
                is_run_start(keys) | _is_segment_start(first_visits[_PLACE])
            )
            edges = to_list_array(
                first_visits[_EDGE], np.diff(run_starts, append=len(keys))
            )
            yield _pack_shuffle_batch(
                keys[run_starts],
                num_buckets,
                first_visits[_PLACE, run_starts],
                edges,
                settled=False,
            )
            sources = to_list_array(
                segments[3:].T.ravel(), np.full(segments.shape[1], 4)
            )
            yield _pack_shuffle_batch(
                segments.sum(axis=0),
                num_buckets,
                segments[_PLACE],
                sources,
                settled=True,
            )

    segment_schema = ", ".join(f"{name} long" for name in _SEGMENT_COLUMNS)
    return (
        texts.mapInArrow(map_to_buckets, _SHUFFLE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_deduplicate_bucket, segment_schema)
    )


def _plan_buckets(texts: DataFrame, k: int) -> tuple[int, np.ndarray]:
    """Return the bucket count and the hot minimizers that would each fill over half a bucket.

    Both are estimated from a sample. They affect load balancing only, not the result.
    """

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for visits in _iter_visits_by_block(batches, k):
            minimizer_counts = np.unique(visits[_MINIMIZER], return_counts=True)
            yield pa.record_batch(list(minimizer_counts), names=["minimizer", "edges"])

    sample = texts.where(uniform_hash(*DOC_KEY_COLUMNS) < _SAMPLE_SHARE)
    with scratch_tables(texts.sparkSession, "minimizers") as stage:
        partial_counts = stage(
            sample.mapInArrow(count_edges, "minimizer long, edges long")
        )
        num_sampled_edges = partial_counts.select(F.sum("edges")).first()[0] or 0
        min_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(
            texts.sparkSession
        )
        num_buckets = max(
            min_buckets, int(num_sampled_edges / _SAMPLE_SHARE / _BUCKET_EDGES)
        )
        totals = partial_counts.groupBy("minimizer").agg(F.sum("edges").alias("edges"))
        hot_minimizers = totals.where(
            F.col("edges") > max(k, num_sampled_edges / num_buckets / 2)
        )
        top_minimizers = hot_minimizers.orderBy(F.desc("edges")).limit(
            min(2 * num_buckets, _MAX_HOT_MINIMIZERS)
        )
        return num_buckets, top_minimizers.toArrow()["minimizer"].to_numpy()


def _iter_visits_by_block(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[np.ndarray]:
    """Yield the visits in each block of texts, hashing in cache-sized chunks for speed."""
    for batch in batches:
        for block in (
            batch[rows] for rows in iter_block_slices(batch["text"], _BLOCK_BYTES)
        ):
            yield np.hstack(
                [
                    _extract_edge_visits(block[rows], k)
                    for rows in iter_block_slices(block["text"])
                ]
            )


def _extract_edge_visits(texts: pa.RecordBatch, k: int) -> np.ndarray:
    words = split_words(texts["text"])
    edges = ngrams(words, k)
    ngram_size = min(k, _MINIMIZER_WORDS)
    starts = np.arange(max(len(words.hashes) - ngram_size + 1, 0))
    min_hashes = _rolling_min(
        karp_rabin(words.hashes, starts, starts + ngram_size), k - ngram_size + 1
    )
    minimizers = min_hashes[words.bounds[edges.owners] + edges.places]
    doc, twin = (texts[name].to_numpy()[edges.owners] for name in DOC_KEY_COLUMNS)
    return np.stack(
        [doc, twin, edges.places, edges.hashes.view("i8"), minimizers.view("i8")]
    )


def _rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _pack_shuffle_batch(
    keys: np.ndarray,
    num_buckets: int,
    positions: np.ndarray,
    content: pa.Array,
    settled: bool,
) -> pa.RecordBatch:
    """Build shuffle rows whose `content` is a run of edges or, if `settled`, a segment's source."""
    bucket_ids = (splitmix64_mix(keys.view(np.uint64)) % num_buckets).view(np.int64)
    columns = [bucket_ids, *positions, np.full(len(keys), settled), content]
    return pa.record_batch(
        columns, names=["bucket", *_SEGMENT_COLUMNS[_PLACE], "settled", "content"]
    )


def _deduplicate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one bucket's segments, periodically reducing buffered visits to distinct edges."""
    buffer = [np.empty((4, 0), np.int64)]
    for batch in batches:
        positions, content = _unpack_shuffle_batch(batch.filter(batch["settled"]))
        yield _segments_to_batch(
            np.concatenate([positions, content.flatten().to_numpy().reshape(-1, 4).T])
        )

        positions, content = _unpack_shuffle_batch(
            batch.filter(pc.invert(batch["settled"]))
        )
        row_indices, offsets = enumerate_runs(content.value_lengths().to_numpy())
        doc, twin, start = positions.take(row_indices, axis=1)
        buffer.append(
            np.stack([doc, twin, start + offsets, content.flatten().to_numpy()])
        )
        if sum(visits.shape[1] for visits in buffer[1:]) > 2 * _BUCKET_EDGES:
            first_visits, segments = _deduplicate_visits(np.hstack(buffer))
            buffer = [first_visits]
            yield _segments_to_batch(segments)
    yield _segments_to_batch(_deduplicate_visits(np.hstack(buffer))[1])


def _unpack_shuffle_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    return (
        np.stack([batch[name].to_numpy() for name in _SEGMENT_COLUMNS[_PLACE]]),
        batch["content"],
    )


def _segments_to_batch(segments: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(segments), names=_SEGMENT_COLUMNS)


def _deduplicate_visits(visits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's earliest visit, and later visits as segments with that visit as source.

    A repeat within a document uses the previous visit in that document as its source instead. A
    word repeated 1,000 times then yields one segment, not 1,000 with the same source position.
    """
    order = np.argsort(visits[_EDGE])
    is_group_start = is_run_start(visits[_EDGE][order])
    is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
    order = order[is_repeated]
    is_group_start = is_group_start[is_repeated]
    group_ids = np.cumsum(is_group_start) - 1
    group_starts = np.flatnonzero(is_group_start)
    order = np.sort(group_ids << 32 | order) & 0xFFFFFFFF
    positions = visits[_PLACE].take(order, axis=1)

    is_earliest = np.ones(len(order), bool)
    for field in positions:
        candidates = np.where(is_earliest, field, np.iinfo(np.int64).max)
        is_earliest &= field == np.minimum.reduceat(candidates, group_starts)[group_ids]
    source_indices = np.arange(visits.shape[1])
    source_indices[order] = order[is_earliest][group_ids]
    same_doc_repeats = np.flatnonzero(
        ~(is_group_start | is_run_start(positions[0]) | is_run_start(positions[1]))
    )
    source_indices[order[same_doc_repeats]] = order[same_doc_repeats - 1]

    is_first = source_indices == np.arange(len(source_indices))
    revisit_indices = np.flatnonzero(~is_first)
    revisits = np.concatenate(
        [
            visits[_PLACE].take(indices, axis=1)
            for indices in (revisit_indices, source_indices[revisit_indices])
        ]
    )
    starts = np.flatnonzero(
        _is_segment_start(revisits) | (revisits[-1] % EDGES_PER_PAGE == 0)
    )
    exits = revisits[-1, starts] + np.diff(starts, append=len(revisit_indices))
    return visits.compress(is_first, axis=1), np.vstack(
        [revisits.take(starts, axis=1), exits]
    )


def _is_segment_start(positions: np.ndarray) -> np.ndarray:
    """Return a mask of the columns whose edge does not directly follow the previous column's."""
    return (np.diff(positions, prepend=-2) != _NEXT_EDGE_OFFSET[: len(positions)]).any(
        axis=0
    )
