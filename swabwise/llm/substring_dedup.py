"""Exact substring deduplication using a compacted de Bruijn graph.

The words of each nonbranching path are extracted once from its source document. Each document is
then joined to the path segments it traverses. Candidate matches are verified word by word before
removal, so a hash collision can never cause a false removal.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.llm.de_bruijn import PAGE_KEY, compact_paths, merge_segments_into_walks
from swabwise.llm.edges import find_repeated_segments
from swabwise.llm.joins import salted_join
from swabwise.llm.rows import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    nest_with_doc_key,
    unnest_columns,
)
from swabwise.llm.staging import scratch_tables, materialize
from swabwise.llm.words import TokenizedTexts, map_blocks, split_words

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = "text binary, n_words long, n_removed long, removed_words array<struct<start: long, end: long>>"


def dedup_substrings(docs_df: DataFrame, window_size: int = 20) -> DataFrame:
    """Remove from `text` every word in a `window_size`-word window that has an earlier occurrence.

    Occurrences are ordered by doc_id (nulls last), then by start position. Duplicates are detected
    on the original input, before any removal. Words are split on ASCII whitespace and compared
    without normalization. Whitespace following a removed word is dropped; all other whitespace is
    preserved. Adds `n_words`, `n_removed` and `removed_words` (zero-based [start, end) word spans).

    Null and empty texts have no words and are unchanged, as are all texts shorter than a window.
    Different texts with the same ID are ordered by hash. Duplicate rows count as one document and
    all get the same result. Empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("a window must have at least one word")
    rows_df, texts_df = _get_rows_and_distinct_texts(nest_with_doc_key(docs_df))
    with scratch_tables(docs_df.sparkSession, "de-bruijn") as stage:
        walks_df = stage(
            merge_segments_into_walks(
                stage(find_repeated_segments(texts_df, window_size))
            )
        )
        paths_df = stage(
            _with_path_words(compact_paths(walks_df), texts_df, window_size)
        )
        candidates_df = materialize(
            _build_candidate_matches(walks_df, paths_df, window_size),
            "repeated-passages",
        )

    @F.arrow_udf(_RESULT_SCHEMA)
    def deduplicate_udf(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        return map_blocks(
            lambda *block: _deduplicate_block(*block, window_size), texts, candidates
        )

    result = F.col("result")
    return unnest_columns(
        rows_df.join(candidates_df, DOC_KEY_COLUMNS, "left").withColumn(
            "result", deduplicate_udf("row.text", "claims")
        ),
        text=F.coalesce(result.text.cast("string"), "row.text"),
        n_words=result.n_words,
        n_removed=result.n_removed,
        removed_words=result.removed_words,
    )


def find_verified_spans(
    words: list[bytes], candidates: list[dict], window_size: int
) -> np.ndarray:
    """Return merged (start, end) spans of the windows where `words` match a candidate `passage`."""
    covered = np.zeros(len(words), bool)
    for candidate in candidates:
        start, passage = candidate["start"], candidate["passage"].split()
        actual_words = words[start : start + len(passage)]
        if actual_words == passage:
            covered[start : start + len(actual_words)] = True
            continue
        for run_start, run_end in _find_true_runs(
            np.array([a == b for a, b in zip(actual_words, passage)])
        ):
            covered[start + run_start : start + run_end] |= (
                run_end - run_start >= window_size
            )
    return _find_true_runs(covered)


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _get_rows_and_distinct_texts(rows_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all rows and the distinct document texts, shuffling only rows with duplicate IDs.

    Rows with a unique ID get `twin` = 0, since every edge carries it and zeros compress well.
    """
    duplicate_ids_df = materialize(
        rows_df.groupBy("doc").count().where(F.col("count") > 1), "reused-ids"
    )
    unique_df = rows_df.join(duplicate_ids_df, "doc", "left_anti").withColumn(
        "twin", F.lit(0).cast("long")
    )
    duplicates_df = rows_df.join(duplicate_ids_df, "doc", "left_semi")
    columns = [*DOC_KEY_COLUMNS, "row.text"]
    return unique_df.unionByName(duplicates_df), unique_df.select(columns).union(
        duplicates_df.select(columns).distinct()
    )


def _with_path_words(
    paths_df: DataFrame, texts_df: DataFrame, window_size: int
) -> DataFrame:
    """Add the `words` of each path, read from its source document."""
    source_key = PAGE_KEY[:2]
    paths_by_source_df = paths_df.groupBy(*source_key).agg(
        F.collect_list(F.struct("page", "head", "tail")).alias("paths")
    )
    length = F.col("tail") - F.col("head") + window_size - 1
    words = F.slice("words", (F.col("head") + 1).cast("int"), length.cast("int"))
    return (
        texts_df.toDF(*source_key, "text")
        .join(paths_by_source_df, source_key)
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
        .select(*source_key, "words", F.inline("paths"))
        .withColumn("words", words)
    )


def _build_candidate_matches(
    walks_df: DataFrame, paths_df: DataFrame, window_size: int
) -> DataFrame:
    """Collect the candidate (`start`, `passage`) path matches for each document that has walks."""
    overlap_start = F.greatest("entry", "head")
    overlap_end = F.least("exit", "tail")
    offset = overlap_start - F.col("head")
    length = overlap_end - overlap_start + window_size - 1
    passage = F.array_join(
        F.slice("words", (offset + 1).cast("int"), length.cast("int")), " "
    )
    candidate = F.struct(
        (F.col("start") + overlap_start - F.col("entry")).alias("start"),
        passage.cast("binary").alias("passage"),
    )
    return (
        salted_join(walks_df, paths_df, PAGE_KEY, [*DOC_KEY_COLUMNS, "start"])
        .where(overlap_start < overlap_end)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_list(candidate).alias("claims"))
    )


def _deduplicate_block(
    texts: pa.Array, candidates: pa.Array, window_size: int
) -> pa.Array:
    """Return a result struct per text in a block; `text` is null if there were no candidates."""
    words = split_words(texts)
    deduped_texts = [None] * len(texts)
    spans = [[]] * len(texts)
    removed_counts = np.zeros(len(texts), np.int64)
    for row, row_candidates in enumerate(candidates.to_pylist()):
        if row_candidates:
            content = words.data[words.offsets[row] : words.offsets[row + 1]]
            verified_spans = find_verified_spans(
                content.split(), row_candidates, window_size
            )
            deduped_texts[row], spans[row] = _remove_spans(
                words, row, verified_spans
            ), list(map(tuple, verified_spans.tolist()))
            removed_counts[row] = np.diff(verified_spans).sum()
    return pa.StructArray.from_arrays(
        [
            pa.array(deduped_texts, pa.binary()),
            words.counts,
            removed_counts,
            pa.array(spans, _SPANS_TYPE),
        ],
        ["text", "n_words", "n_removed", "removed_words"],
    )


def _remove_spans(words: TokenizedTexts, row: int, spans: np.ndarray) -> bytes:
    """Return the text at index `row` with the given word spans removed."""
    end = words.offsets[row + 1] - 1
    starts = np.append(words.starts[words.bounds[row] : words.bounds[row + 1]], end)
    boundaries = [words.offsets[row], *starts[spans.ravel()], end]
    return b"".join(
        words.data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
