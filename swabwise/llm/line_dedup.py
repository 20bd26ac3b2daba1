"""Line-level deduplication using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swabwise.llm.joins import salted_join
from swabwise.llm.rows import DOC_KEY_COLUMNS, nest_with_doc_key, unnest_columns
from swabwise.llm.staging import scratch_tables, materialize
from swabwise.operators.skew import with_shuffle_hint

_WHITESPACE_CHARS = " \t\r\x0b\x0c"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def dedup_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from `text` every line covered by a window that duplicates an earlier window.

    Windows are ordered by doc_id (nulls last), then by position in the text. Duplicates are detected
    on the original input, before any removal. Lines are split on line feeds and trimmed for
    comparison; an all-blank window is never a duplicate. Adds `n_lines`, `n_removed` and
    `removed_lines`, which holds the merged zero-based spans [`start`, `end`).

    Null and empty texts have no lines and are unchanged, as is any text shorter than a window.
    Different texts with the same ID are ordered by hash. Duplicate rows count as one document and
    get identical results. Empty input produces empty output.
    """
    if window_lines < 1:
        raise ValueError("a window must have at least one line")
    nested_df = nest_with_doc_key(docs)
    text = F.col("row.text")
    spans = F.col("spans")
    lines = F.col("lines")
    spans_df = with_shuffle_hint(_find_duplicate_spans(nested_df, window_lines))
    joined_df = nested_df.join(spans_df, DOC_KEY_COLUMNS, "left").withColumn(
        "lines", F.split(text, "\n")
    )
    removed_spans = F.coalesce(spans, F.array().cast(_SPANS_TYPE))
    return unnest_columns(
        joined_df,
        text=F.when(spans.isNull(), text).otherwise(
            F.array_join(_remove_spans(lines, spans), "\n")
        ),
        n_lines=F.when(text != "", F.size(lines)).otherwise(0).cast("long"),
        n_removed=F.aggregate(
            removed_spans, F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
        ),
        removed_lines=removed_spans,
    )


def _find_duplicate_spans(nested_df: DataFrame, window_lines: int) -> DataFrame:
    """Return the line `spans` to remove for each document that has duplicate windows."""
    position = F.struct(*DOC_KEY_COLUMNS, "start")
    with scratch_tables(nested_df.sparkSession, "line-windows") as stage:
        windows_df = stage(_hash_line_windows(nested_df, window_lines))
        duplicates_df = stage(
            windows_df.groupBy("digest")
            .agg(F.min(position).alias("first"), F.count("*").alias("count"))
            .where(F.col("count") > 1)
        )
        earliest_df = duplicates_df.select("digest", "first")
        starts_df = (
            salted_join(
                windows_df,
                earliest_df,
                ["digest"],
                [*DOC_KEY_COLUMNS, "start"],
                counts=duplicates_df,
            )
            .where(position != F.col("first"))
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(F.sort_array(F.collect_set("start")).alias("starts"))
        )
        spans = _merge_windows(F.col("starts"), window_lines).alias("spans")
        return materialize(starts_df.select(*DOC_KEY_COLUMNS, spans), "repeated-lines")


def _hash_line_windows(nested_df: DataFrame, window_lines: int) -> DataFrame:
    """Return the start line index and a 128-bit digest for each non-blank window."""
    lines = F.transform(
        F.split("row.text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS))
    )
    num_windows = F.size("lines") - window_lines + 1
    content = F.array_join(F.slice("lines", F.col("start") + 1, window_lines), "\n")
    digest = F.unhex(F.left(F.sha2(content, 256), F.lit(32)))
    return (
        nested_df.select(*DOC_KEY_COLUMNS, lines.alias("lines"))
        .withColumn(
            "start",
            F.explode(F.when(num_windows > 0, F.sequence(F.lit(0), num_windows - 1))),
        )
        .where(F.octet_length(content) >= window_lines)
        .select(*DOC_KEY_COLUMNS, "start", digest.alias("digest"))
    )


def _merge_windows(starts: Column, length: int) -> Column:
    """Merge overlapping or adjacent fixed-length windows into spans. `starts` must be ascending."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return F.coalesce(later - earlier > length, F.lit(True))

    first_starts = F.filter(
        starts, lambda start, i: has_gap(F.get(starts, i - 1), start)
    )
    last_starts = F.filter(
        starts, lambda start, i: has_gap(start, F.get(starts, i + 1))
    )
    spans = F.zip_with(
        first_starts, last_starts, lambda first, last: F.struct(first, last + length)
    )
    return spans.cast(_SPANS_TYPE)


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by `spans`, which must be in ascending order."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(lines))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )
