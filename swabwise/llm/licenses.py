"""License notice detection with MinHash LSH retrieval and shingle containment verification.

Texts are split into overlapping windows of shingles, and notices into chunks short enough to fit in
a window at any alignment. When a window and a chunk collide in any band, the region around the
window is compared with the full notice. Matching shuffles only these regions, not the full texts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swabwise.functions.columns import explode_rows
from swabwise.llm.license_notices import Notice, get_common_notices
from swabwise.llm.rows import DOC_KEY_COLUMNS, nest_with_doc_key, unnest_columns

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_MATCHES_TYPE = (
    "array<struct<start: int, end: int, license: string, containment: double>>"
)


@dataclass(frozen=True)
class ScanSpec:
    """Match threshold and LSH recall settings for a license scan.

    A notice matches when one region of a text contains at least `min_containment` of its shingles.
    Notices are broadcast in batches of at most `block_characters` characters, and the texts are
    scanned once per batch.
    """

    min_containment: float = 0.8
    miss_chance: float = 1e-4
    shingle_words: int = 3
    window_shingles: int = 8
    piece_shingles: int = 3
    block_characters: int = 100_000

    @property
    def stride(self) -> int:
        """Window stride that keeps every run of `piece_shingles` shingles inside some window."""
        return self.window_shingles - self.piece_shingles + 1

    @property
    def least_similarity(self) -> float:
        """Jaccard similarity of a window and a notice chunk that share exactly one shingle."""
        return 1 / (self.window_shingles + self.piece_shingles - 1)

    @property
    def bands(self) -> int:
        """Number of bands that caps the false negative rate at `miss_chance` for `least_similarity`.

        Each band holds one MinHash value. At such a low similarity, two values per band would need
        twenty times as much hashing for the same guarantee.
        """
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-self.least_similarity)
        )


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] | None = None,
    spec: ScanSpec = ScanSpec(),
) -> DataFrame:
    """Scan each full text and add its sorted `licenses` and the corresponding `license_matches`.

    Words are case-insensitive runs of letters and digits. Each match holds the `license`, the
    notice's `containment` and the zero-based word span [`start`, `end`). Each notice is reported
    once, at its highest containment, with ties going to the earliest position. When matches overlap,
    such as two versions of one license, only the highest-scoring ones are kept, including ties. A
    notice shorter than one shingle never matches.

    Null, empty and unlicensed texts get empty arrays. Nulls in other columns have no effect,
    duplicate rows get identical results, and empty input produces empty output.
    """
    notices = get_common_notices() if notices is None else notices
    if not notices:
        raise ValueError("there must be at least one notice")
    nested_df = nest_with_doc_key(docs)
    tokenized_df = nested_df.select(
        *DOC_KEY_COLUMNS, _tokenize("row.text").alias("words")
    )
    match_dfs = [
        _find_matches(
            tokenized_df, _build_notice_catalogue(docs.sparkSession, batch, spec), spec
        )
        for batch in _batch_notices(notices, spec.block_characters)
    ]
    doc_matches_df = (
        reduce(DataFrame.unionByName, match_dfs)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("match")).alias("rivals"))
        .select(
            *DOC_KEY_COLUMNS, _filter_best_matches(F.col("rivals")).alias("matches")
        )
    )
    matches = F.coalesce("matches", F.array().cast(_MATCHES_TYPE))
    return unnest_columns(
        nested_df.join(doc_matches_df, DOC_KEY_COLUMNS, "left"),
        licenses=F.sort_array(F.array_distinct(matches["license"])),
        license_matches=matches,
    )


def _batch_notices(
    notices: Sequence[Notice], max_batch_chars: int
) -> Iterator[list[Notice]]:
    batch, batch_chars = [], 0
    for notice in notices:
        if len(notice.text) > max_batch_chars:
            raise ValueError(f"a notice of {notice.license} is longer than a block")
        if batch_chars + len(notice.text) > max_batch_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append(notice)
        batch_chars += len(notice.text)
    yield batch


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(_WORD_PATTERN), 0)


def _build_shingles(words: Column, length: int) -> Column:
    """Return all shingles of `length` words as strings, in order."""
    shingles = F.transform(
        words, lambda _, i: F.array_join(F.slice(words, i + 1, length), " ")
    )
    return F.slice(shingles, 1, F.greatest(F.size(words) - length + 1, F.lit(0)))


def _build_notice_catalogue(
    spark: SparkSession, notices: Sequence[Notice], spec: ScanSpec
) -> DataFrame:
    notice_rows = explode_rows(
        {"notice": i, **notice._asdict()} for i, notice in enumerate(notices)
    )
    return (
        spark.range(1, numPartitions=1)
        .select(notice_rows)
        .select("notice", "license", _tokenize("text").alias("words"))
        .withColumn(
            "wanted",
            F.array_distinct(_build_shingles(F.col("words"), spec.shingle_words)),
        )
    )


def _compute_band_keys(
    tokenized_df: DataFrame, width: int, stride: int, spec: ScanSpec
) -> DataFrame:
    """Return one row per window of `words` and band, with the window `start` and the band `key`.

    The last window is padded to full width by repeating the final shingle. Only plain expressions
    are used, so whole-stage codegen fuses this and the following join into one loop without copying.
    """
    words = F.col("words")
    last_start = F.size("words") - spec.shingle_words

    def hash_shingle(offset: int) -> Column:
        shingle_start = F.least(F.col("start") + offset, last_start)
        return F.xxhash64(
            *[F.get(words, shingle_start + i) for i in range(spec.shingle_words)]
        )

    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(stride)))
    window = F.array(*[hash_shingle(offset) for offset in range(width)])
    permuted_hashes = [
        F.xxhash64("band", F.get("window", offset)) for offset in range(width)
    ]
    return (
        tokenized_df.withColumn("start", F.explode(starts))
        .select(
            "*",
            F.posexplode(F.array_repeat(window, spec.bands)).alias("band", "window"),
        )
        .select(
            *tokenized_df.columns,
            "start",
            F.least(*permuted_hashes, F.lit(None)).alias("key"),
        )
    )


def _find_matches(
    tokenized_df: DataFrame, catalogue_df: DataFrame, spec: ScanSpec
) -> DataFrame:
    """Return the best verified `match` for each document and notice."""
    chunks_df = _compute_band_keys(
        catalogue_df, spec.piece_shingles, spec.piece_shingles, spec
    ).select(
        "key",
        "notice",
        (F.col("start") + spec.window_shingles).alias("words_before"),
        (F.size("words") + 3 * spec.window_shingles).alias("region_words"),
    )
    region_start = F.greatest(F.col("start") - F.col("words_before"), F.lit(0))
    region = F.array_join(F.slice("words", region_start + 1, "region_words"), " ")
    candidates_df = (
        _compute_band_keys(tokenized_df, spec.window_shingles, spec.stride, spec)
        .join(F.broadcast(chunks_df), "key")
        .select(
            *DOC_KEY_COLUMNS,
            "notice",
            region_start.alias("origin"),
            region.alias("region"),
        )
        .distinct()
        .withColumn("region", F.split("region", " "))
        .withColumn("seen", _build_shingles(F.col("region"), spec.shingle_words))
    )

    hit_offsets = F.transform(
        "seen", lambda shingle, i: F.when(F.array_contains("wanted", shingle), i)
    )
    containment = F.size(F.array_intersect("wanted", "seen")) / F.size("wanted")
    match = F.struct(
        (F.col("origin") + F.array_min(hit_offsets)).alias("start"),
        (F.col("origin") + F.array_max(hit_offsets) + spec.shingle_words).alias("end"),
        "license",
        containment.alias("containment"),
    )
    return (
        candidates_df.join(F.broadcast(catalogue_df.drop("words")), "notice")
        .where(containment >= spec.min_containment)
        .select(*DOC_KEY_COLUMNS, "notice", match.alias("match"))
        .groupBy(*DOC_KEY_COLUMNS, "notice")
        .agg(
            F.min_by("match", F.struct(-F.col("match.containment"), "match")).alias(
                "match"
            )
        )
    )


def _filter_best_matches(matches: Column) -> Column:
    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other.start < match.end) & (match.start < other.end)
        return overlaps & (other.containment > match.containment)

    return F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: suppresses(other, match)),
    )
