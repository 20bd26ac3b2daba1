"""Queries that run each corpus operator with production settings on a data directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swabwise.llm import mixing
from swabwise.llm.boosting import BoostedTrees
from swabwise.llm.decontamination import flag_contaminated
from swabwise.llm.exact_dedup import find_exact_duplicates
from swabwise.llm.jaccard_join import cluster_near_duplicates
from swabwise.llm.language_id import fit_language_model, identify_languages
from swabwise.llm.licenses import scan_licenses
from swabwise.llm.line_dedup import dedup_lines
from swabwise.llm.quality import fit_quality_model, score_quality
from swabwise.llm.sharding import assign_shards
from swabwise.llm.substring_dedup import dedup_substrings
from swabwise.llm.tables import read_corpus_table

SHARDS = 40
_RECORD_OVERHEAD_BYTES = 16
_SOURCE_WEIGHTS = (5, 2, 1)


def held_out() -> Column:
    """Return whether a doc_id is in the 25% holdout split. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> BoostedTrees:
    """Train the quality classifier on `docs` with labels from `data_dir`, excluding the holdout."""
    return fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out())
    )


def compute_mixing_rates(docs: DataFrame) -> DataFrame:
    """Compute sampling rates with cyclic weights 5, 2, 1, a 150% word budget and a 2x rate cap."""
    weighted_df = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(docs), _SOURCE_WEIGHTS
    )
    return mixing.compute_sampling_rates(weighted_df, volume=1.5, max_rate=2)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained without the holdout split."""
    docs = _read_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out(), "lang_pred", "score", "lang_share"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count and the number of words it adds to the mix (`taken`)."""
    docs = _read_documents(spark, data_dir)
    copies_df = mixing.count_copies(docs, compute_mixing_rates(docs))
    sized_df = copies_df.withColumn("size", mixing.count_words("text"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return sized_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination and report each document's highest benchmark item coverage."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    flagged_df = flag_contaminated(_read_documents(spark, data_dir), benchmark_df)
    return flagged_df.select(
        "doc_id", "contaminated", "coverage", "leaked_items", "item_id"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the holdout split."""
    docs = _read_documents(spark, data_dir)
    scored_df = score_quality(docs, train_quality_classifier(spark, docs, data_dir))
    return scored_df.select("doc_id", held_out(), "score", "predicted")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and return each document's line counts and remaining text."""
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    clusters_df = cluster_near_duplicates(_read_documents(spark, data_dir))
    return clusters_df.select("doc_id", "class_id", "links", "class_size", "kept")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word windows and return word counts and a digest of each remaining text."""
    deduped_df = dedup_substrings(_read_documents(spark, data_dir))
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and its highest notice containment."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.size("licenses") > 0).alias("has_notice"),
        F.array_join("licenses", ",").alias("licenses"),
        F.coalesce(F.array_max("license_matches.containment"), F.lit(0.0)).alias(
            "containment"
        ),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shard row counts differ by at most one."""
    content = F.coalesce("text", F.lit(""))
    manifest_df = _read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.octet_length(content).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(
        manifest_df, SHARDS, shuffle_by=("doc_id", "text_crc32")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
