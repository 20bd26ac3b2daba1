"""Document quality classification using gradient-boosted trees on full-text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.llm.boosting import BoostedTrees, BoostingSpec, fit_trees
from swabwise.llm.rows import nest_columns, unnest_columns, uniform_hash
from swabwise.llm.staging import scratch_tables
from swabwise.llm.text_statistics import compute_statistics_matrix
from swabwise.llm.words import map_blocks

QUALITY_THRESHOLD = 0.7


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 40_000,
    spec: BoostingSpec = BoostingSpec(),
) -> BoostedTrees:
    """Train a classifier on text features, using the binary `quality` labels joined by `doc_id`.

    Training uses a seeded sample of at most `max_documents` labelled documents. Only their IDs and
    labels are broadcast, and features rather than texts are collected to the driver. Labels other
    than 0 and 1, null IDs and unmatched labels are ignored. Multiple labels for one ID are averaged,
    and duplicate documents count once. With no labels, the model scores every text 0.5.
    """

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return map_blocks(_compute_feature_arrays, texts)

    draw = uniform_hash(F.lit(spec.seed), "doc_id")
    with scratch_tables(docs.sparkSession, "quality-labels") as stage:
        valid_labels_df = stage(
            labels_df.select("doc_id", "quality")
            .where(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
            .join(docs.select("doc_id").distinct(), "doc_id")
        )
        sample_rate = max_documents / max(valid_labels_df.count(), 1)
        sampled_labels_df = (
            valid_labels_df.where(draw < sample_rate).orderBy(draw).limit(max_documents)
        )
        training_table = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels_df), "doc_id")
            .select("doc_id", "label", extract_features("text").alias("statistics"))
            .distinct()
            .orderBy(draw, "statistics")
            .limit(max_documents)
            .toArrow()
        )
    num_features = compute_statistics_matrix(pa.array([""])).shape[1]
    features = (
        training_table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    return fit_trees(features, training_table["label"].to_numpy(), spec)


def score_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add `score` (probability of good quality) and `predicted` (1 if score >= `threshold`, else 0).

    Scores depend only on the full, untruncated text, so nulls in other columns have no effect and
    duplicate rows get identical results. A null text is scored as an empty string. No shuffle is
    required, and empty input produces empty output.
    """

    def score_block(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_statistics_matrix(texts)))

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        return map_blocks(score_block, texts)

    score = F.col("score")
    nested_df = nest_columns(docs, score=predict_proba("text"))
    return unnest_columns(
        nested_df, score=score, predicted=(score >= threshold).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return rows scoring at least `threshold`, unchanged. A model fit on no labels keeps all rows."""
    if not model.training_rows:
        return docs
    scored_df = score_quality(nest_columns(docs, text=F.col("text")), model, threshold)
    return unnest_columns(scored_df.where(F.col("predicted") == 1))


def _compute_feature_arrays(texts: pa.Array) -> pa.Array:
    matrix = compute_statistics_matrix(texts)
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
