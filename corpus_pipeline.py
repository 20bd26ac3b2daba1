"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage.
Retained rows pass through unchanged, including extra columns; the last stage adds `shard` and
`slot`. Every stage returns an empty DataFrame for empty input and never truncates text.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swabwise.llm.decontamination import drop_contaminated
from swabwise.llm.jaccard_join import drop_near_duplicates
from swabwise.llm.mixing import mix_sources
from swabwise.llm.quality import drop_low_quality
from swabwise.llm.queries import SHARDS, compute_mixing_rates, train_quality_classifier
from swabwise.llm.sharding import assign_shards, write_shards
from swabwise.llm.staging import materialize
from swabwise.llm.tables import read_corpus_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on their labels in `data_dir`.

    Null text is treated as empty, and duplicate rows get the same prediction. If there are no
    labels, no rows are dropped.
    """
    return drop_low_quality(docs, train_quality_classifier(spark, docs, data_dir))


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID in each group (nulls last).

    Identical rows count as duplicates. Rows with null or empty text never match and are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop every row containing at least half of a benchmark item, regardless of ID or duplicates.

    Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of the word count.

    Upsampled rows keep their doc_id. Null and empty texts count as zero words and are sampled at
    their source's rate.
    """
    return mix_sources(docs, compute_mixing_rates(docs))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every row, including duplicates and nulls, a slot in a shard with the corpus's mix."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each to shared storage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data directory and write the shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet tables"
    )
    parser.add_argument("shard_dir", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    write_shards(run(builder.getOrCreate(), args.data_dir), args.shard_dir)


if __name__ == "__main__":
    main()
