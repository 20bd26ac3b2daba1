"""Tests for evaluation metrics against brute-force and MLlib references, including skewed data."""

import random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from swabwise.operators.evaluation import compute_accuracy_and_loss, sweep_thresholds
from swabwise.operators.ranking import compute_ranking_metrics, compute_bucket_edges
from swabwise.operators.skew import find_hot_keys, salted_join
from tests.support import make_df, collect_tuples

PREDICTION_SCHEMA = "label int, p_positive double, prediction int"


@pytest.fixture
def rows():
    rng = random.Random(11)
    risks = [
        rng.choice([-0.0, 0.0, 0.5, 0.5, 1.0, 5e-324, rng.random()]) for _ in range(400)
    ]
    return [
        (int(rng.random() < 0.2 + risk / 2), risk, int(risk >= 0.5)) for risk in risks
    ]


def test_accuracy_matches_mllib_evaluator(spark, rows):
    predictions = make_df(spark, PREDICTION_SCHEMA, rows)
    mllib_input = predictions.withColumn(
        "prediction", F.col("prediction").cast("double")
    )
    expected = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(
        mllib_input
    )
    assert compute_accuracy_and_loss(predictions).first().accuracy == pytest.approx(
        expected
    )


@pytest.mark.parametrize("edges", [None, [], [0.5], [-0.0, 0.1, 0.5, 0.9, 1.0]])
def test_ranking_metrics_match_brute_force_for_any_bucket_edges(spark, rows, edges):
    positives, negatives = (
        [risk for label, risk, _ in rows if label == target] for target in (1, 0)
    )
    auc = mean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
    avg_precision = mean(
        mean(label for label, risk, _ in rows if risk >= threshold)
        for threshold in positives
    )
    [result] = collect_tuples(
        compute_ranking_metrics(make_df(spark, PREDICTION_SCHEMA, rows), edges=edges)
    )
    assert result == pytest.approx((len(positives), len(negatives), auc, avg_precision))


@pytest.mark.parametrize("slices", [20, 5000])
def test_buckets_are_balanced_for_narrow_risk_range(spark, slices):
    risks = 0.3 + np.linspace(0, 1e-3, 100_000) ** 2
    edges = compute_bucket_edges(
        spark.createDataFrame(pa.table({"p_positive": risks})), slices
    )
    assert np.bincount(np.searchsorted(edges, risks)).max() < 3 * len(risks) / slices


def test_thresholds_are_inclusive(spark):
    predictions = make_df(
        spark, PREDICTION_SCHEMA, [(1, percent / 100, 0) for percent in range(101)]
    )
    actual = collect_tuples(
        sweep_thresholds(predictions), "threshold_percent", "true_positives"
    )
    assert actual == [(percent, 101 - percent) for percent in range(101)]


def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_key = F.expr("CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END")
    fact_df = session.range(9000).withColumn("key", skewed_key)
    dim_df = session.range(5000).selectExpr("id AS key", "-id AS partner")
    assert list(find_hot_keys(fact_df, "key")) == [1]

    joined = salted_join(fact_df, dim_df, "key", row_id="id")
    assert collect_tuples(joined) == collect_tuples(fact_df.join(dim_df, "key"))
    partition_counts = joined.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(key = 1) AS hot")
    )
    assert max(collect_tuples(partition_counts, "hot")) < (1000,)


def test_hot_key_detection_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    skewed_df = session.range(1_000_000).selectExpr(
        "if(id % 1000 < 150, id % 1000, -id) AS key"
    )
    assert set(find_hot_keys(skewed_df, "key")) == set(range(150))
