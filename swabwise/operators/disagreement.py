"""Pairwise comparison of triage tools on the cases that both have scored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swabwise.functions.verdicts import predict_label
from swabwise.operators.evaluation import filter_valid_scores
from swabwise.operators.skew import with_shuffle_hint


def compute_model_disagreement(scores: DataFrame, cases: DataFrame) -> DataFrame:
    """Compute shared cases, correctness counts and mean absolute risk difference per tool pair.

    Uses each named tool's latest score per case. To avoid generating pairs for every case, cases
    are aggregated by ranking (`line_up`): the tools ordered by risk, each with a correctness flag.
    Within a ranking, the absolute differences between two tools add up to the difference of their
    risk sums, so pairwise metrics can be derived from those sums.
    """
    ranking_totals = _aggregate_by_model_ranking(
        _get_latest_scores_per_case(scores).join(with_shuffle_hint(cases), "case_id")
    )
    pairs = ranking_totals.select(
        "cases",
        "seat",
        "risk_sum",
        F.col("line_up")[F.col("seat")].alias("own"),
        F.posexplode("line_up").alias("other_seat", "other"),
    ).filter(F.col("seat") != F.col("other_seat"))

    # Each pair appears twice: add the higher position's risk sum and subtract the lower one's.
    is_higher = F.col("seat") > F.col("other_seat")
    risk_diff = F.sum(
        F.when(is_higher, F.col("risk_sum")).otherwise(-F.col("risk_sum"))
    )
    a = F.least("own", "other")
    b = F.greatest("own", "other")

    def count_cases_where(condition: Column) -> Column:
        return F.sum(F.when(is_higher & condition, F.col("cases")).otherwise(0))

    shared_count = count_cases_where(F.lit(True))
    return pairs.groupBy(a["model"].alias("model_a"), b["model"].alias("model_b")).agg(
        shared_count.alias("shared_cases"),
        count_cases_where(a["right"] & b["right"]).alias("both_right"),
        count_cases_where(a["right"] & ~b["right"]).alias("only_a_right"),
        count_cases_where(~a["right"] & b["right"]).alias("only_b_right"),
        count_cases_where(~a["right"] & ~b["right"]).alias("both_wrong"),
        (F.abs(risk_diff) / shared_count).alias("mean_risk_gap"),
    )


def _get_latest_scores_per_case(scores: DataFrame) -> DataFrame:
    """Collect each tool's latest (risk, model), lowest risk first, per case with multiple tools."""
    latest_scores = (
        filter_valid_scores(scores)
        .filter(F.col("model_name").isNotNull())
        .groupBy("case_id", F.col("model_name").alias("model"))
        .agg(F.max_by("p_positive", F.struct("scored_at", "score_id")).alias("risk"))
    )
    return (
        latest_scores.groupBy("case_id")
        .agg(F.sort_array(F.collect_list(F.struct("risk", "model"))).alias("scores"))
        .filter(F.size("scores") > 1)
    )


def _aggregate_by_model_ranking(scored_cases: DataFrame) -> DataFrame:
    """Count cases and sum risks per ranking (`line_up`) and position within it (`seat`)."""

    def flag_correctness(score: Column) -> Column:
        is_correct = predict_label(score["risk"]) == F.col("label")
        return F.struct(score["model"].alias("model"), is_correct.alias("right"))

    return (
        scored_cases.withColumn("line_up", F.transform("scores", flag_correctness))
        .select("line_up", F.posexplode("scores.risk").alias("seat", "risk"))
        .groupBy("line_up", "seat")
        .agg(F.count("*").alias("cases"), F.sum("risk").alias("risk_sum"))
    )
