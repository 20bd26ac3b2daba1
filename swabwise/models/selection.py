"""Model comparison, tuning and backtesting. Each scans the cases once and reuses their counts."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swabwise.models.forest import (
    BALANCED_FOREST,
    DEEP_FOREST,
    SHALLOW_FOREST,
    Forest,
    ForestSpec,
    fit_forest,
)
from swabwise.models.network import (
    FULL_NETWORK,
    NETWORK_WITHOUT_SEX,
    NetworkSpec,
    fit_network,
)
from swabwise.models.scoring import predict
from swabwise.models.untrained import Untrained
from swabwise.operators.draws import pinned_split
from swabwise.operators.evaluation import (
    IS_CORRECT,
    compute_accuracy_and_loss,
    compute_confusion_matrix,
)
from swabwise.operators.splits import HOLDOUT, TEST, TRAIN, assign_folds, part
from swabwise.operators.tally import (
    CaseAggregator,
    aggregate_case_counts,
    with_empty_groups,
)
from swabwise.parallel import map_concurrently
from swabwise.schema import FEATURES
from swabwise.sources.small_frames import materialize

Spec = ForestSpec | NetworkSpec

MIN_TRAINING_CASES = 100
DEPTHS = (5, 10)
FOLDS = 3

CANDIDATE_SPECS = {
    "forest_depth10": DEEP_FOREST,
    "forest_depth5": SHALLOW_FOREST,
    "forest_balanced": BALANCED_FOREST,
    "net_all": FULL_NETWORK,
    "net_without_sex": NETWORK_WITHOUT_SEX,
}


def fit_and_predict(train: DataFrame, test: DataFrame, spec: Spec) -> DataFrame:
    """Fit a forest or a network on `train` and add its predictions to `test`."""
    is_forest = isinstance(spec, ForestSpec)
    model = fit_forest(train, spec) if is_forest else fit_network(train, spec)[-1]
    return predict(test, model.risk_table(train.sparkSession))


def compare_models(
    cases: DataFrame, candidates: Mapping[str, Spec] = CANDIDATE_SPECS
) -> DataFrame:
    """Compute each candidate's confusion matrix on the same stratified 20% holdout set."""
    counts = pinned_split(cases, HOLDOUT)

    def predict_holdout(name: str) -> DataFrame:
        predicted = fit_and_predict(
            part(counts, TRAIN), part(counts, TEST), candidates[name]
        )
        return predicted.withColumn("model_name", F.lit(name))

    predictions = _union_by_name(
        map_concurrently(cases.sparkSession, predict_holdout, candidates)
    )
    return compute_confusion_matrix(predictions, ["model_name"])


def search_depth(
    cases: DataFrame,
    depths: Sequence[int] = DEPTHS,
    num_folds: int = FOLDS,
    spec: ForestSpec = DEEP_FOREST,
) -> tuple[DataFrame, Forest | Untrained]:
    """Cross-validate the depths on shared folds, and refit the one with the lowest log loss.

    Returns one row of metrics per depth and the refitted forest. `chosen` marks the best depth,
    with ties going to the shallowest.
    """
    by_fold = aggregate_case_counts(
        assign_folds(cases, num_folds), spec.features, by=["fold"]
    )
    counts = materialize(with_empty_groups(by_fold, "fold", range(num_folds)))

    def predict_fold(trial: tuple[int, int]) -> DataFrame:
        depth, fold = trial
        train = counts.filter(f"fold != {fold}")
        test = counts.filter(f"fold = {fold}")
        predicted = fit_and_predict(train, test, replace(spec, max_depth=depth))
        return predicted.withColumn("max_depth", F.lit(depth))

    predictions = map_concurrently(
        cases.sparkSession, predict_fold, product(depths, range(num_folds))
    )
    is_best = F.row_number().over(Window.orderBy("loss", "max_depth")) == 1
    metrics = materialize(
        compute_accuracy_and_loss(
            _union_by_name(predictions), ["max_depth"]
        ).withColumn("chosen", is_best)
    )
    best_depth = metrics.filter("chosen").first()["max_depth"]
    return metrics, fit_forest(counts, replace(spec, max_depth=best_depth))


def backtest_monthly(cases: DataFrame, spec: Spec = DEEP_FOREST) -> DataFrame:
    """For each month of `reported_at`, evaluate a model trained on all prior months.

    `lookup_accuracy` is the baseline: predicting each profile's majority label in prior months.
    """
    monthly_cases = cases.withColumn(
        "month_start", F.trunc(F.to_date("reported_at"), "month")
    )
    counts = materialize(
        _with_history(aggregate_case_counts(monthly_cases, by=["month_start"]))
    )
    month = F.col("month_start")

    def predict_month(start: date) -> DataFrame:
        return fit_and_predict(
            counts.filter(month < start), counts.filter(month == start), spec
        )

    months = (
        counts.filter(F.col("train_cases") >= MIN_TRAINING_CASES)
        .select(month)
        .distinct()
    )
    predictions = map_concurrently(
        cases.sparkSession, predict_month, [start for [start] in months.collect()]
    )
    empty_predictions = counts.limit(0).withColumns(
        {"p_positive": F.lit(0.0), "prediction": F.lit(0)}
    )
    aggregator = CaseAggregator(counts)
    return (
        _union_by_name([empty_predictions, *predictions])
        .groupBy("month_start", "train_cases")
        .agg(
            aggregator.total().alias("cases"),
            aggregator.positives().alias("positives"),
            aggregator.share("lookup = label").alias("lookup_accuracy"),
            aggregator.share(IS_CORRECT).alias("accuracy"),
        )
    )


def _with_history(counts: DataFrame) -> DataFrame:
    """Add prior months' case count (`train_cases`) and per-profile majority label (`lookup`)."""
    prior_months = Window.orderBy(F.unix_date("month_start")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    positive_margin = F.expr("sum(if(label = 1, cases, -cases))").over(
        prior_months.partitionBy(*FEATURES)
    )
    return counts.withColumns(
        {
            "train_cases": F.sum("cases").over(prior_months),
            "lookup": F.when(positive_margin > 0, 1).otherwise(0),
        }
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
