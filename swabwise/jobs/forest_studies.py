"""End-to-end random forest studies, from raw CSV files to scored requests.

Each study parses the files once. Insights, splitting, training and evaluation all reuse the
aggregated counts from that scan. A run's tables and model are published atomically as one version
of `output_dir`, which can then be used as a model directory.
"""

from pyspark.sql import SparkSession

from swabwise.functions.verdicts import SHORT_TEMPLATES, get_advice_templates
from swabwise.jobs.inputs import delivered_cases
from swabwise.models.forest import (
    BALANCED_FOREST,
    DEEP_FOREST,
    SHALLOW_FOREST,
    fit_forest,
)
from swabwise.models.scoring import answer_requests, predict
from swabwise.models.store import publish_model
from swabwise.operators.correlation import ranked_label_correlations
from swabwise.operators.draws import pinned_split, random_split_tally
from swabwise.operators.evaluation import (
    IS_CORRECT,
    compute_accuracy_and_loss,
    compute_confusion_matrix,
)
from swabwise.operators.insights import (
    PREVIEW_ROWS,
    summary_aggregates,
    build_standard_insights,
)
from swabwise.operators.splits import IS_TEST, TEST, TRAIN_VAL_TEST, TRAIN, part
from swabwise.operators.tally import CaseAggregator, aggregate_case_counts
from swabwise.sources.case_files import Layout
from swabwise.sources.small_frames import from_rows, materialize
from swabwise.sources.tables import read_table_at


def forest_study(
    spark: SparkSession,
    case_dir: str,
    request_dir: str,
    output_dir: str,
    layout: Layout = Layout.LINES,
) -> None:
    """Report insights, evaluate a depth-10 forest on a random 20% holdout, and score requests.

    Writes `total`, `outcome_counts`, `symptom_prevalence`, `age_by_outcome`, `contact_by_outcome`,
    `answers`, and a one-row `summary` of the insights and test metrics.
    """
    requests = read_table_at(spark, request_dir, "score_requests")
    counts = materialize(
        random_split_tally(
            aggregate_case_counts(delivered_cases(spark, case_dir, layout))
        )
    )
    forest = fit_forest(part(counts, TRAIN), DEEP_FOREST)
    risk_table = forest.risk_table(spark)

    aggregator = CaseAggregator(counts)
    summary = predict(counts, risk_table).agg(
        *summary_aggregates(aggregator),
        aggregator.where(IS_TEST).alias("test_cases"),
        aggregator.share(IS_CORRECT, among=IS_TEST).alias("test_accuracy"),
    )
    publish_model(
        spark,
        forest,
        output_dir,
        risk_table=risk_table,
        answers=answer_requests(
            requests, risk_table, get_advice_templates(forest.training_cases)
        ),
        summary=summary,
        **build_standard_insights(counts),
    )


def shallow_forest_study(
    spark: SparkSession,
    case_dir: str,
    request_dir: str,
    output_dir: str,
    layout: Layout = Layout.LINES,
) -> None:
    """Preview the cases, evaluate a depth-5 forest, and score requests with short verdicts.

    Writes `preview`, the same insight tables as `forest_study`, `test_scores` and `answers`.
    """
    requests = read_table_at(spark, request_dir, "score_requests")
    cases = delivered_cases(spark, case_dir, layout)
    counts = materialize(random_split_tally(aggregate_case_counts(cases)))
    forest = fit_forest(part(counts, TRAIN), SHALLOW_FOREST)
    risk_table = forest.risk_table(spark)
    publish_model(
        spark,
        forest,
        output_dir,
        risk_table=risk_table,
        answers=answer_requests(requests, risk_table, SHORT_TEMPLATES),
        # `take` stops at the first file that has enough cases; `limit` would open every file.
        preview=from_rows(spark, cases.take(PREVIEW_ROWS), cases.schema),
        test_scores=compute_accuracy_and_loss(predict(part(counts, TEST), risk_table)),
        **build_standard_insights(counts),
    )


def balanced_forest_study(
    spark: SparkSession,
    case_dir: str,
    request_dir: str,
    output_dir: str,
    layout: Layout = Layout.LINES,
) -> None:
    """Fit a class-balanced forest using a label-stratified 60/20/20 split, and score requests.

    Class weights and `correlations` are computed from the training split only. Also writes each
    split's confusion matrix as `evaluation`, and `answers`.
    """
    requests = read_table_at(spark, request_dir, "score_requests")
    counts = pinned_split(delivered_cases(spark, case_dir, layout), TRAIN_VAL_TEST)
    train_counts = part(counts, TRAIN)
    forest = fit_forest(train_counts, BALANCED_FOREST)
    risk_table = forest.risk_table(spark)
    publish_model(
        spark,
        forest,
        output_dir,
        risk_table=risk_table,
        answers=answer_requests(
            requests, risk_table, get_advice_templates(forest.training_cases)
        ),
        correlations=ranked_label_correlations(train_counts).orderBy("place"),
        evaluation=compute_confusion_matrix(predict(counts, risk_table), ["split"]),
    )
