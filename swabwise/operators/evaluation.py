"""Metrics for evaluating predictions against laboratory results.

A predictions DataFrame has `label`, `p_positive` and `prediction`, and may hold aggregated counts.
The same metrics apply to the library's own models and to the logged scores of external tools.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swabwise.functions.columns import explode_rows
from swabwise.functions.stats import is_probability, log_loss
from swabwise.functions.verdicts import predict_label
from swabwise.operators.skew import salted_join
from swabwise.operators.tally import CaseAggregator

IS_CORRECT = "prediction = label"
CALIBRATION_BANDS = 10


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep scores with a case ID and a valid probability; derive `p_positive` and `prediction`."""
    risk = F.col("risk")
    return (
        scores.filter("case_id IS NOT NULL")
        .filter(is_probability(risk))
        .withColumn("prediction", predict_label(risk))
        .withColumnRenamed("risk", "p_positive")
    )


def join_scores_to_cases(scores: DataFrame, cases: DataFrame) -> DataFrame:
    """Build predictions by joining valid logged scores to their encoded cases on `case_id`."""
    return salted_join(filter_valid_scores(scores), cases, "case_id", row_id="score_id")


def compute_accuracy_and_loss(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `cases`, `correct`, `accuracy` and mean log `loss` per group."""
    aggregator = CaseAggregator(predictions)
    return predictions.groupBy(*by).agg(
        aggregator.total().alias("cases"),
        aggregator.where(IS_CORRECT).alias("correct"),
        aggregator.share(IS_CORRECT).alias("accuracy"),
        aggregator.mean(log_loss(F.col("label"), F.col("p_positive"))).alias("loss"),
    )


def compare_tools_to_model(scores: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare each tool's accuracy and loss with a model's, on the cases the model has predicted.

    The model's prediction counts once per score of its case, so both are evaluated on the same rows.
    """
    model_predictions = predictions.selectExpr(
        "case_id", "label", "p_positive AS own_risk", "prediction AS own_prediction"
    )
    joined = join_scores_to_cases(scores, model_predictions)
    aggregator = CaseAggregator(joined)
    label = F.col("label")
    return joined.groupBy("model_name").agg(
        aggregator.total().alias("predictions"),
        aggregator.share(IS_CORRECT).alias("tool_accuracy"),
        aggregator.share("own_prediction = label").alias("own_accuracy"),
        aggregator.mean(log_loss(label, F.col("p_positive"))).alias("tool_loss"),
        aggregator.mean(log_loss(label, F.col("own_risk"))).alias("own_loss"),
    )


def compute_confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `cases`, `positives`, the four confusion matrix counts and `accuracy` per group."""
    aggregator = CaseAggregator(predictions)
    return predictions.groupBy(*by).agg(
        aggregator.total().alias("cases"),
        aggregator.positives().alias("positives"),
        aggregator.positives("prediction = 1").alias("true_positives"),
        aggregator.negatives("prediction = 1").alias("false_positives"),
        aggregator.positives("prediction = 0").alias("false_negatives"),
        aggregator.negatives("prediction = 0").alias("true_negatives"),
        aggregator.share(IS_CORRECT).alias("accuracy"),
    )


def compute_error_rates(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, false negative rate and false positive rate per group."""
    aggregator = CaseAggregator(predictions)
    return predictions.groupBy(*by).agg(
        aggregator.total().alias("predictions"),
        aggregator.positives().alias("positives"),
        aggregator.share(IS_CORRECT).alias("accuracy"),
        aggregator.share("prediction = 0", among="label = 1").alias("miss_rate"),
        aggregator.share("prediction = 1", among="label = 0").alias("false_alarm_rate"),
    )


def compute_classification_report(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F1 per group for both labels, even if one never occurs."""
    aggregator = CaseAggregator(predictions)
    class_counts = explode_rows(
        {
            "label": label,
            "support": aggregator.where(f"label = {label}"),
            "predicted": aggregator.where(f"prediction = {label}"),
            "hits": aggregator.where(f"label = {label} AND prediction = {label}"),
        }
        for label in (0, 1)
    )
    return (
        predictions.groupBy(*by)
        .agg(class_counts)
        .selectExpr(
            "*",
            "try_divide(hits, predicted) AS precision_score",
            "try_divide(hits, support) AS recall_score",
            "try_divide(2 * hits, support + predicted) AS f1_score",
        )
    )


def compute_calibration(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare predicted risk with the observed positive rate in ten equal-width risk bins."""
    aggregator = CaseAggregator(predictions)
    risk = F.col("p_positive")
    band = F.least(
        F.floor(risk * CALIBRATION_BANDS), F.lit(CALIBRATION_BANDS - 1)
    ).cast("int")
    return predictions.groupBy(*by, band.alias("band")).agg(
        aggregator.total().alias("predictions"),
        aggregator.positives().alias("positives"),
        aggregator.mean(risk).alias("mean_risk"),
        aggregator.share("label = 1").alias("positive_rate"),
        aggregator.mean(F.pow(risk - F.col("label"), 2)).alias("brier_score"),
    )


def sweep_thresholds(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's confusion matrix at every threshold from 0% to 100%.

    `best` marks the lowest threshold with the most correct predictions. Predictions are first
    aggregated by label and the highest threshold they meet, so at most 202 counts per group are
    compared with each threshold.
    """
    risk = F.col("p_positive")
    # `floor(risk * 100)` would bin 0.29 as 28%, so compare with the nearest threshold directly.
    nearest_threshold = F.rint(risk * 100).cast("int")
    max_threshold_met = nearest_threshold - (risk < nearest_threshold / 100).cast("int")
    thresholded = (
        predictions.groupBy(*by, max_threshold_met.alias("reached"), "label")
        .agg(CaseAggregator(predictions).total().alias("cases"))
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_percent")
        .selectExpr("*", "int(reached >= threshold_percent) AS prediction")
    )
    correct_count = F.expr("true_positives + true_negatives")
    rank_window = Window.partitionBy(*by).orderBy(
        correct_count.desc(), "threshold_percent"
    )
    return (
        compute_confusion_matrix(thresholded, [*by, "threshold_percent"])
        .drop("cases", "positives")
        .withColumn("best", F.row_number().over(rank_window) == 1)
    )
