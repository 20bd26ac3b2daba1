"""End-to-end neural network studies, in two stages that exchange data only through files.

The first stage splits raw CSV files into `train_val` and `final_test` directories under
`output_dir/splits`. The second trains on `train_val`, so it can be rerun without the raw files,
and reads `final_test` only after training has finished.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from swabwise.functions.verdicts import get_advice_templates
from swabwise.jobs.inputs import delivered_cases
from swabwise.jobs.preparation import save_holdout
from swabwise.models.network import (
    FULL_NETWORK,
    NETWORK_WITHOUT_SEX,
    NetworkSpec,
    fit_network,
    build_risk_tables,
)
from swabwise.models.scoring import answer_requests, predict
from swabwise.models.store import publish_model
from swabwise.operators.draws import pinned_split
from swabwise.operators.evaluation import compute_accuracy_and_loss
from swabwise.operators.splits import UNSTRATIFIED_VALIDATION, TEST, TRAIN, part
from swabwise.operators.tally import aggregate_case_counts
from swabwise.sources.case_files import Layout
from swabwise.sources.split_files import FINAL_TEST, TRAIN_VAL, read_split_part
from swabwise.sources.tables import read_table_at
from swabwise.sources.versions import require_current_version


def network_study(
    spark: SparkSession, case_dir: str, output_dir: str, layout: Layout = Layout.LINES
) -> None:
    """Save the splits, train a network on all eight features, and evaluate once on the test set."""
    split_dir = f"{output_dir}/splits"
    save_holdout(
        delivered_cases(spark, case_dir, layout), split_dir, FULL_NETWORK.features
    )
    train_from_splits(spark, split_dir, output_dir, spec=FULL_NETWORK)


def reduced_network_study(
    spark: SparkSession,
    case_dir: str,
    request_dir: str,
    output_dir: str,
    layout: Layout = Layout.LINES,
) -> None:
    """Run the network study without the `sex` feature, and score requests."""
    split_dir = f"{output_dir}/splits"
    save_holdout(
        delivered_cases(spark, case_dir, layout),
        split_dir,
        NETWORK_WITHOUT_SEX.features,
    )
    train_from_splits(spark, split_dir, output_dir, request_dir, NETWORK_WITHOUT_SEX)


def train_from_splits(
    spark: SparkSession,
    split_dir: str,
    output_dir: str,
    request_dir: str | None = None,
    spec: NetworkSpec = FULL_NETWORK,
) -> None:
    """Train a network from saved splits, holding out 20% of `train_val` for validation.

    Writes the network, `history` (accuracy and loss per epoch and split), `test_scores` (the same
    metrics on the final test set) and, if `request_dir` is given, `answers`.
    """
    split_version_dir = require_current_version(spark, split_dir)
    train_val = read_split_part(spark, split_version_dir, TRAIN_VAL, spec.features)
    counts = pinned_split(train_val, UNSTRATIFIED_VALIDATION, spec.features)
    epoch_networks = fit_network(part(counts, TRAIN), spec)
    risk_table = epoch_networks[-1].risk_table(spark)

    epoch_predictions = predict(counts, build_risk_tables(spark, epoch_networks))
    final_test = read_split_part(spark, split_version_dir, FINAL_TEST, spec.features)
    test_scores = compute_accuracy_and_loss(
        predict(aggregate_case_counts(final_test, spec.features), risk_table)
    )
    tables = {
        "history": compute_accuracy_and_loss(epoch_predictions, ["epoch", "split"]),
        "test_scores": test_scores.withColumns(
            {"epoch": F.lit(spec.epochs), "split": F.lit(TEST)}
        ),
    }
    if request_dir is not None:
        requests = read_table_at(spark, request_dir, "score_requests")
        templates = get_advice_templates(epoch_networks[-1].training_cases)
        tables["answers"] = answer_requests(requests, risk_table, templates)
    publish_model(
        spark, epoch_networks[-1], output_dir, risk_table=risk_table, **tables
    )
