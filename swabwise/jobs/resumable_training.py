"""Resumable network training that gives the same result as an uninterrupted run.

Each epoch is checkpointed as a version of the state directory. A checkpoint holds the weights, the
optimiser state and the training case counts, so resuming needs no other input.
"""

from itertools import islice
from typing import NamedTuple

from pyspark.sql import SparkSession

from swabwise.jobs.inputs import read_registered_cases
from swabwise.models.network import FULL_NETWORK, Network, NetworkSpec
from swabwise.models.store import publish_model
from swabwise.operators.draws import exact_split_tally
from swabwise.operators.splits import HOLDOUT_THEN_UNSTRATIFIED, TRAIN, part
from swabwise.operators.tally import aggregate_case_counts
from swabwise.sources import folders
from swabwise.sources.versions import (
    iter_complete_versions,
    require_current_version,
    new_version,
)


class EpochCheckpoint(NamedTuple):
    """A saved network and the `continue_training` attempt that produced it (0 before training)."""

    attempt: int
    network: Network


def begin_training(
    spark: SparkSession,
    register_dir: str,
    state_dir: str,
    spec: NetworkSpec = FULL_NETWORK,
) -> None:
    """Start a new run by checkpointing an initial network with a random 64% training split."""
    split_counts = exact_split_tally(
        aggregate_case_counts(read_registered_cases(spark, register_dir)),
        HOLDOUT_THEN_UNSTRATIFIED,
    )
    _save_checkpoint(
        spark,
        state_dir,
        EpochCheckpoint(0, Network.initial(part(split_counts, TRAIN), spec)),
    )


def continue_training(
    spark: SparkSession,
    state_dir: str,
    epochs: int | None = None,
    model_dir: str | None = None,
) -> None:
    """Resume from the latest checkpoint and train to completion, or for at most `epochs` epochs.

    If training is complete and `model_dir` is set, publish the network there as the current model.
    """
    checkpoint = _load_checkpoint(spark, require_current_version(spark, state_dir))
    attempt = checkpoint.attempt + 1
    for network in islice(checkpoint.network.remaining_epochs(), epochs):
        checkpoint = EpochCheckpoint(attempt, network)
        _save_checkpoint(spark, state_dir, checkpoint)
    if (
        model_dir is not None
        and checkpoint.network.epoch == checkpoint.network.spec.epochs
    ):
        publish_model(spark, checkpoint.network, model_dir)


def load_checkpoints(spark: SparkSession, state_dir: str) -> list[EpochCheckpoint]:
    """Return the latest run's checkpoints in epoch order, starting with the initial network."""
    checkpoints = []
    for version in iter_complete_versions(spark, state_dir):
        checkpoints.append(_load_checkpoint(spark, version))
        if checkpoints[-1].attempt == 0:
            break
    return checkpoints[::-1]


def _save_checkpoint(
    spark: SparkSession, state_dir: str, stored: EpochCheckpoint
) -> None:
    with new_version(spark, state_dir) as version:
        stored.network.save(spark, f"{version}/network.json")
        folders.write_text(spark, f"{version}/attempt", str(stored.attempt))


def _load_checkpoint(spark: SparkSession, version: str) -> EpochCheckpoint:
    attempt = int(folders.read_text(spark, f"{version}/attempt"))
    return EpochCheckpoint(attempt, Network.load(spark, f"{version}/network.json"))
