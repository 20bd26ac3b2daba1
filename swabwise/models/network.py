"""A small feed-forward network with ReLU layers and a sigmoid output, trained on aggregated counts.

MLlib's multilayer perceptron does not support ReLU, sample weights or epochs. Log loss and its
gradient depend only on the case count per (profile, label), so Spark aggregates any number of cases
into those 768 counts in one scan, and Adam runs on the counts.

An epoch is a fixed number of full-batch Adam steps. Training therefore depends only on relative
frequencies and is independent of dataset size.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swabwise.functions.coding import FEATURE_CARDINALITIES
from swabwise.functions.verdicts import predict_label
from swabwise.models.inputs import build_profile_grid
from swabwise.models.untrained import DEFAULT_PROBABILITY, warn_untrained
from swabwise.operators.splits import SEED
from swabwise.operators.tally import aggregate_case_counts
from swabwise.schema import FEATURES, FEATURES_WITHOUT_SEX, columns_to_ddl
from swabwise.sources import folders
from swabwise.sources.small_frames import from_rows

# Adam's first and second moment decay rates (beta1, beta2), and epsilon to avoid division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7

Layer = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NetworkSpec:
    """Network architecture and training hyperparameters.

    Raising `steps_per_epoch` barely helps on large datasets and overfits on a few thousand cases.
    """

    features: tuple[str, ...] = FEATURES
    hidden_units: tuple[int, ...] = (16, 8)
    epochs: int = 20
    steps_per_epoch: int = 64
    learning_rate: float = 0.001
    seed: int = SEED

    @property
    def layer_shapes(self) -> list[tuple[int, int]]:
        """The (input size, output size) of each layer."""
        return list(pairwise((len(self.features), *self.hidden_units, 1)))


FULL_NETWORK = NetworkSpec()
NETWORK_WITHOUT_SEX = NetworkSpec(features=FEATURES_WITHOUT_SEX)


@dataclass(frozen=True, eq=False)
class Network:
    """A network checkpoint with all the state needed to resume training.

    `counts[label, profile]` holds the training case counts, `parameters` the flattened weights and
    biases, and `moments` Adam's first and second moment estimates.
    """

    spec: NetworkSpec
    epoch: int
    counts: np.ndarray
    parameters: np.ndarray
    moments: np.ndarray

    @classmethod
    def initial(
        cls, cases_df: DataFrame, spec: NetworkSpec = FULL_NETWORK
    ) -> "Network":
        """Count the encoded or pre-aggregated cases and initialize Glorot-uniform weights."""
        counts_table = aggregate_case_counts(cases_df, spec.features).toArrow()
        counts = np.zeros(
            (2, *(FEATURE_CARDINALITIES[feature] for feature in spec.features)),
            dtype=np.int64,
        )
        indices = tuple(
            counts_table[column].to_numpy() for column in ("label", *spec.features)
        )
        counts[indices] = counts_table["cases"].to_numpy()
        if not counts.any():
            warn_untrained("network")

        rng = np.random.default_rng([spec.seed, 0])
        parameters = np.zeros(
            sum((fan_in + 1) * fan_out for fan_in, fan_out in spec.layer_shapes)
        )
        for weights, _ in get_layer_views(parameters, spec):
            limit = np.sqrt(6 / sum(weights.shape))
            weights[:] = rng.uniform(-limit, limit, weights.shape)
        return cls(
            spec, 0, counts.reshape(2, -1), parameters, np.zeros((2, parameters.size))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Network":
        """Load a network written by `save`."""
        state = json.loads(folders.read_text(spark, path))
        spec_kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in state.pop("spec").items()
        }
        epoch = state.pop("epoch")
        arrays = {name: np.array(values) for name, values in state.items()}
        return cls(NetworkSpec(**spec_kwargs), epoch, **arrays)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the network and its training state to one JSON file without loss of precision."""
        folders.write_text(
            spark, path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @property
    def training_cases(self) -> int:
        """The number of training cases."""
        return int(self.counts.sum())

    def remaining_epochs(self) -> Iterator["Network"]:
        """Resume training up to `spec.epochs`, yielding a checkpoint after each epoch."""
        network = self
        while network.epoch < self.spec.epochs:
            network = network._next_epoch()
            yield network

    def training_tally(self, spark: SparkSession) -> DataFrame:
        """Return the training case counts by profile and label."""
        grid = build_profile_grid(self.spec.features).tolist()
        rows = [
            [*grid[profile], label, int(count)]
            for (label, profile), count in np.ndenumerate(self.counts)
            if count
        ]
        key_ddl = columns_to_ddl([*self.spec.features, "label"], "int")
        return from_rows(spark, rows, f"{key_ddl}, cases bigint")

    def risks(self) -> np.ndarray:
        """Return the positive-class probability for each row of `build_profile_grid`.

        With no training cases the weights are meaningless, so every profile gets 0.5.
        """
        grid = build_profile_grid(self.spec.features)
        if not self.training_cases:
            return np.full(len(grid), DEFAULT_PROBABILITY)
        return _compute_activations(get_layer_views(self.parameters, self.spec), grid)[
            -1
        ][:, 0]

    def risk_table(self, spark: SparkSession) -> DataFrame:
        """Return `p_positive` and `prediction` for every profile; 0.5 is predicted positive."""
        return build_risk_tables(spark, [self]).drop("epoch")

    def _next_epoch(self) -> "Network":
        spec = self.spec
        is_observed = self.counts.any(axis=0)
        profiles = build_profile_grid(spec.features)[is_observed].astype(float)
        counts = self.counts[:, is_observed]
        parameters, (first_moment, second_moment) = self.parameters.copy(), self.moments
        layers = get_layer_views(parameters, spec)
        first_step = self.epoch * spec.steps_per_epoch + 1
        for step in range(first_step, first_step + spec.steps_per_epoch):
            gradient = compute_loss_gradient(layers, profiles, counts)
            first_moment = _MEAN_DECAY * first_moment + (1 - _MEAN_DECAY) * gradient
            second_moment = (
                _SQUARE_DECAY * second_moment + (1 - _SQUARE_DECAY) * gradient**2
            )
            step_size = (
                spec.learning_rate
                * (1 - _SQUARE_DECAY**step) ** 0.5
                / (1 - _MEAN_DECAY**step)
            )
            parameters -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
        moments = np.stack([first_moment, second_moment])
        return replace(
            self, epoch=self.epoch + 1, parameters=parameters, moments=moments
        )


def fit_network(cases_df: DataFrame, spec: NetworkSpec = FULL_NETWORK) -> list[Network]:
    """Train on encoded cases or aggregated counts and return one checkpoint per epoch, in order."""
    return list(Network.initial(cases_df, spec).remaining_epochs())


def build_risk_tables(spark: SparkSession, checkpoints: Iterable[Network]) -> DataFrame:
    """Return the union of the risk tables of a network's checkpoints, identified by `epoch`."""

    def to_arrow_table(network: Network) -> pa.Table:
        grid = build_profile_grid(network.spec.features)
        feature_columns = dict(zip(network.spec.features, grid.T))
        epoch = np.full(len(grid), network.epoch, dtype=np.int32)
        return pa.table(
            {"epoch": epoch, **feature_columns, "p_positive": network.risks()}
        )

    risks_df = spark.createDataFrame(
        pa.concat_tables(map(to_arrow_table, checkpoints)).combine_chunks()
    )
    return risks_df.withColumn("prediction", predict_label(F.col("p_positive")))


def get_layer_views(parameters: np.ndarray, spec: NetworkSpec) -> list[Layer]:
    """Return each layer's (weights, bias) as views into the parameter vector."""
    layers, start = [], 0
    for fan_in, fan_out in spec.layer_shapes:
        block = parameters[start : start + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((block[:-1], block[-1]))
        start += block.size
    return layers


def compute_loss_gradient(
    layers: Sequence[Layer], profiles: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean log loss, weighting `profiles[i]` by `counts[label, i]`."""
    *inputs, p_positive = _compute_activations(layers, profiles)
    negatives, positives = counts[:, :, None] / counts.sum()
    error = p_positive * (negatives + positives) - positives
    gradients = []
    for (weights, _), layer_input in zip(layers[::-1], inputs[::-1]):
        gradients = [(layer_input.T @ error).ravel(), error.sum(axis=0), *gradients]
        error = (error @ weights.T) * (layer_input > 0)
    return np.concatenate(gradients)


def _compute_activations(
    layers: Sequence[Layer], inputs: np.ndarray
) -> list[np.ndarray]:
    *hidden_layers, (output_weights, output_bias) = layers
    activations = [inputs]
    for weights, bias in hidden_layers:
        activations.append(np.maximum(activations[-1] @ weights + bias, 0))
    logits = activations[-1] @ output_weights + output_bias
    return [*activations, np.exp(-np.logaddexp(0, -logits))]
