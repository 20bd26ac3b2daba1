"""Fallback model for an empty training set."""

import json
import logging
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swabwise.models.inputs import generate_all_profiles
from swabwise.sources import folders
from swabwise.sources.small_frames import from_rows

_log = logging.getLogger(__name__)

DEFAULT_PROBABILITY = 0.5


def warn_untrained(model_type: str) -> None:
    """Log a warning that a model of the given type has no training cases."""
    _log.warning(
        "No training cases: the %s is untrained and puts every risk at 50%%.",
        model_type,
    )


@dataclass(frozen=True)
class Untrained:
    """Placeholder for a forest with no training cases. Has no trees and always predicts 50%."""

    features: tuple[str, ...]
    training_cases: ClassVar[int] = 0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Untrained":
        """Load a model written by `save`."""
        return cls(tuple(json.loads(folders.read_text(spark, path))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ordered feature names as JSON."""
        folders.write_text(spark, path, json.dumps(self.features))

    def risk_table(self, spark: SparkSession) -> DataFrame:
        """Return `p_positive` and `prediction` for every profile; a tie predicts negative."""
        defaults = {"p_positive": F.lit(DEFAULT_PROBABILITY), "prediction": F.lit(0)}
        return generate_all_profiles(spark, self.features).withColumns(defaults)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return zero importance for every feature, with `place` ranking them by name."""
        rows = [
            (name, 0.0, rank)
            for rank, name in enumerate(sorted(self.features), start=1)
        ]
        return from_rows(spark, rows, "feature string, importance double, place int")
