"""MLlib random forests trained on aggregated case counts.

Training on raw rows requires a full scan per tree level and keeps a hundred bootstrap counts per
row in memory. This module scans the cases once and passes MLlib a bounded number of weighted rows
(fewer than 9,000 by default), regardless of input size.

One row per feature combination is not enough, because a bootstrap sample would include or exclude
all of its cases together. Each combination is therefore split into equally weighted rows
("bundles"), with more for frequent combinations. A rare combination gets one bundle per case, so it
is resampled exactly as raw rows would be.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swabwise.functions.coding import OUTCOME_CODES
from swabwise.functions.verdicts import THRESHOLD
from swabwise.models.inputs import generate_all_profiles, with_class_weights
from swabwise.models.untrained import Untrained, warn_untrained
from swabwise.operators.splits import SEED
from swabwise.operators.tally import count_cases, aggregate_case_counts
from swabwise.schema import FEATURES
from swabwise.sources import folders
from swabwise.sources.small_frames import from_rows, materialize


@dataclass(frozen=True)
class ForestSpec:
    """Random forest hyperparameters. If `balanced`, both classes get the same total weight.

    Each (features, label) combination gets a proportional share of `bundle_budget` bundles, with a
    floor of `min_bundles` and capped at its case count. MLlib therefore receives at most
    `bundle_budget + 768 * min_bundles` rows, which preserve the total case weight; a larger budget
    gives a finer-grained bootstrap. MLlib seeds its bootstrap per partition, so
    `training_partitions` is independent of cluster size to make training reproducible.
    """

    max_depth: int = 10
    trees: int = 100
    balanced: bool = False
    features: tuple[str, ...] = FEATURES
    seed: int = SEED
    bundle_budget: int = 2_000
    min_bundles: int = 8
    training_partitions: int = 2


DEEP_FOREST = ForestSpec()
SHALLOW_FOREST = ForestSpec(max_depth=5)
# MLlib's maximum depth of 30 is effectively unlimited: the features are exhausted after nine splits.
BALANCED_FOREST = ForestSpec(max_depth=30, balanced=True)


@dataclass(frozen=True)
class Forest:
    """A fitted random forest with its feature order and training case count."""

    pipeline: PipelineModel
    training_cases: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a forest written by `save`."""
        training_cases = int(folders.read_text(spark, f"{path}/training_cases"))
        return cls(PipelineModel.read().session(spark).load(path), training_cases)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest as a standard MLlib pipeline model."""
        self.pipeline.write().session(spark).save(path)
        folders.write_text(spark, f"{path}/training_cases", str(self.training_cases))

    @property
    def features(self) -> tuple[str, ...]:
        """The encoded input columns, in order."""
        return tuple(self.pipeline.stages[0].getInputCols())

    def risk_table(self, spark: SparkSession) -> DataFrame:
        """Return `p_positive` and `prediction` for every profile; ties are predicted negative."""
        p_positive = vector_to_array(F.col("probability"))[1]
        scored_df = self.pipeline.transform(generate_all_profiles(spark, self.features))
        risks_df = scored_df.select(*self.features, p_positive.alias("p_positive"))
        return materialize(
            risks_df.withColumn(
                "prediction", (F.col("p_positive") > THRESHOLD).cast("int")
            )
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's normalized Gini importance and its rank (`place`)."""
        rows = zip(
            self.features, self.pipeline.stages[1].featureImportances.toArray().tolist()
        )
        importances_df = from_rows(spark, rows, "feature string, importance double")
        rank_window = Window.orderBy(F.desc("importance"), "feature")
        return importances_df.withColumn("place", F.row_number().over(rank_window))


def fit_forest(
    cases_df: DataFrame, spec: ForestSpec = DEEP_FOREST
) -> Forest | Untrained:
    """Fit a forest on encoded cases or aggregated counts; return `Untrained` if there are none."""
    counts_df = materialize(
        aggregate_case_counts(cases_df, spec.features).filter("cases > 0")
    )
    total_cases = count_cases(counts_df)
    if total_cases == 0:
        warn_untrained("forest")
        return Untrained(spec.features)
    assembler = VectorAssembler(inputCols=list(spec.features), outputCol="features")
    classifier = RandomForestClassifier(
        numTrees=spec.trees,
        maxDepth=spec.max_depth,
        weightCol="weight",
        cacheNodeIds=True,
        checkpointInterval=-1,
        seed=spec.seed,
    )
    return Forest(
        Pipeline(stages=[assembler, classifier]).fit(training_rows(counts_df, spec)),
        total_cases,
    )


def training_rows(counts_df: DataFrame, spec: ForestSpec) -> DataFrame:
    """Expand aggregated counts into weighted training rows, in deterministic order."""
    weight = F.col("cases")
    if spec.balanced:
        counts_df = with_class_weights(counts_df)
        weight = weight * F.col("weight")
    weight_fraction = weight / F.sum("cases").over(Window.partitionBy())
    max_bundles = F.greatest(
        F.lit(spec.min_bundles), F.ceil(weight_fraction * spec.bundle_budget)
    )
    num_bundles = F.least("cases", max_bundles)
    sort_columns = [*spec.features, "label", "bundle"]
    # Declare both classes so that a forest trained on only one still outputs both probabilities.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(OUTCOME_CODES)}}
    label = F.col("label").cast("double").alias("label", metadata=label_metadata)
    return (
        materialize(
            counts_df.withColumns(
                {"bundles": num_bundles, "weight": weight / num_bundles}
            )
        )
        .selectExpr("*", "explode(sequence(1, bundles)) AS bundle")
        .repartition(spec.training_partitions, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select(*spec.features, label, "weight")
    )
