"""Jobs that train random forests on the register and save them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swabwise.jobs.inputs import read_registered_cases
from swabwise.models.forest import DEEP_FOREST, Forest, ForestSpec, fit_forest
from swabwise.models.scoring import predict
from swabwise.models.selection import DEPTHS, FOLDS, MIN_TRAINING_CASES, search_depth
from swabwise.models.store import publish_model
from swabwise.operators.draws import exact_split_tally
from swabwise.operators.evaluation import IS_CORRECT
from swabwise.operators.insights import compute_positive_rates
from swabwise.operators.regions import count_by_district
from swabwise.operators.splits import HOLDOUT, IS_TEST, TRAIN, part, random_split
from swabwise.operators.tally import CaseAggregator
from swabwise.parallel import map_concurrently
from swabwise.sources.small_frames import from_rows, materialize
from swabwise.sources.tables import read_table_at
from swabwise.sources.versions import require_current_version, new_version, write_tables

_DISTRICT_SCHEMA = (
    "district string, folder string, "
    "cases bigint, positives bigint, test_cases bigint, accuracy double"
)


def train_forest(
    spark: SparkSession,
    register_dir: str,
    model_dir: str,
    spec: ForestSpec = DEEP_FOREST,
) -> None:
    """Fit a forest on the training set of a random 80/20 split and save it."""
    split_cases = random_split(read_registered_cases(spark, register_dir))
    publish_model(spark, fit_forest(part(split_cases, TRAIN), spec), model_dir)


def tune_forest(
    spark: SparkSession,
    register_dir: str,
    model_dir: str,
    depths: tuple[int, ...] = DEPTHS,
    folds: int = FOLDS,
) -> None:
    """Tune tree depth by cross-validation, saving the best forest and a `depths` score table."""
    cv_scores, best_forest = search_depth(
        read_registered_cases(spark, register_dir), depths, folds
    )
    publish_model(spark, best_forest, model_dir, depths=cv_scores)


def train_district_forests(
    spark: SparkSession,
    register_dir: str,
    site_dir: str,
    output_dir: str,
    spec: ForestSpec = DEEP_FOREST,
) -> None:
    """Train and save a forest for each district with enough cases.

    Each forest is evaluated on a stratified 20% holdout, and the `districts` table records its
    metrics and directory. Directories are numbered because a district name may be null or invalid
    in a path. The register is scanned once for all districts.
    """
    cases = read_registered_cases(spark, register_dir)
    sites = read_table_at(spark, site_dir, "test_sites")
    counts = materialize(
        exact_split_tally(count_by_district(cases, sites), HOLDOUT, by=["district"])
    )
    model_dirs = {
        name: f"forests/{index}"
        for index, name in enumerate(_get_eligible_districts(counts))
    }
    aggregator = CaseAggregator(counts)

    with new_version(spark, output_dir) as version_dir:

        def train_district(district: str | None) -> tuple:
            district_counts = counts.filter(F.col("district").eqNullSafe(district))
            forest = fit_forest(part(district_counts, TRAIN), spec)
            forest.save(spark, f"{version_dir}/{model_dirs[district]}")
            metrics = predict(district_counts, forest.risk_table(spark)).agg(
                aggregator.total(),
                aggregator.positives(),
                aggregator.where(IS_TEST),
                aggregator.share(IS_CORRECT, among=IS_TEST),
            )
            return (district, model_dirs[district], *metrics.first())

        report = from_rows(
            spark, map_concurrently(spark, train_district, model_dirs), _DISTRICT_SCHEMA
        )
        write_tables(spark, version_dir, {"districts": report})


def load_district_forest(
    spark: SparkSession, output_dir: str, district: str | None
) -> Forest:
    """Load the latest forest saved by `train_district_forests` for a district."""
    version_dir = require_current_version(spark, output_dir)
    districts = spark.read.parquet(f"{version_dir}/districts")
    district_row = districts.filter(F.col("district").eqNullSafe(district)).first()
    if district_row is None:
        raise KeyError(f"no forest is stored for district {district!r}")
    return Forest.load(spark, f"{version_dir}/{district_row['folder']}")


def _get_eligible_districts(counts: DataFrame) -> list[str | None]:
    """Collect the districts with enough cases to train on: at most one per site, plus null."""
    district_stats = compute_positive_rates(counts, ["district"])
    eligible_districts = district_stats.filter(
        F.col("cases") >= MIN_TRAINING_CASES
    ).orderBy("district")
    return [row["district"] for row in eligible_districts.collect()]
