"""Command-line interface. Each subcommand exposes a library function and its parameters."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swabwise.jobs import (
    forest_studies,
    forest_training,
    network_studies,
    preparation,
    register_updates,
    reports,
    resumable_training,
    serving,
)
from swabwise.models.forest import ForestSpec
from swabwise.models.network import NetworkSpec
from swabwise.models.selection import CANDIDATE_SPECS
from swabwise.plans.catalog import QUERIES
from swabwise.sources.case_files import Layout
from swabwise.sources.versions import publish_version, read_current
from swabwise.streaming import cases, live_accuracy, requests, retraining

MAX_DISPLAY_ROWS = 100


def query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a named query on `data_dir`, optionally publishing its `result` to `output_dir`."""
    if name not in QUERIES:
        raise ValueError(
            f"no query is named {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    result = QUERIES[name](spark, data_dir)
    if output_dir is None:
        return result
    publish_version(spark, output_dir, result=result)
    return read_current(spark, output_dir, "result")


COMMANDS = (
    query,
    read_current,
    forest_studies.forest_study,
    forest_studies.shallow_forest_study,
    forest_studies.balanced_forest_study,
    network_studies.network_study,
    network_studies.reduced_network_study,
    network_studies.train_from_splits,
    preparation.load_case_files,
    preparation.audit_lines,
    preparation.validate_requests,
    preparation.extract_high_risk,
    preparation.select_features,
    preparation.write_split_files,
    reports.report_insights,
    reports.report_triage,
    register_updates.store_cases,
    register_updates.merge_updates,
    register_updates.compact_cases,
    register_updates.current_cases,
    register_updates.store_counts,
    register_updates.refresh_counts,
    forest_training.train_forest,
    forest_training.tune_forest,
    forest_training.train_district_forests,
    resumable_training.begin_training,
    resumable_training.continue_training,
    serving.score_requests,
    serving.ask,
    cases.start_loading_files,
    cases.read_loaded_cases,
    cases.start_insights,
    cases.read_insights,
    cases.start_case_updates,
    cases.read_case_statuses,
    requests.start_scoring,
    requests.read_answers,
    requests.start_hourly_counts,
    requests.read_hourly_counts,
    live_accuracy.start_live_accuracy,
    live_accuracy.read_live_accuracy,
    retraining.start_retraining,
    retraining.start_live_scoring,
    retraining.read_live_answers,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result, or await termination if it starts a streaming query."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    spark_conf = dict(args.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swabwise").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"swabwise {command.__name__}")
    spark = builder.config(
        map={"spark.ui.enabled": "false", **spark_conf}
    ).getOrCreate()

    result = command(spark, **args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(result)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each function in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="swabwise", description="Analyse test records on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                flag = f"--{_to_kebab_case(parameter.name)}"
                options = _get_argument_options(parameter.annotation)
                subparser.add_argument(flag, default=parameter.default, **options)
    return parser


def _get_argument_options(annotation: object) -> dict[str, object]:
    """Return the `add_argument` keyword arguments for a type annotation."""
    return {
        bool: {"action": "store_true"},
        str: {},
        str | None: {},
        int: {"type": int},
        int | None: {"type": int},
        float: {"type": float},
        tuple[int, ...]: {"type": int, "nargs": "+"},
        Layout: {
            "type": Layout,
            "metavar": "|".join(layout.value for layout in Layout),
        },
        ForestSpec: _get_spec_argument_options(ForestSpec),
        NetworkSpec: _get_spec_argument_options(NetworkSpec),
    }[annotation]


def _get_spec_argument_options(spec_type: type) -> dict[str, object]:
    specs = {
        name: spec
        for name, spec in CANDIDATE_SPECS.items()
        if isinstance(spec, spec_type)
    }

    def resolve_spec(name: str) -> ForestSpec | NetworkSpec:
        if name not in specs:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(specs)}")
        return specs[name]

    return {"type": resolve_spec, "metavar": "|".join(specs)}


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
