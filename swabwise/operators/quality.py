"""Data quality checks for answers and requests that encoding would drop or silently treat as no."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swabwise.functions.coding import (
    FORM_CHOICE_CODES,
    encode_answer,
    encode_form_choice,
    has_definite_result,
    is_recognised,
    encode_outcome,
)
from swabwise.functions.columns import explode_rows
from swabwise.operators.tally import CaseAggregator
from swabwise.schema import ANSWERS, FEATURES, CHECKBOX_TO_FEATURE, OUTCOME


def profile_raw_values(records: DataFrame) -> DataFrame:
    """Return each distinct raw value of the nine answer columns with its count and encoding."""
    recognised = {feature: is_recognised(feature, "raw_value") for feature in FEATURES}
    codes = {feature: encode_answer(feature, "raw_value") for feature in FEATURES}
    label = encode_outcome("raw_value")
    return (
        records.unpivot([], list(ANSWERS), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("records"))
        .withColumn(
            "recognised", _match_column_name({**recognised, OUTCOME: label.isNotNull()})
        )
        .withColumn("code", _match_column_name({**codes, OUTCOME: label}))
    )


def compute_unknown_rates(records: DataFrame, by: str = "site_id") -> DataFrame:
    """Count `missing` and `unreadable` answers and their share of cases per group and feature."""
    answer_counts = explode_rows(
        {
            "feature": feature,
            "filled": F.count_if(F.col(feature) != ""),
            "recognised": F.count_if(is_recognised(feature)),
        }
        for feature in FEATURES
    )
    return (
        records.filter(has_definite_result())
        .groupBy(by)
        .agg(F.count("*").alias("cases"), answer_counts)
        .selectExpr(
            by,
            "feature",
            "cases",
            "cases - filled AS missing",
            "filled - recognised AS unreadable",
            "(cases - recognised) / cases AS unknown_share",
        )
    )


def compare_unknown_outcomes(records: DataFrame) -> DataFrame:
    """Compare the positive rates of unknown answers and valid answers encoded as 0, per feature.

    Encoding maps both to 0, so a `rate_ratio` far from 1 indicates signal the models cannot use.
    """
    nullable_codes = {
        name: F.when(is_recognised(name), encode_answer(name)) for name in FEATURES
    }
    cases = records.filter(has_definite_result()).withColumns(
        {"label": encode_outcome(), **nullable_codes}
    )
    aggregator = CaseAggregator(cases)
    rates = explode_rows(
        {
            "feature": feature,
            "unknown_cases": aggregator.where(f"{feature} IS NULL"),
            "unknown_rate": aggregator.share("label = 1", among=f"{feature} IS NULL"),
            "zero_cases": aggregator.where(f"{feature} = 0"),
            "zero_rate": aggregator.share("label = 1", among=f"{feature} = 0"),
        }
        for feature in FEATURES
    )
    return cases.agg(rates).withColumn(
        "rate_ratio", F.try_divide("unknown_rate", "zero_rate")
    )


def sort_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate requests and split them into (valid, invalid) by the form's allowed values.

    The invalid DataFrame also lists the failing fields in `bad_fields`, and flags in `case_matters`
    whether a test record with the same text would be encoded differently.
    """
    error_conditions = {
        **{checkbox: F.isnull(checkbox) for checkbox in CHECKBOX_TO_FEATURE},
        **{
            field: ~F.col(field).isin(*choices)
            for field, choices in FORM_CHOICE_CODES.items()
        },
    }
    bad_fields = F.concat_ws(
        ",",
        *[F.when(is_invalid, field) for field, is_invalid in error_conditions.items()],
    )
    sex_differs = encode_answer("sex") != encode_form_choice("sex")
    contact_differs = encode_answer("known_contact", "contact") != encode_form_choice(
        "contact"
    )
    valid_requests = requests.filter(bad_fields == "").distinct()
    invalid_requests = requests.filter(bad_fields != "").distinct()
    return valid_requests, invalid_requests.withColumns(
        {"bad_fields": bad_fields, "case_matters": sex_differs | contact_differs}
    )


def _match_column_name(exprs_by_column: Mapping[str, Column]) -> Column:
    column_name = F.col("column_name")
    return F.coalesce(
        *[F.when(column_name == name, expr) for name, expr in exprs_by_column.items()]
    )
