"""Feature drift between form requests and the tested cases that models are trained on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.functions.coding import (
    FEATURE_CARDINALITIES,
    decode_profile_id,
    encode_profile_id,
)
from swabwise.functions.columns import explode_rows
from swabwise.operators.encode import encode_requests
from swabwise.operators.tally import CaseAggregator


def compute_code_distribution(encoded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the `rows` and their `share` for every possible `code` of each `feature`, per group."""
    aggregator = CaseAggregator(encoded)
    code_counts = explode_rows(
        {
            "feature": feature,
            "code": code,
            "rows": aggregator.where(f"{feature} = {code}"),
        }
        for feature, cardinality in FEATURE_CARDINALITIES.items()
        for code in range(cardinality)
    )
    return (
        encoded.groupBy(*by)
        .agg(aggregator.total().alias("total"), code_counts)
        .select(
            *by, "feature", "code", "rows", F.try_divide("rows", "total").alias("share")
        )
    )


def compute_monthly_request_drift(requests: DataFrame, cases: DataFrame) -> DataFrame:
    """Compare each code's share of a month's distinct requests with its share of all cases.

    Summed over a feature's codes, `drift` is that feature's population stability index.
    """
    # Deduplicate redelivered requests on three narrow columns; decode profiles after aggregating.
    monthly_counts = (
        encode_requests(requests, keep=["request_id", "received_at"])
        .select(
            "request_id",
            F.trunc(F.to_date("received_at"), "month").alias("month_start"),
            encode_profile_id().alias("profile"),
        )
        .distinct()
        .groupBy("month_start", "profile")
        .agg(F.count("*").alias("cases"))
        .withColumns(decode_profile_id("profile"))
    )
    # Small enough to broadcast: one row per feature and code, 17 in total.
    baseline = compute_code_distribution(cases).selectExpr(
        "feature", "code", "share AS case_share"
    )
    return (
        compute_code_distribution(monthly_counts, ["month_start"])
        .join(F.broadcast(baseline), ["feature", "code"])
        .selectExpr(
            "month_start",
            "feature",
            "code",
            "rows AS requests",
            "share AS request_share",
            "case_share",
            "(share - case_share) * ln(try_divide(share, case_share)) AS drift",
        )
    )
