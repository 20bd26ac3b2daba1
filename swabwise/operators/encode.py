"""Feature encoding for raw answers. Supports both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swabwise.functions.coding import (
    has_definite_result,
    encode_record_features,
    encode_request_features,
)
from swabwise.functions.columns import get_reserved_column_aliases
from swabwise.schema import FEATURES, OUTCOME


def encode_cases(records: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Filter to tests with a definite result, add the label, and encode the features.

    Unrequested features are dropped and all other columns pass through. Existing `label` and
    `cases` columns are renamed to `own_label` and `own_cases`, since operators would otherwise
    mistake them for the test result and the case count.
    """
    label = F.expr(f"if({OUTCOME} = 'positive', 1, 0)")
    unused_features = [feature for feature in FEATURES if feature not in features]
    cases = records.filter(has_definite_result()).drop(*unused_features)
    cases = cases.withColumnsRenamed(
        get_reserved_column_aliases(cases.columns, ["label", "cases"])
    )
    return cases.withColumns({"label": label, **encode_record_features(features)})


def encode_requests(
    requests: DataFrame, keep: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Return the `keep` columns and the eight features, encoded from the form's own spellings."""
    return requests.withColumns(encode_request_features()).select(*keep, *FEATURES)
