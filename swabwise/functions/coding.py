"""Encode free-text answers and form fields as the integer codes used downstream."""

from collections.abc import Mapping, Sequence
from math import prod

from pyspark.sql import Column
from pyspark.sql import functions as F

from swabwise.schema import FEATURES, CHECKBOX_TO_FEATURE, OUTCOME, SYMPTOMS

# Labels for the results that qualify a test as a case. Values must match exactly.
OUTCOME_CODES = {"positive": 1, "negative": 0}

# Codes for the answers recognised in test records. Matching is case-insensitive.
ANSWER_CODES = {
    **{symptom: {"true": 1, "false": 0} for symptom in SYMPTOMS},
    "age_60_above": {"yes": 1, "no": 0},
    "sex": {"male": 1, "female": 0},
    "known_contact": {"contact with confirmed": 2, "abroad": 1, "other": 0},
}

# Codes for the form choices. Values must match exactly.
FORM_CHOICE_CODES = {
    "sex": {"Male": 1, "Female": 0, "Other": 0},
    "contact": {"Contact with confirmed": 2, "Abroad": 1, "Other": 0},
}

NO_EXPOSURE, ABROAD, CONFIRMED_CONTACT = 0, 1, 2

# Number of distinct codes per feature. Codes start at 0.
FEATURE_CARDINALITIES = {
    feature: max(codes.values()) + 1 for feature, codes in ANSWER_CODES.items()
}


def has_definite_result() -> Column:
    """Check that a test result is definite. This filter is pushed down to Parquet and CSV scans."""
    return F.col(OUTCOME).isin(*OUTCOME_CODES)


def encode_outcome(column: str = OUTCOME) -> Column:
    """Encode a test result as a label: 1 for positive, 0 for negative, otherwise null."""
    return _build_case_when(
        {f"{column} = '{name}'": code for name, code in OUTCOME_CODES.items()}
    )


def decode_outcome() -> Column:
    """Decode `label` back to its test result string."""
    return _build_case_when(
        {f"label = {code}": f"'{name}'" for name, code in OUTCOME_CODES.items()}
    )


def equals_ignore_case_sql(column: str, value: str) -> str:
    """Build a SQL predicate comparing an untrimmed column to an ASCII `value`, ignoring case.

    Booleans are compared as strings. The byte-length check short-circuits the comparison for most
    rows and rules out non-ASCII lookalike characters.
    """
    return f"(octet_length(string({column})) = {len(value)} AND lower(string({column})) = '{value}')"


def encode_answer(feature: str, column: str | None = None) -> Column:
    """Encode a free-text answer, using 0 if unrecognised. `column` defaults to the feature name."""
    codes = {
        equals_ignore_case_sql(column or feature, answer): code
        for answer, code in ANSWER_CODES[feature].items()
    }
    return _build_case_when(codes, otherwise=0)


def is_recognised(feature: str, column: str | None = None) -> Column:
    """Check whether an answer has an explicit code rather than defaulting to 0. Never null."""
    conditions = {
        equals_ignore_case_sql(column or feature, answer): True
        for answer in ANSWER_CODES[feature]
    }
    return _build_case_when(conditions, otherwise=False)


def encode_form_choice(field: str) -> Column:
    """Encode a form choice. Unlike test record answers, choices are case-sensitive."""
    codes = {
        f"{field} = '{choice}'": code
        for choice, code in FORM_CHOICE_CODES[field].items()
    }
    return _build_case_when(codes, otherwise=0)


def encode_record_features(features: Sequence[str] = FEATURES) -> dict[str, Column]:
    """Return an encoding expression for each feature of a test record."""
    return {feature: encode_answer(feature) for feature in features}


def encode_request_features() -> dict[str, Column]:
    """Return an encoding expression for each feature of a form request."""
    checkbox_features = {
        feature: _build_case_when({checkbox: 1}, otherwise=0)
        for checkbox, feature in CHECKBOX_TO_FEATURE.items()
    }
    return {
        **checkbox_features,
        "sex": encode_form_choice("sex"),
        "known_contact": encode_form_choice("contact"),
    }


def count_profiles(features: Sequence[str] = FEATURES) -> int:
    """Return the number of possible profiles (code combinations): 384 for all eight features."""
    return prod(FEATURE_CARDINALITIES[feature] for feature in features)


def encode_profile_id(features: Sequence[str] = FEATURES) -> Column:
    """Pack a row's feature codes into a single integer less than `count_profiles(features)`."""
    return F.expr(
        " + ".join(
            f"{name} * {stride}"
            for name, stride in _get_feature_strides(features).items()
        )
    )


def decode_profile_id(
    column: str, features: Sequence[str] = FEATURES
) -> dict[str, Column]:
    """Unpack the feature codes from a column produced by `encode_profile_id`."""
    return {
        name: F.expr(f"int(({column} DIV {stride}) % {FEATURE_CARDINALITIES[name]})")
        for name, stride in _get_feature_strides(features).items()
    }


def _get_feature_strides(features: Sequence[str]) -> dict[str, int]:
    return {
        feature: count_profiles(features[:index])
        for index, feature in enumerate(features)
    }


def _build_case_when(
    values_by_condition: Mapping[str, object], otherwise: object = "NULL"
) -> Column:
    """Build a CASE WHEN expression, omitting branches whose value equals `otherwise`."""
    branches = [
        f"WHEN {condition} THEN {value}"
        for condition, value in values_by_condition.items()
        if value != otherwise
    ]
    return F.expr(f"CASE {' '.join(branches)} ELSE {otherwise} END")
