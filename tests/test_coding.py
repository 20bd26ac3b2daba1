"""Tests for encoding answers and form fields, and for rendering probabilities as verdicts.

The misspelt and homoglyph answers are synthetic.
"""

import random

import pytest
from pyspark.sql import functions as F

from swabwise.functions.coding import (
    decode_profile_id,
    count_profiles,
    encode_profile_id,
)
from swabwise.functions.verdicts import ADVICE_TEMPLATES
from swabwise.models.inputs import generate_all_profiles
from swabwise.models.scoring import render_verdicts
from swabwise.operators.encode import encode_cases, encode_requests
from swabwise.schema import FEATURES, FEATURES_WITHOUT_SEX
from tests.support import make_request, make_df, make_record, collect_tuples


def test_keeps_only_exact_positive_or_negative_results(spark):
    results = [
        "positive",
        "negative",
        "Positive",
        " positive",
        "negative ",
        "other",
        "",
        None,
    ]
    records = make_df(
        spark, "case_records", [make_record(*row) for row in enumerate(results)]
    )
    assert collect_tuples(encode_cases(records), "case_id", "label") == [(0, 1), (1, 0)]


@pytest.mark.parametrize(
    ("feature", "codes"),
    [
        (
            "fever",
            {"TRUE": 1, "tRuE": 1, "false": 0, " true": 0, "1": 0, "ｔrue": 0, None: 0},
        ),
        ("age_60_above", {"YES": 1, "yes": 1, "No": 0, "yeſ": 0, "60+": 0, "": 0}),
        ("sex", {"MALE": 1, "female": 0, "M": 0, "None": 0, "mаle": 0}),
        (
            "known_contact",
            {"CONTACT WITH CONFIRMED": 2, "Abroad": 1, "Other": 0, "abroad\t": 0},
        ),
    ],
)
def test_feature_encoding_is_case_insensitive_but_otherwise_exact(
    spark, feature, codes
):
    rows = [
        make_record(case_id, **{feature: answer})
        for case_id, answer in enumerate(codes)
    ]
    encoded = encode_cases(make_df(spark, "case_records", rows))
    assert collect_tuples(encoded, "case_id", feature) == list(
        enumerate(codes.values())
    )


def test_encodes_booleans_like_equivalent_strings(spark):
    rows = [(1, "positive", True), (2, "positive", False), (3, "positive", None)]
    encoded = encode_cases(
        make_df(spark, "id int, Corona string, Fever boolean", rows), ["fever"]
    )
    assert collect_tuples(encoded, "id", "fever") == [(1, 1), (2, 0), (3, 0)]


def test_request_encoding_requires_exact_form_values(spark):
    rows = [
        make_request(1, cough=True, sex="Male", contact="Contact with confirmed"),
        make_request(2, cough=None, sex="male", contact="abroad"),
        make_request(3, sex=None, contact="Abroad"),
    ]
    encoded = encode_requests(make_df(spark, "score_requests", rows))
    codes = collect_tuples(
        encoded, "request_id", "cough_symptoms", "sex", "known_contact"
    )
    assert codes == [(1, 1, 1, 2), (2, 0, 0, 0), (3, 0, 0, 1)]


@pytest.mark.parametrize("features", [FEATURES, FEATURES_WITHOUT_SEX, FEATURES[::-1]])
def test_profile_ids_are_contiguous_and_round_trip(spark, features):
    encoded = generate_all_profiles(spark, features).withColumn(
        "profile", encode_profile_id(features)
    )
    decoded = encoded.withColumns(decode_profile_id("profile", features))
    assert collect_tuples(encoded, "profile") == [
        (profile_id,) for profile_id in range(count_profiles(features))
    ]
    assert collect_tuples(decoded) == collect_tuples(encoded)


def test_rounds_percentages_from_exact_value(spark):
    rng = random.Random(3)
    risks = [step / 2000 for step in range(2001)] + [rng.random() for _ in range(500)]
    rendered = render_verdicts(
        make_df(spark, "risk double", [(risk,) for risk in risks])
    )
    for risk, verdict in collect_tuples(rendered, "risk", "verdict"):
        assert (
            verdict
            == f"{'High' if risk >= 0.5 else 'Low'} Likelihood ({risk * 100:.1f}%)"
        )


def test_invalid_probability_yields_null_verdict_and_prediction(spark):
    risks = [(None,), (float("nan"),), (float("inf"),), (-0.01,), (1.01,)]
    rendered = render_verdicts(make_df(spark, "risk double", risks), ADVICE_TEMPLATES)
    assert rendered.filter(F.isnotnull("verdict") | F.isnotnull("prediction")).isEmpty()
