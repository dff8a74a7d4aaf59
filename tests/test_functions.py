"""Test column expressions on string and numeric edge cases."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, frame
from wardlight.functions import scores
from wardlight.functions.draws import deterministic_uniform
from wardlight.functions.parsing import is_measurement, parse_measurement, parse_instant
from wardlight.functions.text import normalize_name, icd9_category, is_listed, lower


def assert_maps(spark, column_fn, cases: dict):
    df = frame(spark, "text string", [(text,) for text in cases])
    assert_rows(df.select("text", column_fn(F.col("text"))), cases.items())


def test_parse_instant_requires_strict_format_and_utc_offset(spark):
    invalid_inputs = [
        "2015-02-29T10:00:00Z",
        "2015-01-01T24:00:00Z",
        "2015-01-01T10:00:60Z",
        "2015-01-01T10:00:00",
        "2015-01-01 10:00:00Z",
        "2015-01-01T10:00:00.5Z",
        "2015-01-01T10:00:00z",
        "2015-01-01T10:00:00+5",
        "2015-01-01T10:00:00+05:",
        "2015-01-01T10:00:00+05:60",
        "2015-01-01T10:00:00+25:00",
        "2015-01-01T10:00:00Z\n",
        "",
        None,
    ]
    valid_cases = {
        "2016-02-29T10:00:00Z": datetime(2016, 2, 29, 10),
        "2015-01-01T10:00:00-05": datetime(2015, 1, 1, 15),
        "2015-01-01T10:00:00-0030": datetime(2015, 1, 1, 10, 30),
        "2015-01-01T01:00:00+05:30": datetime(2014, 12, 31, 19, 30),
    }
    assert_maps(spark, parse_instant, valid_cases | dict.fromkeys(invalid_inputs))


def test_only_finite_decimal_numbers_are_measurements(spark):
    valid_cases = {
        "1,020.5": 1020.5,
        " 7 ": 7.0,
        "-1.5E2": -150.0,
        "+.5": 0.5,
        "5.": 5.0,
    }
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1e999",
        "<0.1",
        "12 mg",
        "7d",
        "0x1p3",
        "\t7",
        "7\n",
        ".",
        "",
        None,
    ]
    assert_maps(
        spark,
        lambda text: F.when(is_measurement(text), parse_measurement(text)),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_lower_ignores_default_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert_maps(
            spark, lower, {" INSULÉN ": " insulén ", "INSULIN": "insulin", None: None}
        )
    finally:
        locale.setDefault(original_locale)


def test_list_matching_normalizes_both_sides_and_never_matches_blanks(spark):
    cases = {
        "v77.1 ": True,
        "250.40": True,
        "25000": False,
        "V77.10": False,
        " ": False,
    }
    assert_maps(
        spark,
        lambda code: is_listed(normalize_name(code), [" V77.1", "", " "], ["250."]),
        cases,
    )


def test_icd9_categories(spark):
    cases = {
        "038.4": "038",
        "25000": "250",
        "E849.7": "E849",
        "e849.7": "e84",
        "V1": "V1",
        None: None,
    }
    assert_maps(spark, icd9_category, cases)


def test_random_draws_are_uniform_independent_and_ignore_key_type(spark):
    columns = [
        deterministic_uniform(1, "id"),
        deterministic_uniform(2, "id"),
        deterministic_uniform(1, F.expr("string(id)")),
    ]
    seed1_draws, seed2_draws, string_key_draws = np.array(
        spark.range(20_000).select(*columns).collect()
    ).T
    assert (
        np.abs(np.sort(seed1_draws) - np.linspace(0, 1, len(seed1_draws))).max() < 0.015
    )
    assert abs(np.corrcoef(seed1_draws, seed2_draws)[0, 1]) < 0.03
    assert np.array_equal(seed1_draws, string_key_draws)


def test_extreme_logits_give_finite_probabilities_and_losses(spark):
    logits = F.lit([1e5, -1e5, 1e5])
    result_df = spark.range(1).select(
        scores.softmax(logits),
        scores.arg_max(logits),
        scores.cross_entropy(logits, F.lit(1)),
        scores.sigmoid(F.lit(-1e5)),
        scores.logistic_loss(F.lit(-1e5), F.lit(1)),
    )
    assert tuple(result_df.first()) == (
        [0.5, 0.0, 0.5],
        0,
        pytest.approx(2e5 + math.log(2)),
        0.0,
        1e5,
    )
