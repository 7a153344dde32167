"""Tests for scalar functions, using Python reference results and hand-picked string inputs."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from valuescreen.functions import json_values, numbers, text, times
from valuescreen.session import create_local_dataframe


def evaluate(spark, function, values, data_type="string"):
    df = create_local_dataframe(
        spark, f"value {data_type}", [(value,) for value in values]
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def generate_rounding_cases():
    rng = random.Random(0)
    ties = [(2 * cents + 1) / 200 for cents in range(-3000, 3000)]
    near_ties = [
        float(np.nextafter(tie, direction))
        for tie in ties
        for direction in (-np.inf, np.inf)
    ]
    return (
        ties
        + near_ties
        + [rng.uniform(-1, 1) * 10 ** rng.randint(-4, 12) for _ in range(5000)]
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (numbers.round_exact, lambda value: round(value, 2)),
        (numbers.round_scaled, lambda value: float(np.round(value, 2))),
        (
            numbers.round_half_up,
            lambda value: float(
                Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            ),
        ),
    ],
)
def test_rounding_at_and_near_ties(spark, function, expected):
    values = generate_rounding_cases()
    assert evaluate(spark, function, values, "double") == [
        expected(value) for value in values
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=50, max_size=200
    )
)
def test_round_exact_matches_python_for_finite_doubles(spark, values):
    rounded = evaluate(spark, numbers.round_exact, values, "double")
    assert rounded == [round(value, 2) for value in values]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.parse_number,
            {"1.25": 1.25, " +4 ": 4.0, "5e-3": 0.005, ".5": 0.5, "-7.": -7.0},
        ),
        (
            text.parse_number,
            dict.fromkeys(
                [None, "", "-", "NaN", "Infinity", "1e999", "1,204", "1d", "1\n", "١"]
            ),
        ),
        (
            text.parse_displayed_number,
            {"0.35": 0.35, "-": 0.0, " -": None, "0,35": None},
        ),
        (
            text.parse_displayed_percent,
            {"12.5%": 12.5, "-3": -3.0, "-": 0.0, "-%": None, "1%%": None, "1% ": None},
        ),
        (
            text.parse_year,
            {"2023": 2023, "0023": 23, "23": None, "+202": None, "2023\n": None},
        ),
        (
            text.leading_year,
            {"2023-09-30": 2023, "2021/1": 2021, "31-12-2020": None, "": None},
        ),
        (
            text.parse_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2023-1-1": None,
                "2023": None,
            },
        ),
        (
            text.leading_date,
            {"2004-01-01 00:00:00+08:00": date(2004, 1, 1), " 2004-01-01": None},
        ),
        (
            text.split_tickers,
            {" A,b , A,,007, B C,\tA": ["A", "b", "007", "B C", "\tA"], "": []},
        ),
    ],
)
def test_text_parsers(spark, function, cases):
    assert evaluate(spark, function, cases) == list(cases.values())


def test_parse_object_requires_single_valid_json_object(spark):
    # The invalid inputs are synthetic test data.
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\r\n', '{"a": "}]"}']
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "[{}]",
        "1",
        "{'a': 1}",
    ]
    invalid += ['{"a": NaN}', '{"a": 1,}', "", None]
    parsed = evaluate(spark, json_values.parse_object, valid + invalid)
    assert [value is not None for value in parsed] == [True] * len(valid) + [
        False
    ] * len(invalid)


@pytest.mark.parametrize(
    ("as_type", "expected"),
    [
        (json_values.as_string, ["7", None, None, None, None, None, None, None]),
        (json_values.as_number, [None, 7.0, 7.0, 7000.0, 2.0**63, None, None, None]),
        (json_values.as_integer, [None, 7, None, None, None, None, None, None]),
    ],
)
def test_json_values_are_never_coerced(spark, as_type, expected):
    values = ['"7"', "7", "7.0", "7e3", str(2**63), "true", "null", "[7]"]
    assert evaluate(spark, lambda raw: as_type(F.parse_json(raw)), values) == expected


def test_time_functions_ignore_session_timezone_dst(spark):
    start = times.timestamp_ntz_literal(datetime(2023, 3, 12, 1, 30))
    timestamps = [datetime(2023, 3, 12, 2, 30, 0, 1), datetime(2023, 3, 12, 3, 30)]
    elapsed_micros = evaluate(
        spark, lambda end: times.micros_between(start, end), timestamps, "timestamp_ntz"
    )
    buckets = evaluate(
        spark, lambda ts: times.time_bucket(ts, 1800), timestamps, "timestamp_ntz"
    )
    assert elapsed_micros == [3_600_000_001, 7_200_000_000]
    assert buckets[1] - buckets[0] == 2


def test_calendar_arithmetic():
    quarters = times.quarter_starts(date(2021, 8, 15), date(2022, 4, 1))
    assert quarters == [date(2021, 10, 1), date(2022, 1, 1), date(2022, 4, 1)]
    assert times.add_months(date(2023, 11, 30), 3) == date(2024, 2, 29)
