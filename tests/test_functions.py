"""Tests for column expression helpers."""

import math
import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from careflow import schemas
from careflow.functions import geo, numeric, parsing, periods, text
from careflow.functions.json_values import json_at_path, json_field, json_type
from tests.builders import evaluate_column_function

NUMERIC_LIKE_STRINGS = st.one_of(
    st.text("0123456789+-.eE dfxN,\t", max_size=8),
    st.from_regex(
        r" ?[+-]?[0-9]{0,11}\.?[0-9]{0,45}(e-?[0-9]{1,3})? ?", fullmatch=True
    ),
)


def parse_exact_decimal(value: str) -> Decimal | None:
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value.strip(" ")
    ):
        return None
    return Decimal(value)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(NUMERIC_LIKE_STRINGS, min_size=40, max_size=60))
def test_numeric_parsing_matches_decimal_reference(spark, values):
    def parse_number_and_int(value):
        return F.struct(parsing.parse_number(value), parsing.parse_int(value))

    for value, (number, integer) in zip(
        values, evaluate_column_function(spark, parse_number_and_int, values)
    ):
        exact = parse_exact_decimal(value)
        is_finite = exact is not None and math.isfinite(float(exact))
        assert number == (float(exact) if is_finite else None), value
        rounded = int(exact.to_integral_value(ROUND_HALF_UP)) if is_finite else None
        assert integer == (
            rounded if is_finite and -(2**31) <= rounded < 2**31 else None
        ), value


def test_parse_int_edge_cases(spark):
    cases = {
        " 12 ": 12,
        "0012345": 12345,
        "0" * 60 + "7": 7,
        "1.5": 2,
        "-2.5": -3,
        "1e2": 100,
        "0.49999999999999999999": 0,
        "2147483647.4": 2147483647,
        "2147483647.5": None,
        "-2147483648": -2147483648,
        "1e-999999999": 0,
        "0e999999999999": 0,
        "1e999999999": None,
        "3\n": None,
        "30\x7f": None,
        "0\t": None,
        "999999999": 999999999,
        "1000000000": 1000000000,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, parsing.parse_int, list(cases)) == list(
        cases.values()
    )


def test_parse_number_edge_cases(spark):
    cases = {
        "5.": 5.0,
        "0.10": 0.1,
        "1E2": 100.0,
        "9" * 308: float("9" * 308),
        "9" * 309: None,
    }
    cases |= dict.fromkeys(["1.5\n", "1.5f", "0x1p3", "1e999", "1,5", "1.5e"])
    assert evaluate_column_function(spark, parsing.parse_number, list(cases)) == list(
        cases.values()
    )


def test_parse_digits_accepts_only_digits_with_optional_sign(spark):
    values = ["+3", "-007", " 3", "3.0", "N/D", "2147483648"]
    assert evaluate_column_function(spark, parsing.parse_digits, values) == [
        3,
        -7,
        None,
        None,
        None,
        None,
    ]


def test_parse_date_accepts_only_valid_calendar_dates(spark):
    # The session's time zone skipped 2011-12-30.
    values = [
        "20240229",
        "20111230",
        "00010101",
        "15821010",
        "20230229",
        "00000101",
        "2024021",
        "",
    ]
    valid_dates = [
        date(2024, 2, 29),
        date(2011, 12, 30),
        date(1, 1, 1),
        date(1582, 10, 10),
    ]
    assert (
        evaluate_column_function(spark, parsing.parse_date, values)
        == valid_dates + [None] * 4
    )
    assert (
        evaluate_column_function(
            spark, parsing.parse_date, ["2024021 ", "2024021T", "202402é"]
        )
        == [None] * 3
    )


def test_require_date_allows_null_and_raises_on_malformed_input(spark):
    assert evaluate_column_function(
        spark, parsing.require_date, ["20240229", None]
    ) == [date(2024, 2, 29), None]
    with pytest.raises(SparkRuntimeException, match="20240230"):
        evaluate_column_function(spark, parsing.require_date, ["20240230"])


def test_rounding_uses_binary_floating_point_value(spark):
    def round_values(round_fn, digits, values):
        return evaluate_column_function(
            spark, lambda value: round_fn(value, digits), values, "double"
        )

    assert round_values(numeric.round_to, 2, [1.005, 0.285, 0.125]) == [1.0, 0.28, 0.13]
    assert round_values(numeric.round_to, 0, [2.5, -2.5, None]) == [3.0, -3.0, None]
    assert round_values(numeric.round_half_even, 1, [0.25, 0.75]) == [0.2, 0.8]


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("places", [2, 5])
def test_amount_sum_is_exact(spark, partitions, places):
    rng = Random(places)
    amounts = [
        Decimal(rng.randint(0, 10**9)).scaleb(-rng.choice([2, places]))
        for _ in range(999)
    ]
    amounts_df = spark.createDataFrame(
        [(float(a),) for a in amounts] + [(None,)], "amount double"
    )
    total = (
        amounts_df.repartition(partitions)
        .agg(numeric.amount_sum(F.col("amount")))
        .first()[0]
    )
    assert total == float(sum(amounts))


def test_amount_sum_includes_very_large_values(spark):
    total = evaluate_column_function(
        spark, numeric.amount_sum, [1e300, 1.005], "double"
    )
    assert total == [pytest.approx(1e300)]


def test_period_parsing_and_arithmetic(spark):
    def parse_period(year_month):
        return periods.reporting_period(year_month[0], year_month[1])

    pairs = [["2024", "02"], ["2024", "2"], ["24", "02"], ["2024", "13"], [None, "01"]]
    assert evaluate_column_function(spark, parse_period, pairs, "array<string>") == [
        202402,
        None,
        None,
        None,
        None,
    ]
    years = evaluate_column_function(
        spark, periods.reporting_year, ["0999", "999 ", "+999", "20245", "2e03"]
    )
    assert years == [999, None, None, None, None]

    def get_next_period(period):
        return periods.period_at(periods.month_index(period) + 1)

    assert evaluate_column_function(
        spark, get_next_period, [202311, 202312, 202313], "int"
    ) == [202312, 202401, None]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(y, 12, 31, 23, 59, 59, 999_999, timezone.utc) for y in (1969, 2024)
    ]
    dates = evaluate_column_function(spark, periods.utc_date, timestamps, "timestamp")
    assert dates == [date(1969, 12, 31), date(2024, 12, 31)]


def test_labels(spark):
    sex_labels = evaluate_column_function(
        spark, text.sex_label, ["1", "3", "2", " 1", None]
    )
    assert sex_labels == ["Masculino", "Feminino", "Ignorado", "Ignorado", "Ignorado"]
    assert evaluate_column_function(
        spark, text.month_label, ["02", "08", "12", "2"]
    ) == ["Fev", "Ago", "Dez", None]
    assert evaluate_column_function(
        spark, text.count_label, [999, 1234567], "bigint"
    ) == ["999", "1.234.567"]
    assert evaluate_column_function(
        spark, text.age_band, [0, 19, 999, -1, None], "int"
    ) == [0, 10, 80, None, None]


def test_match_key_normalizes_accents_case_and_padding(spark):
    spellings = [" São José ", "SAO JOSE", "São José"]
    assert (
        evaluate_column_function(spark, text.match_key, spellings) == ["SAO JOSE"] * 3
    )


def test_json_field_returns_null_on_type_mismatch(spark):
    bodies = [
        '{"a": 35}',
        '{"a": 35.5}',
        '{"a": "35"}',
        '{"a": null}',
        '{"a": [1]}',
        "{}",
    ]

    def extract_field(data_type):
        return evaluate_column_function(
            spark, lambda body: json_field(F.parse_json(body), "a", data_type), bodies
        )

    assert extract_field(schemas.LONG) == [35, None, None, None, None, None]
    assert extract_field(schemas.DOUBLE) == [35.0, 35.5, None, None, None, None]
    assert extract_field(schemas.TEXT) == [None, None, "35", None, None, None]
    types = evaluate_column_function(
        spark, lambda body: json_type(json_at_path(F.parse_json(body), ["a"])), bodies
    )
    assert types == ["integer", "number", "string", "null", "array", None]


def test_great_circle_distance_across_antimeridian(spark):
    east, west = (
        geo.to_cartesian(F.lit(0.0), F.lit(longitude)) for longitude in (179.5, -179.5)
    )
    distance = geo.chord_to_great_circle_km(
        geo.length(a - b for a, b in zip(east, west))
    )
    assert spark.range(1).select(distance).first()[0] == pytest.approx(
        math.radians(1) * 6371
    )


def test_very_large_amounts_do_not_overflow(spark):
    amounts_df = spark.createDataFrame([(1e307,), (1e307,), (0.25,)], "amount double")
    total = numeric.amount_sum(F.col("amount"))
    mean = numeric.exact_mean(F.col("amount"))
    assert amounts_df.agg(total, numeric.round_to(mean, 2)).first() == (
        2e307,
        2e307 / 3,
    )
