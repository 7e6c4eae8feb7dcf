"""Tests for column expressions, using explicit cases and property-based checks against plain Python."""

import csv
import io
import math
import struct
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit
from support import at

from panelwatch.functions.dates import parse_date_key, to_date_key, utc_day, utc_hour
from panelwatch.functions.encodings import decode_text
from panelwatch.functions.numbers import (
    as_number,
    parse_metric_value,
    display_number,
    percent_to_fraction,
    standard_spelling,
)
from panelwatch.functions.records import (
    has_sound_quoting,
    is_valid_record,
    named_fields,
    split_fields,
    split_records,
)
from panelwatch.functions.text import trim_space
from panelwatch.runtime import create_local_df

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(column_fn, inputs, data_type="string"):
        df = create_local_df(spark, [(value,) for value in inputs], f"x {data_type}")
        return df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_percent_to_fraction_parses_numeric_prefix(evaluate):
    cases = {
        "3.5%": 0.035,
        " -2% ": -0.02,
        "+7%": 0.07,
        ".5%": 0.005,
        "5.%": 0.05,
        "1e2%": 1.0,
        "1e%": 0.01,
    }
    cases |= {"5%\N{IDEOGRAPHIC SPACE}": 0.05, "5%%": 0.05, "% 5%": 0.05}
    cases |= {"12abc%": 0.12, "1,234.5%": 0.01, "1%2%": 0.12}
    cases |= dict.fromkeys(
        ["abc%", "%", "--%", "5％", "▲3.2%", "3.5", "5%x", "1e999%", "", None]
    )
    assert evaluate(percent_to_fraction, cases) == list(cases.values())


def test_percent_to_fraction_optionally_accepts_thousands_separators(evaluate):
    assert evaluate(
        lambda text: percent_to_fraction(text, thousands=True), ["1,234.5%", "2%"]
    ) == [12.345, 0.02]


def test_as_number_rejects_partial_matches_and_non_finite_values(evaluate):
    cases = {
        "7": 7.0,
        "10": 10.0,
        " 12\t": 12.0,
        "-0.5": -0.5,
        "1.0E-4": 0.0001,
        "1,234.5": 1234.5,
        "5.": 5.0,
    }
    cases |= dict.fromkeys(
        [
            "1,23",
            "1234,567",
            "-",
            ".",
            ":",
            "/",
            "",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "1_0",
        ]
    )
    cases |= dict.fromkeys(
        [
            "12.5倍",
            "5%",
            "５",
            "3\N{NO-BREAK SPACE}",
            "3\N{LINE SEPARATOR}",
            "0x1p3",
            None,
        ]
    )
    assert evaluate(as_number, cases) == list(cases.values())


def test_parses_percent_strings_only_for_percent_metrics(evaluate):
    assert evaluate(lambda text: parse_metric_value(text, True), ["5%", "3.5"]) == [
        0.05,
        3.5,
    ]
    assert evaluate(lambda text: parse_metric_value(text, False), ["5%", "3.5"]) == [
        None,
        3.5,
    ]
    assert evaluate(
        lambda text: parse_metric_value(text, text.startswith("5")), ["5%", "6%"]
    ) == [0.05, None]


def test_normalises_japanese_number_formatting(evaluate):
    cases = {
        "▲３．２％": "-3.2%",
        "１，０２３": "1,023",
        "12.5倍 ": "12.5",
        "9.5※%": "9.5%",
        "5%※": "5%",
        "1倍2": "1倍2",
    }
    assert evaluate(standard_spelling, cases) == list(cases.values())


def test_handles_very_long_strings_without_truncation(evaluate):
    padding = " " * 500_000
    digit_groups = ",000" * 100_000
    texts = [f"{padding}5%{padding}", f"0{digit_groups}", f"1{padding}x"]
    assert evaluate(lambda text: parse_metric_value(text, True), texts) == [
        0.05,
        0.0,
        None,
    ]
    assert evaluate(trim_space, [f"{padding}a{padding}b{padding}"]) == [f"a{padding}b"]
    assert evaluate(
        has_sound_quoting, ['a,"' + '""x' * 200_000 + '"\n' + "b,c\n" * 200_000]
    ) == [True]


def test_display_number_rounds_to_at_most_two_decimals(evaluate):
    cases = {
        0.0345: "0.03",
        0.025: "0.03",
        -0.125: "-0.13",
        1.005: "1.01",
        5.0: "5",
        100.0: "100",
        -0.001: "0",
    }
    cases |= {
        1234.5: "1234.5",
        12345678.0: "12345678",
        2e23: "2" + "0" * 23,
        -1e300: "-1" + "0" * 300,
        None: None,
    }
    assert evaluate(display_number, cases, "double") == list(cases.values())


@few_large_examples
@given(st.randoms(use_true_random=True))
def test_display_number_matches_decimal_rounding(evaluate, rng):
    values = [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(22), 3) for _ in range(300)
    ]
    values += filter(math.isfinite, struct.unpack("300d", rng.randbytes(2_400)))

    def format_expected(value):
        text = f"{Decimal(repr(value)).quantize(Decimal('0.01'), ROUND_HALF_UP, Context(400)):f}"
        return "0" if text == "-0.00" else text.rstrip("0").rstrip(".")

    for value, text in zip(
        values, evaluate(display_number, values, "double"), strict=True
    ):
        # Different 17-digit decimal representations can round-trip to the same large double.
        assert text == format_expected(value) or (
            abs(value) >= 1e16
            and float(text) == value
            and len(text) == len(format_expected(value))
        )


def test_date_keys_must_be_valid_ascii_yyyymmdd_dates(evaluate):
    cases = {
        "20250728": date(2025, 7, 28),
        "20240229": date(2024, 2, 29),
        "15821010": date(1582, 10, 10),
    }
    cases |= dict.fromkeys(["20250229", "20251301", "00000101", "2025-07-28", "250728"])
    cases |= dict.fromkeys(["20250728\n", "２０２５０７２８", "", None])
    assert evaluate(parse_date_key, cases) == list(cases.values())
    assert evaluate(to_date_key, [date(2025, 1, 6)], "date") == ["20250106"]


def test_utc_buckets_ignore_the_session_time_zone(evaluate):
    timestamps = [at("2025-08-12T23:59:59.999999")]
    assert evaluate(utc_day, timestamps, "timestamp") == [date(2025, 8, 12)]
    assert evaluate(utc_hour, timestamps, "timestamp") == [at("2025-08-12T23:00")]


def test_distinguishes_valid_from_malformed_records(evaluate):
    valid = ["a,b,c", '"a","b,1","c""d"', "a,,", '" ",b,""', '"""",b,c']
    malformed = [
        "a,b",
        "a,b,c,",
        ",b,c",
        '"",b,c',
        'a,"b,c',
        'a,b"x,c',
        'a,"b"x,c',
        'a, "b",c',
    ]
    assert (
        evaluate(lambda line: is_valid_record(line, 3), valid + malformed)
        == [True] * 5 + [False] * 8
    )


@few_large_examples
@given(st.lists(st.tuples(*[st.text('a ,"\r\n\\#社', max_size=6)] * 3), min_size=40))
def test_csv_fields_round_trip(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    file_df = create_local_df(
        spark, [(f"\n{buffer.getvalue()}\r\n",)], "text string"
    ).filter(has_sound_quoting(col("text")))
    lines_df = file_df.select(explode(split_records(col("text"))).alias("line"))
    fields_df = lines_df.select(*named_fields(split_fields(col("line")), "abc"))
    assert list(map(tuple, fields_df.collect())) == [
        tuple(field or None for field in row) for row in rows
    ]


def test_decode_text_requires_matching_supported_encoding(evaluate):
    contents = ["㈱①".encode("cp932"), "あ".encode("utf-8-sig"), None]
    assert evaluate(
        lambda raw: decode_text(raw, lit("windows-31j")), contents, "binary"
    ) == ["㈱①", None, None]
    assert evaluate(lambda raw: decode_text(raw, lit("utf-8")), contents, "binary") == [
        None,
        "あ",
        None,
    ]
    assert (
        evaluate(lambda raw: decode_text(raw, lit("latin-1")), contents, "binary")
        == [None] * 3
    )
