"""Tests for column expressions, with expected values computed by hand or in plain Python."""

from __future__ import annotations

import json
import random
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, hll_sketch_estimate, length, lit, struct

from foliowatch.functions import clock, ratios, titles
from foliowatch.functions.json_text import iso_time, to_json_message
from foliowatch.functions.sketches import distinct_sketch
from tests.support.compare import collect_sorted_rows
from tests.support.rows import NOON, at, make_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, inputs, data_type="string"):
        df = make_dataframe(spark, [(value,) for value in inputs], f"value {data_type}")
        return dict(
            collect_sorted_rows(df.withColumn("result", expression(col("value"))))
        )

    return evaluate_expression


def test_iso_time_parses_supported_formats_and_returns_null_otherwise(evaluate):
    expected = {
        "2024-05-06T12:00:00Z": NOON,
        "2024-05-06T12:00:00": NOON,
        "2024-05-06T12:00": NOON,
        "2024-05-06T17:30:00+05:30": NOON,
        "2024-05-06T10:00:00-0200": NOON,
        "20240506T130000+01": NOON,
        "2024-05-06T12:00:00.000250Z": at(seconds=0.00025),
        "2024-05-06T12:00:00,5": at(seconds=0.5),
        **dict.fromkeys(
            [
                "2024-02-30T00:00:00Z",
                "2024-05-06T25:00:00Z",
                "2024",
                "now",
                "",
                "12:00:00",
                None,
            ]
        ),
        **dict.fromkeys(
            [
                " 2024-05-06T12:00:00Z",
                "2024-05-06T12:00:00Z\n",
                "2024-05-06T12:00:00 CET",
            ]
        ),
    }
    assert evaluate(iso_time, expected) == expected


def test_json_messages_are_single_line_ascii_and_round_trip(evaluate):
    texts = ['quote " and \\', "two\nlines\u2028\x85", "😀 é", "\x00", None]
    for text, message in evaluate(
        lambda value: to_json_message(value, keep_nulls=True), texts
    ).items():
        assert message.isascii() and len(message.splitlines()) == 1
        assert json.loads(message) == {"value": text}


def test_time_buckets_use_utc_and_floor_pre_epoch_timestamps(evaluate):
    def build_time_buckets(time):
        return struct(
            clock.floor_time(time, clock.HOUR),
            clock.utc_date(time),
            clock.utc_hour(time),
        )

    expected = {
        at(11 * 60 + 59, 59.999): (at(11 * 60), date(2024, 5, 6), 23),
        at(12 * 60): (at(12 * 60), date(2024, 5, 7), 0),
        datetime(1969, 12, 31, 23, 59, 59, 500, UTC): (
            datetime(1969, 12, 31, 23, tzinfo=UTC),
            date(1969, 12, 31),
            23,
        ),
    }
    assert evaluate(build_time_buckets, expected, "timestamp") == expected


def test_ratios_use_exact_half_up_rounding(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(410)
        for denominator in (0, 1, 3, 8, 200, 400)
    ]
    ratio = ratios.rounded_ratio(col("top"), col("bottom"))
    for numerator, denominator, actual in collect_sorted_rows(
        make_dataframe(spark, pairs, "top bigint, bottom bigint").withColumn(
            "ratio", ratio
        )
    ):
        assert actual == (
            float(
                (Decimal(numerator) / denominator).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
            )
            if denominator
            else None
        )


def test_percentages_are_formatted_with_one_or_two_decimals(evaluate):
    expected = {
        0.0: "0.0%",
        0.01: "0.01%",
        12.5: "12.5%",
        33.33: "33.33%",
        100.0: "100.0%",
        None: None,
    }
    assert evaluate(ratios.percent_text, expected, "double") == expected


def test_title_lengths_are_counted_in_code_points(evaluate):
    expected = {
        "": True,
        "abc": True,
        "😀😀😀": True,
        "    ": False,
        "😀" * 39: False,
        "x" * 40: True,
        None: None,
    }
    assert evaluate(titles.TITLE_RULES.odd_length, expected) == expected


def test_links_numbers_and_years_are_flagged_as_advertising(evaluate):
    # The URL and phone number are synthetic.
    flagged = [
        "see http://a",
        "call +1 (555) 010-0199",
        "Census 1984",
        "1-2-3-4",
        "x" * 9000 + "1a2a3a4a5a6a7",
    ]
    unflagged = ["http:// gap", "HTTP://a", "Room 101", "1a2a3a4a5a6", "٣٣٣٣٣٣٣"]
    expected = dict.fromkeys(flagged, True) | dict.fromkeys(unflagged, False)
    assert evaluate(titles.TITLE_RULES.advertises, expected) == expected


def test_digit_rule_counts_digits_per_line(evaluate):
    rng = random.Random(3)
    texts = {
        "".join(rng.choices("1a \n\r\x85\u2028\u2029", [20, 9, 3, 1, 1, 1, 1, 1], k=24))
        for _ in range(3000)
    }
    expected = {
        text: any(
            line.count("1") >= 7 for line in re.split("[\n\r\x85\u2028\u2029]", text)
        )
        for text in texts
    }
    assert set(expected.values()) == {True, False}
    assert (
        evaluate(lambda title: titles.TITLE_RULES.tests(title)["digits"], texts)
        == expected
    )


def test_keywords_are_split_on_ascii_spaces_only(evaluate):
    expected = {
        "The  Storm and THE storm": ["storm", "storm"],
        "File:Map.png of out": ["file:map.png"],
        "a\tb c\xa0d e_f": ["a\tb", "c\xa0d", "e_f"],
        "ΟΔΟΣ İz 😀😀": ["οδος", "i̇z"],
    }

    def extract_keywords(title):
        return F.filter(
            titles.tokenize_title(title), lambda word: titles.is_keyword(word)
        )

    assert evaluate(extract_keywords, expected) == expected


def test_hosts_are_extracted_in_order_and_lowercased(evaluate):
    expected = {
        "https://A-1.example/x http://b_c": ["a-1.example", "b"],
        "http://http://d": ["http"],
        "http://": [],
    }
    assert evaluate(titles.title_hosts, expected) == expected


def test_title_keys_normalize_case_and_separators(evaluate):
    expected = {"_Cheap _ PILLS ": "cheap pills", "a\tb": "a\tb", "_ _": ""}
    assert evaluate(titles.title_key, expected) == expected


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    names = spark.range(300_000).select(
        concat(lit("user"), col("id") % 100_000).alias("name")
    )
    sketch = distinct_sketch("name")
    size, estimate = names.select(length(sketch), hll_sketch_estimate(sketch)).first()
    assert size < 5000
    assert estimate == pytest.approx(100_000, rel=0.05)
