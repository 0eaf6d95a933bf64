import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from slotcast.functions.fields import parse_integer, parse_percentage, split_record
from slotcast.functions.labels import label_by_rule, nearest_class
from slotcast.functions.literals import complex_literal
from slotcast.functions.terms import expand_polynomial_terms
from slotcast.functions.times import (
    seconds_to_hours,
    seconds_to_days,
    parse_day,
    parse_time,
    seconds_between,
)
from tests.odd_extracts import EDGE_CASE_TEXTS
from tests.support import make_df

BOUNDARY_VALUES = [
    -1,
    0,
    9,
    10,
    11,
    99,
    100,
    999,
    1_000,
    9_999,
    10_000,
    99_999,
    100_000,
    999_999,
    1_000_000,
    None,
]


def apply(spark, function, inputs) -> list:
    return [
        row[0]
        for row in make_df(spark, value=inputs)
        .select(function(F.col("value")))
        .collect()
    ]


def assert_function_outputs(spark, function, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, function, cases))) == cases


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("class2", [0, 0, 0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1]),
        ("no such rule", [0, 0, 0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1]),
        ("class5", [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4, 4, 4, 4, 4]),
        ("class6", [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 5, 5]),
        ("class7", [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 6, 6]),
        ("class_one_based", [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5, 0, 0, 0, 0]),
        ("above_threshold", [0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0]),
        ("impressions", BOUNDARY_VALUES),
    ],
)
def test_labels_at_boundary_values(spark, rule, expected):
    assert (
        apply(
            spark, lambda impressions: label_by_rule(rule, impressions), BOUNDARY_VALUES
        )
        == expected
    )


def test_threshold_is_configurable(spark):
    assert_function_outputs(
        spark,
        lambda count: label_by_rule("above_threshold", count, 100),
        {11: 0, 100: 0, 101: 1},
    )


def test_nearest_class_rounds_half_to_even(spark):
    assert_function_outputs(
        spark,
        nearest_class,
        {0.5: 0, -0.5: 0, 1.5: 2, 2.5: 2, -1.5: -2, 0.51: 1, 1e300: 2**63 - 1024},
    )


def test_timestamps_are_parsed_as_wall_clock_time(spark):
    invalid_inputs = [
        "2024 02 30 00:00:00",
        "2024 03 01 24:00:00",
        "2024 03 01 23:59:60",
        "2024 3 01 00:00:00",
    ]
    invalid_inputs += [
        "2024-03-01 00:00:00",
        "2024 03 01 00:00:00Z",
        "2024 03 01 00:00:00\n",
        "0000 01 01 00:00:00",
        None,
    ]
    valid_cases = {
        "2024 03 10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024 02 29 23:59:59-08:00": datetime(2024, 2, 29, 23, 59, 59),
    }
    assert_function_outputs(
        spark, parse_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_strict_timestamp_parsing_rejects_invalid_text_but_allows_null(spark):
    def parse_strict(text):
        return parse_time(text, strict=True)

    assert_function_outputs(
        spark, parse_strict, {"2024 03 01 00:00:00": datetime(2024, 3, 1), None: None}
    )
    with pytest.raises(PySparkException, match="unreadable time 'soon'"):
        apply(spark, parse_strict, ["soon"])


def test_dates_must_be_valid_and_zero_padded(spark):
    invalid_inputs = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "2024-02-09T",
        " 2024-02-09",
        "0000-01-01",
    ]
    assert_function_outputs(
        spark,
        parse_day,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_inputs),
    )


def test_intervals_are_floored_and_ignore_daylight_saving(spark):
    def elapsed_since_start(text):
        seconds = seconds_between(
            parse_time(F.lit("2024 03 09 12:00:00")), parse_time(text)
        )
        return F.struct(seconds_to_days(seconds), seconds_to_hours(seconds))

    cases = {
        "2024 03 09 11:00:00": (-1, -1.0),
        "2024 03 10 11:30:00": (0, 23.5),
        "2024 03 10 12:00:00": (1, 24.0),
    }
    assert_function_outputs(spark, elapsed_since_start, cases)


def test_split_record_round_trips_csv_writer_output(spark):
    rng = random.Random(5)
    records = [
        [
            "".join(rng.choices('a",\\ é', k=rng.randrange(6)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(500)
    ]
    records += [['"' * 50_000, "x" * 50_000], ['"'] * 20_000]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(record)
        lines.append(buffer.getvalue())
    assert apply(spark, split_record, lines) == records


def test_malformed_quoting_returns_null(spark):
    # These lines are intentionally malformed.
    assert_function_outputs(
        spark,
        split_record,
        dict.fromkeys(['"', 'a"b', '"a"b', '"a', 'a,"b""', ' "a"', '"a" ,b']),
    )


def test_numeric_parsers_accept_only_plain_ascii_numbers(spark):
    integers = {"-0": 0, "007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["9" * 19, "+1", "1.0", " 1", "1\n", "-", "٥"]
    )
    assert_function_outputs(spark, parse_integer, integers)
    percentages = {"-2.50": -2.5, "missing": 0.0, "9" * 400: 0.0} | dict.fromkeys(
        ["1e3", ".5", "5.", "50%", "Missing"]
    )
    assert_function_outputs(spark, parse_percentage, percentages)


def test_polynomial_terms_are_named_after_their_factors(spark):
    terms = expand_polynomial_terms({"x": F.lit(2), "y": F.lit(3)}, degree=3)
    expected = {
        "x": 2,
        "y": 3,
        "xx": 4,
        "xy": 6,
        "yy": 9,
        "xxx": 8,
        "xxy": 12,
        "xyy": 18,
        "yyy": 27,
    }
    assert spark.range(1).withColumns(terms).drop("id").first().asDict() == expected


def test_complex_literal_preserves_edge_case_strings(spark):
    assert (
        spark.range(1)
        .select(complex_literal(EDGE_CASE_TEXTS, "array<string>"))
        .first()[0]
        == EDGE_CASE_TEXTS
    )
