"""Tests for the shared column expressions."""

from datetime import datetime, timedelta, timezone

from tests.comparing import assert_rows_equal, normalize_rows
from tillroll.functions import labels, times
from tillroll.functions.expressions import (
    double,
    finite,
    growth_percent,
    identifier,
    text,
)
from tillroll.functions.keys import window_id
from tillroll.workspace import create_local_dataframe


def evaluate(spark, *expressions):
    aliased = (f"{expression} AS value_{i}" for i, expression in enumerate(expressions))
    return list(normalize_rows(spark.range(1).selectExpr(*aliased))[0])


def assert_parses(spark, parser, expected):
    input_df = create_local_dataframe(
        spark, [(value,) for value in expected], "written string"
    )
    assert_rows_equal(
        input_df.selectExpr("written", parser("written")), expected.items()
    )


def test_sql_literals_round_trip(spark):
    # Synthetic test strings that would break out of an improperly escaped SQL literal.
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "' OR '1' = '1",
        "two\nlines",
        "商品😀",
        "",
    ]
    assert evaluate(spark, *map(text, values)) == values
    numbers = [0.1 + 0.2, -1e-300, 1e22]
    assert evaluate(spark, *map(double, numbers)) == numbers


def test_identifier_escapes_special_characters(spark):
    name = "unit `price`.net"
    assert normalize_rows(spark.range(1).toDF(name).selectExpr(identifier(name))) == [
        (0,)
    ]


def test_non_finite_values_become_null(spark):
    values = ("double('nan')", "double('inf')", "double('-inf')", "-2.5D")
    assert evaluate(spark, *map(finite, values)) == [None, None, None, -2.5]


def test_growth_is_zero_for_zero_baseline_and_positive_for_reduced_loss(spark):
    cases = [(150, 100), (5, 0), (-5, -10), (0.1 + 0.2, 0.3)]
    expressions = (
        growth_percent(double(current), double(previous)) for current, previous in cases
    )
    assert evaluate(spark, *expressions) == [50, 0, 50, 0]


def test_parse_invoice_time_accepts_only_two_source_formats(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "12/1/2010 8:26": datetime(2010, 12, 1, 8, 26),
        # This time falls in a DST gap in the session time zone.
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2023-02-29 10:00:00",
        "13/1/2024 10:00",
        "1/1/2024 24:00",
        "2024-05-01",
        None,
    ]
    assert_parses(spark, times.parse_invoice_time, valid | dict.fromkeys(invalid))


def test_parse_iso_instant_applies_utc_offset(spark):
    valid = {
        "2024-12-10T17:33:00.123456+05:30": datetime(2024, 12, 10, 12, 3, 0, 123456),
        "2024-12-10T12:03:00": datetime(2024, 12, 10, 12, 3),
        "2024-12-10T07:03-05:00": datetime(2024, 12, 10, 12, 3),
        "2024-12-10": datetime(2024, 12, 10),
    }
    invalid = ["now", "2024", "2024-12-10T25:00:00Z", None]
    assert_parses(spark, times.parse_iso_instant, valid | dict.fromkeys(invalid))


def test_timestamp_fields_use_utc_even_before_epoch(spark):
    timestamp = times.timestamp_literal(
        datetime(1970, 1, 1, 1, 5, 9, tzinfo=timezone(timedelta(hours=2)))
    )
    actual = evaluate(
        spark, times.format_utc_timestamp(timestamp), times.utc_hour(timestamp)
    )
    assert actual == ["1969-12-31 23:05:09", 23]


def test_window_ids_do_not_collide_on_delimiters_or_nulls(spark):
    group_keys = [("A||B", "C"), ("A", "B||C"), ("A", None), (None, "A"), ("A", "")]
    df = create_local_dataframe(spark, group_keys, "code string, name string")
    windows_df = df.selectExpr("*", "timestamp_seconds(0) AS window_start")
    assert len(
        set(normalize_rows(windows_df.selectExpr(window_id(["code", "name"]))))
    ) == len(group_keys)


def test_label_formatting_and_matching(spark):
    expected = {
        labels.format_currency("12345.6D"): "£12,345.60",
        labels.format_number("1234567"): "1,234,567",
        labels.format_percentage("12.34D"): "12.3%",
        labels.truncate_text(text("x" * 25)): "x" * 25,
        labels.truncate_text(text("x" * 26)): "x" * 25 + "...",
        labels.contains_ignoring_case(text("85123A"), "3a"): True,
        labels.contains_ignoring_case(text("85123A"), "8.*"): False,
    }
    assert evaluate(spark, *expected) == list(expected.values())
