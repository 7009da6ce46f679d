"""Tests for cleaning, profiling and data quality checks."""

from datetime import datetime

import numpy as np
import pytest

from tests.building import NAN, cleaned, make_dataframe, line
from tests.comparing import assert_rows_equal, normalize_rows, records
from tillroll.operators import cleaning, profiling, quality
from tillroll.queries.inputs import sales
from tillroll.queries.lines import monthly_profile_approx
from tillroll.workspace import create_local_dataframe


def test_cleaning_keeps_and_normalizes_only_sales_with_customer_id(spark):
    valid_line = line(
        stock_code=" 85123a ", description=" tea cup", quantity=6, unit_price=2.55
    )
    cleaned_df = cleaned(spark, [valid_line, line(quantity=-1), line(customer_id=None)])
    sold_at = datetime(2024, 1, 1, 9, 30)
    expected = [("1001", "85123a", "TEA CUP", 6, sold_at, 2.55, "C1", "UK", 15.3)]
    assert_rows_equal(cleaned_df, expected)
    assert_rows_equal(cleaning.clean_lines(cleaned_df), expected)


def test_removed_lines_are_counted_under_first_matching_reason(spark):
    lines = [
        line(customer_id=None, quantity=-1),
        line(quantity=0, unit_price=20000.0),
        line(unit_price=None),
        line(unit_price=NAN),
        line(quantity=10000, customer_id=""),
    ]
    summary_df = cleaning.summarise_removed_lines(
        make_dataframe(spark, "invoice_lines", lines)
    )
    assert_rows_equal(summary_df, [(5, 1, 2, 1, 1, 4, 80.0)])


def test_calendar_columns_use_iso_weeks_and_sunday_based_weekdays(spark):
    df = cleaned(spark, [line(invoice_date="1/1/2023 0:10"), line(invoice_date="soon")])
    calendar_df = cleaning.with_calendar_columns(df).drop(*df.columns)
    assert_rows_equal(calendar_df, [(2023, 1, 1, 1, 0, 1, 52), (None,) * 7])


def test_stage_profiles_match_profiles_of_raw_and_cleaned_lines(spark):
    lines = [
        line(),
        line(stock_code=" A"),
        line(stock_code="B", customer_id=None, country="FR"),
    ]
    raw_df = make_dataframe(spark, "invoice_lines", lines)
    stages = {"raw": raw_df, "clean": cleaning.clean_lines(raw_df)}
    expected = [
        (stage, *normalize_rows(profiling.profile_lines(df))[0])
        for stage, df in stages.items()
    ]
    assert_rows_equal(profiling.profile_before_and_after_cleaning(raw_df), expected)


def test_approximate_monthly_profile_is_within_tolerance(spark, data_dir):
    sales_by_month = {}
    for sale in records(sales(spark, data_dir)):
        sold_at = sale["invoice_date"]
        sales_by_month.setdefault(sold_at and sold_at.date().replace(day=1), []).append(
            sale
        )
    estimates = records(monthly_profile_approx(spark, data_dir))
    assert {row["month_start"] for row in estimates} == set(sales_by_month)
    metric_columns = {
        "customers": "customer_id",
        "products": "stock_code",
        "invoices": "invoice_no",
    }
    for row in estimates:
        lines = sales_by_month[row["month_start"]]
        assert row["line_count"] == len(lines)
        for metric, column in metric_columns.items():
            exact_count = len({sale[column] for sale in lines} - {None})
            assert row[metric] == pytest.approx(exact_count, rel=0.03, abs=1)
        amounts = [sale["total_amount"] for sale in lines]
        for name, quantile in {
            "amount_q1": 0.25,
            "amount_median": 0.5,
            "amount_q3": 0.75,
        }.items():
            assert np.quantile(amounts, quantile - 0.01, method="lower") <= row[name]
            assert row[name] <= np.quantile(amounts, quantile + 0.01, method="higher")


@pytest.fixture
def readings(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", NAN), ("", -1.0), (None, None), (None, 11.0)]
    return create_local_dataframe(spark, rows, "key string, value double")


def test_missing_values_include_null_and_nan_but_not_empty_strings(readings):
    expected = [("missing_values", column, 2, 33.33, 6) for column in ("key", "value")]
    assert_rows_equal(quality.missing_values(readings), expected)


def test_missing_column_counts_as_type_mismatch(readings):
    mismatches_df = quality.count_type_mismatches(
        readings, {"key": "string", "value": "int", "absent": "int"}
    )
    expected = [("key", 0), ("value", 1), ("absent", 1)]
    assert_rows_equal(mismatches_df.select("column_name", "issue_count"), expected)


@pytest.mark.parametrize(
    ("limits", "issues"), [((0, 10), 2), ((None, 11), 0), ((1, None), 1)]
)
def test_range_check_uses_inclusive_bounds_and_ignores_nan(readings, limits, issues):
    violations_df = quality.range_violations(readings, {"value": limits})
    assert normalize_rows(violations_df.select("issue_count")) == [(issues,)]


def test_counts_duplicates_by_key_or_full_row(readings):
    assert_rows_equal(
        quality.count_duplicate_keys(readings, ["key"]),
        [("duplicates", "key", 2, 33.33, 6)],
    )
    assert_rows_equal(
        quality.count_duplicate_rows(readings), [("duplicates", "*", 1, 16.67, 6)]
    )
    assert_rows_equal(
        quality.list_duplicate_keys(readings, ["key"]),
        [("a", 3, 2, 1), (None, 2, 2, 0)],
    )


def test_null_foreign_key_is_orphan_even_if_parent_has_null_key(spark, readings):
    parent_df = create_local_dataframe(spark, [("a",), ("a",), (None,)], "key string")
    orphan_counts_df = quality.count_orphans(
        {"readings": readings}, {"keys": parent_df}, "key"
    )
    assert_rows_equal(orphan_counts_df, [("readings", "keys", 6, 3, 1, 50.0)])
