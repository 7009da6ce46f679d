"""Tests for running totals and exact statistics, using NumPy as the reference."""

from itertools import accumulate

import numpy as np
import pytest

from tests.building import INFINITY, NAN
from tests.comparing import assert_rows_equal
from tillroll.operators.ranking import (
    SortedRows,
    top_n_per_measure,
    with_running_totals,
)
from tillroll.operators.statistics import box_statistics, describe, histogram
from tillroll.workspace import create_local_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_indexed_df(spark, values):
    return create_local_dataframe(spark, list(enumerate(values)), "id int, x double")


def test_running_totals_accumulate_across_range_partitions(spark):
    values = np.random.default_rng(1).integers(-50, 50, 200).astype(float).tolist()
    totals_df = with_running_totals(make_indexed_df(spark, values), ["id"], {"x": "x"})
    prefix_sums = [None, *accumulate(values)]
    assert_rows_equal(
        totals_df, [(i, x, prefix_sums[i], sum(values)) for i, x in enumerate(values)]
    )


def test_running_max_resets_per_group(spark):
    values = np.random.default_rng(2).normal(size=60).tolist()
    df = make_indexed_df(spark, values).selectExpr("id", "x", "id % 2 AS parity")
    running_max_df = with_running_totals(
        df, ["id"], {"x": "x"}, groups=["parity"], combine="max"
    )
    expected = [
        (i, max(values[i % 2 : i : 2], default=None)) for i in range(len(values))
    ]
    assert_rows_equal(running_max_df.select("id", "x_before"), expected)


def test_positional_lookup_matches_sort_order(spark):
    values = np.random.default_rng(8).integers(0, 3, 50).astype(float).tolist()
    expected = sorted(enumerate(values), key=lambda row: row[::-1])
    sorted_rows = SortedRows(make_indexed_df(spark, values), ["x", "id"])
    assert sorted_rows.count == len(values)
    for offset in range(3):
        assert sorted(sorted_rows.at(range(offset, len(values), 3))) == sorted(
            expected[offset::3]
        )


def test_tie_breaking_ignores_floating_point_error(spark):
    df = make_indexed_df(spark, [0.3, 0.1 + 0.2, 0.1])
    top_df = top_n_per_measure(df, ["x"], ties=["id"], limit=2, decimals=9)
    assert_rows_equal(top_df.select("position", "id"), [(1, 0), (2, 1)])


def test_statistics_are_exact_on_skewed_data(spark):
    values = [*np.random.default_rng(3).normal(size=101).tolist(), *[0.5] * 77]
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    expected_stats = (
        np.mean(values),
        median,
        min(values),
        max(values),
        np.std(values, ddof=1),
        q1,
        q3,
    )
    df = make_indexed_df(spark, [*values, None, NAN, INFINITY]).selectExpr(
        "x", "double(NULL) AS none"
    )
    assert_rows_equal(
        describe(df, ["x", "none"]), [("x", *expected_stats), ("none", *[None] * 7)]
    )


def test_whiskers_end_at_most_extreme_non_outliers(spark):
    df = make_indexed_df(spark, [-40.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 97.0])
    expected = (9, 90.0, 10.0, 97.0, 2.0, 4.0, 6.0, 1.0, 12.0, 2, [0, 8])
    assert_rows_equal(box_statistics(df, "x", label="id"), [expected])


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        (
            [0.0, 0.5, 2.0, 3.0, NAN],
            [(1, 0.0, 1.0, 2), (2, 1.0, 2.0, 0), (3, 2.0, 3.0, 2)],
        ),
        ([0.1, 0.3, 0.4], [(1, 0.1, 0.2, 1), (2, 0.2, 0.3, 0), (3, 0.3, 0.4, 2)]),
        ([7.0, 7.0], [(1, 7.0, 7.0, 2)]),
        ([], []),
    ],
)
def test_histogram(spark, values, bins):
    assert_rows_equal(
        histogram(make_indexed_df(spark, values), "x", "hits", bins=3), bins
    )
