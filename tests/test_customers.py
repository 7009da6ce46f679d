"""Tests for RFM values, scores and segments."""

import random
from datetime import date

import numpy as np
import pytest

from tests.building import cleaned, line
from tests.comparing import assert_rows_equal
from tillroll.operators import customers
from tillroll.workspace import create_local_dataframe

RFM_SCHEMA = "customer_id string, recency int, frequency bigint, monetary double"


def make_purchase(customer_id, invoice_no, december_day, amount):
    sold_at = december_day and f"2010-12-{december_day:02d} 23:00:00"
    return line(
        customer_id=customer_id,
        invoice_no=invoice_no,
        invoice_date=sold_at,
        unit_price=amount,
    )


@pytest.fixture(scope="module")
def lines(spark):
    purchases = [
        make_purchase("17850", "1", 1, 100.0),
        make_purchase("17850", "2", 5, 30.0),
        make_purchase("17850", "2", None, 20.0),
        make_purchase("17851", "3", 10, 200.0),
        make_purchase("undated", "4", None, 1.0),
        make_purchase("no invoice", None, 11, 1.0),
    ]
    return cleaned(spark, purchases)


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (date(2010, 12, 15), [("17850", 10, 2, 150.0), ("17851", 5, 1, 200.0)]),
        (date(2010, 12, 5), [("17850", 0, 2, 150.0)]),
        (None, [("17850", 7, 2, 150.0), ("17851", 2, 1, 200.0)]),
    ],
)
def test_computes_rfm_as_of_date(lines, as_of, expected):
    assert_rows_equal(customers.compute_rfm(lines, as_of), expected)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("count", [1, 3, 7, 203])
def test_scores_are_quintiles_with_ties_broken_by_customer_id(spark, count):
    choice = random.Random(count).choice
    rows = [
        (
            f"it's {i}",
            choice(range(9)),
            choice([1, 1, 1, 2, 5]),
            choice([0.3, 0.1 + 0.2, 7.0]),
        )
        for i in range(count)
    ]

    def assign_quintiles(column_index):
        sorted_rows = sorted(
            rows, key=lambda row: (round(row[column_index], 4), row[0])
        )
        buckets = np.array_split([row[0] for row in sorted_rows], 5)
        return {
            customer_id: i + 1
            for i, bucket in enumerate(buckets)
            for customer_id in bucket
        }

    r, f, m = map(assign_quintiles, (1, 2, 3))
    scores_df = customers.score_customers(
        create_local_dataframe(spark, rows, RFM_SCHEMA)
    )
    expected = [(key, f"{6 - r[key]}{f[key]}{m[key]}") for key, *_ in rows]
    assert_rows_equal(scores_df.select("customer_id", "rfm_score"), expected)


def test_search_counts_all_matches_and_lookup_returns_one_customer(spark):
    rows = [
        (key, 1, 1, spend, "555", "Champions")
        for key, spend in zip("abc", (1.0, 3.0, 2.0))
    ]
    segments_df = create_local_dataframe(
        spark, rows, f"{RFM_SCHEMA}, rfm_score string, segment string"
    )
    top_df = customers.top_customers_by_spend(segments_df, "Champions", limit=2)
    assert_rows_equal(
        top_df.select("position", "customer_id", "match_count"),
        [(1, "b", 3), (2, "c", 3)],
    )
    assert_rows_equal(customers.find_customer(segments_df, "a"), rows[:1])
    assert customers.find_customer(segments_df, "unknown").isEmpty()
