"""Boundary tests for queries, using small inputs and hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tests.building import (
    NAN,
    at,
    make_basket_lines,
    day,
    event,
    line,
    order,
    write_table,
)
from tests.comparing import assert_rows_equal
from tillroll.operators.customers import summarise_segments, score_customers
from tillroll.operators.forecast_views import horizon_demand
from tillroll.queries import (
    baskets,
    customers,
    dashboard,
    demand,
    lines,
    serving,
    stock,
    streams,
)
from tillroll.sources.schemas import TABLE_TYPES
from tillroll.workspace import create_local_dataframe


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a function that runs a query on the given tables, leaving all others empty."""

    def run_query(query, *args, **tables):
        data_dir = tmp_path_factory.mktemp("example")
        for name in TABLE_TYPES:
            write_table(data_dir, name, tables.get(name, []))
        return query(spark, str(data_dir), *args)

    return run_query


def make_sale(day_offset, **overrides):
    return line(invoice_date=f"{day(day_offset)} 09:30:00", **overrides)


def steady(code, quantity, days):
    return [make_sale(offset, stock_code=code, quantity=quantity) for offset in days]


def levels(**units):
    return [
        {"stock_code": code, "current_stock": count} for code, count in units.items()
    ]


def test_rfm_score_thresholds_for_all_seven_segments(spark):
    # Each score occurs twice per metric, so these ten customers fill the quintiles exactly.
    segments = {
        "555": "Champions",
        "444": "Champions",
        "543": "Loyal Customers",
        "432": "Loyal Customers",
        "324": "Big Spenders",
        "313": "Others",
        "231": "At Risk",
        "151": "At Risk",
        "225": "Lost Customers",
        "112": "Lost Customers",
    }
    extra_segments = {"425": "Potential Loyalists", "514": "Potential Loyalists"}
    extra_segments |= {"331": "Loyal Customers", "243": "At Risk", "152": "At Risk"}
    schema = "customer_id string, recency int, frequency bigint, monetary double"
    for expected in (segments, extra_segments):
        rows = [(rfm, 6 - int(rfm[0]), int(rfm[1]), float(rfm[2])) for rfm in expected]
        scored = score_customers(create_local_dataframe(spark, rows, schema))
        assert_rows_equal(scored.select("rfm_score", "segment"), expected.items())
    assert_rows_equal(
        summarise_segments(scored),
        [
            ("Potential Loyalists", 2, 5, 0.4, 1.5, 1.5, 4.5, 9.0),
            ("Loyal Customers", 1, 5, 0.2, 3.0, 3.0, 1.0, 1.0),
            ("At Risk", 2, 5, 0.4, 4.5, 4.5, 2.5, 5.0),
        ],
    )


def test_segment_migration_baseline_includes_sales_at_ninety_day_cutoff(run):
    sales = [
        make_sale(offset, customer_id=name)
        for name, offset in (("a", 0), ("b", 1), ("c", 90))
    ]
    assert_rows_equal(
        run(customers.segment_migration, invoice_lines=sales),
        [
            ("Potential Loyalists", "Others", 1, 2.0),
            ("New", "Potential Loyalists", 1, 2.0),
            ("New", "Loyal Customers", 1, 2.0),
        ],
    )


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(run):
    revenues = {"A": 79, "B": 8, "C": 7, "D": 4, "E": 2}
    sales = [
        line(stock_code=code, quantity=n, unit_price=1.0)
        for code, n in revenues.items()
    ]
    classes = run(stock.abc_classification, invoice_lines=sales).drop(
        "stock_code", "revenue"
    )
    assert_rows_equal(
        classes,
        [(1, 0.79, "A"), (2, 0.87, "A"), (3, 0.94, "B"), (4, 0.98, "B"), (5, 1.0, "C")],
    )


def test_reorder_list_includes_only_known_stock_below_reorder_point(run):
    sales = [sale for code in "ABCDE" for sale in steady(code, 4, range(14))]
    reorders = run(
        stock.reorder_list,
        invoice_lines=sales,
        stock_levels=levels(A=5, B=3, C=-1, D=None),
    )
    rounded = reorders.selectExpr(
        "stock_code", "round(shortfall, 4)", "below_safety_stock"
    )
    assert_rows_equal(rounded, [("B", 1.0, False), ("C", 5.0, True)])


def test_holiday_effect_deduplicates_dates_and_includes_zero_sales_days(run):
    sales = steady("A", 2, [0, 1, 2, *range(5, 12)]) + steady("A", 12, [3])
    sales += steady("B", 1, range(9))
    entries = [(3, "Fair"), (3, "Feast"), (4, "Rest"), (40, "Later")]
    holidays = [
        {"holiday_date": day(offset), "holiday_name": name} for offset, name in entries
    ]
    effects = run(
        demand.holiday_demand_effect, invoice_lines=sales, holiday_calendar=holidays
    )
    assert_rows_equal(effects, [("A", 2, 10, 6.0, 2.0, 3.0)])


def test_horizon_demand_aggregates_earliest_forecast_days(spark):
    forecasts = [("A", day(offset), float(offset)) for offset in range(31)]
    schema = "stock_code string, forecast_date date, forecast_quantity double"
    assert_rows_equal(
        horizon_demand(create_local_dataframe(spark, forecasts, schema)),
        [
            ("A", 7, day(0), day(6), 3.0, 21.0, 6.0, 0.0),
            ("A", 30, day(0), day(29), 14.5, 435.0, 29.0, 0.0),
        ],
    )


def test_forecast_upsert_replaces_only_overlapping_dates(run):
    merged = run(
        demand.forecast_refresh_upsert, invoice_lines=steady("A", 4, range(21))
    )
    expected = [
        (f"A_{day(n)}", 4.0, "earlier" if n < 21 else "later") for n in range(14, 51)
    ]
    assert_rows_equal(
        merged.select("doc_id", "forecast_quantity", "source_run"), expected
    )


def test_pagination_sorts_by_product_and_date_instead_of_key(run):
    # Sorting by key would put "AB_..." before "A_...".
    sales = steady("A", 1, range(10)) + steady("AB", 1, range(10))
    page = run(serving.stored_forecasts_pages, 29, 2, invoice_lines=sales)
    expected = [("A", day(39))] + [("AB", day(offset)) for offset in range(10, 38)]
    assert [(row.stock_code, row.forecast_date) for row in page.collect()] == expected
    assert_rows_equal(page.select("page", "total_rows").distinct(), [(2, 60)])
    assert run(serving.stored_safety_stock_pages, 2, 2, invoice_lines=sales).isEmpty()


def test_heatmap_has_one_cell_per_hour_and_weekday(run):
    times = ["2024-01-01 09:00:00", "1/8/2024 9:59", "2024-01-07 23:59:59", "never"]
    cells = run(
        lines.revenue_heatmap, invoice_lines=[line(invoice_date=time) for time in times]
    )
    assert_rows_equal(cells, [(9, 4.0, *[None] * 6), (23, *[None] * 6, 2.0)])


def test_growth_compares_with_previous_calendar_month(run):
    sales = [make_sale(30, quantity=2), make_sale(31, quantity=3), make_sale(91)]
    assert_rows_equal(
        run(lines.monthly_revenue_growth, invoice_lines=sales).drop("country"),
        [
            (date(2024, 1, 1), 4.0, 0.0, 0.0),
            (date(2024, 2, 1), 6.0, 4.0, 50.0),
            (date(2024, 4, 1), 2.0, 0.0, 0.0),
        ],
    )


def test_live_sales_count_only_after_latest_batch_timestamp(run):
    events = [
        event(0, event_time=datetime(2024, 1, 1, 9, 30, s), quantity=5) for s in (0, 1)
    ]
    combined = run(
        lines.batch_and_live_daily_sales, invoice_lines=[line()], purchase_events=events
    )
    assert_rows_equal(combined, [(day(0), "UK", 6, 12.0, 1, 1)])


def test_event_exactly_at_watermark_is_not_late(run):
    events = [event(0), event(-90, received_at=at(0.4))]
    events += [event(-lag, received_at=at(0.5)) for lag in (10, 15.1, 60)]
    audit = run(dashboard.late_event_audit, purchase_events=events)
    expected = {10: 2, 15: 2, 20: 1, 30: 1, 60: 0}
    assert_rows_equal(
        audit, [(delay, 5, count, 2.0 * count) for delay, count in expected.items()]
    )


def test_bundles_require_minimum_support_confidence_and_lift(run):
    at_thresholds = ["AB"] * 2 + ["CD"] * 3 + ["CX", "DY"] * 7
    below_thresholds = ["EF"] + ["GH"] * 2 + ["GX", "HY"] * 5
    filler = [(code, str(i)) for i in range(84) for code in "XY"]
    sales = make_basket_lines(at_thresholds + below_thresholds + filler)
    # X and Y each appear in 96 of 200 baskets, so their lifts with C, D, G and H stay below 1.5.
    bundles = run(baskets.product_bundles, invoice_lines=sales)
    assert_rows_equal(
        bundles,
        [("A", "A", 2, 1), ("B", "A", 2, 1), ("C", "C", 2, 1), ("D", "C", 2, 1)],
    )


def test_rule_views_include_lift_of_exactly_two(run):
    # A and B have a lift of 2. C has a lift of 2/3 with each of them, and of 4/3 with D.
    sales = make_basket_lines(["AB", "ABC", "CD", "CD"])
    summary = run(baskets.rule_summary, invoice_lines=sales).filter("scope = 'shown'")
    assert_rows_equal(summary, [("shown", 4, 1.0, 2.0, 0.375)])
    edges = run(baskets.related_rules_network, invoice_lines=sales).filter(
        "stock_code >= 'C'"
    )
    assert_rows_equal(
        edges, [("C", 1, "A, C", "B", 2.0, 1.0), ("C", 2, "B, C", "A", 2.0, 1.0)]
    )
    nodes = run(baskets.rule_network_nodes, invoice_lines=sales)
    assert_rows_equal(
        nodes,
        [("A", 1, 2, 6.0), ("B", 1, 2, 6.0), ("A, C", 1, 0, 2.0), ("B, C", 1, 0, 2.0)],
    )
    assert_rows_equal(
        run(baskets.product_bundles, invoice_lines=sales),
        [("A", "A", 2, 1), ("B", "A", 2, 1)],
    )


def test_lower_thresholds_find_more_rules(run):
    sales = make_basket_lines(["AB"] * 196 + ["CD"] + ["CE"] * 3)
    rules = run(baskets.rules_search_export, 0.25, 2.0, 0.005, invoice_lines=sales)
    expected = [("C", "D", 0.25), ("C", "E", 0.75), ("D", "C", 1.0), ("E", "C", 1.0)]
    assert_rows_equal(
        rules.select("antecedent_str", "consequent_str", "confidence"), expected
    )


def test_high_demand_alert_requires_three_orders_in_window(run):
    events = [
        event(0),
        event(6, quantity=4),
        event(14),
        *[event(1, stock_code="B")] * 2,
    ]
    alerts = run(streams.stream_high_demand_alerts, purchase_events=events)
    assert_rows_equal(
        alerts.select(alerts.columns[:7]), [(at(0), "A", "MUG", 6, 2.0, 3, 2.0)]
    )


def test_no_stock_out_alert_with_exactly_one_day_of_stock(run):
    events = [event(0, stock_code=code) for code in "ABCD"]
    stock_levels = levels(A=48, B=47, C=None)
    alerts = run(
        streams.stream_stock_out_risk, purchase_events=events, stock_levels=stock_levels
    )
    assert_rows_equal(
        alerts.select("stock_code", "hours_to_stock_out", "alert_time"),
        [("B", 23.5, at(30))],
    )


def test_customer_is_flagged_as_suspicious_only_above_a_threshold(run):
    orders = {
        "fifty": [1.0] * 50,
        "many": [1.0] * 51,
        "at the limit": [10000.0],
        "lavish": [10000.5],
        "fivefold": [25.0] + [1.0] * 5,
        "outsized": [26.0] + [1.0] * 5,
    }
    events = [
        event(0, customer_id=name, total_amount=a)
        for name, amounts in orders.items()
        for a in amounts
    ]
    alerts = run(streams.stream_suspicious_customers, purchase_events=events)
    assert_rows_equal(
        alerts.select("customer_id"), [("many",), ("lavish",), ("outsized",)]
    )


def test_dashboard_tables_count_each_order_in_all_overlapping_windows(run):
    orders = [
        order(0, Quantity=n, TotalAmount=2.5 * n, CustomerID=f"C{n % 2}")
        for n in (1, 2, 3)
    ]
    result = run(streams.realtime_stream_job, topic_messages=orders)
    assert_rows_equal(
        result.select("sink", "window_start", *result.columns[-5:]),
        [("revenue", at(-offset), 15.0, 3, 2, None, None) for offset in range(5)]
        + [
            ("products", at(-offset), 15.0, 3, None, 6, None)
            for offset in range(0, 10, 2)
        ]
        + [
            ("alerts", at(-offset), None, None, None, 6, 2.0)
            for offset in range(0, 15, 5)
        ],
    )


def test_alerts_are_critical_above_fivefold_increase_and_recent_for_one_hour(run):
    events = (
        [event(0)] * 7 + [event(0, stock_code="B")] * 6 + [event(75, stock_code="C")]
    )
    tables = {"purchase_events": events, "stock_levels": levels(B=1)}
    assert_rows_equal(
        run(dashboard.alert_summary, **tables),
        [
            ("HIGH_DEMAND", 6, 7, 3, ["A", "B"], 0),
            ("STOCK_OUT_RISK", 1, 7, 0, ["B"], 0),
        ],
    )
    cards = run(dashboard.recent_alert_cards, **tables)
    assert_rows_equal(
        cards.select("position", "stock_code", "severity", "age_hours", "increase_pct"),
        [
            (1, "B", "warning", 0.75, None),
            (2, "A", "error", 1.0, 600.0),
            (3, "B", "error", 1.0, 500.0),
        ],
    )


def test_live_views_include_look_back_boundary(run):
    events = [
        event(-15.1, total_amount=100.0),
        event(-15, total_amount=9.0, country="France", customer_id="C2"),
        event(-10, total_amount=3.0, stock_code="B"),
        event(0, total_amount=NAN),
    ]

    def run_view(query):
        return run(query, purchase_events=events)

    assert_rows_equal(run_view(dashboard.live_kpis), [(12.0, 3, 2, 4.0)])
    countries = [("France", 9.0, 1, 1, 1, True), ("UK", 3.0, 2, 1, 2, True)]
    assert_rows_equal(run_view(dashboard.live_country_revenue), countries)
    products = [(1, "B", "MUG", 1, 3.0, 1), (2, "A", "MUG", 1, None, 1)]
    assert_rows_equal(run_view(dashboard.live_top_products), products)
    top_windows = run_view(dashboard.recent_top_product_windows).filter(
        "total_revenue > 0"
    )
    assert_rows_equal(top_windows, [(1, at(-10), at(0), "B", "MUG", 1, 3.0, 1)])
    oldest_window = run_view(dashboard.recent_revenue_windows).filter("position > 10")
    assert_rows_equal(oldest_window, [(11, at(-15), at(-10), "France", 9.0, 1, 1)])
