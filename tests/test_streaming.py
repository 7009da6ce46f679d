"""Tests for streaming jobs over multiple micro-batches, restarting from checkpoints before each."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import NAN, MicroBatchSource, at, event, make_dataframe, order
from tests.comparing import assert_rows_equal, normalize_rows, records
from tillroll.plans import live
from tillroll.queries.streams import realtime_stream_job
from tillroll.settings import AlertThresholds
from tillroll.sources.messages import decode_messages
from tillroll.sources.tables import read_table
from tillroll.streaming import alerts, history_alerts, metrics


@pytest.fixture
def feed(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path)


def make_event_batches(num_batches, minutes, late_by):
    """Generate batches spanning ``minutes`` each, with events up to ``late_by`` minutes late."""
    rng = random.Random(6)
    return [
        [
            event(
                rng.uniform(
                    batch_index * minutes - late_by, (batch_index + 1) * minutes
                ),
                stock_code=rng.choice("AAABC"),
                quantity=rng.choice([1, 1, 2, 30, -20, None]),
                customer_id=rng.choice(["C1", "C2", "C3", "C4", None]),
                country=rng.choice(["UK", "UK", None]),
                total_amount=rng.choice([2.5, -1.0, NAN]),
            )
            for _ in range(40)
        ]
        for batch_index in range(num_batches)
    ]


def test_revenue_is_aggregated_by_window_and_country(spark):
    events = [
        event(1, total_amount=100.0),
        event(2, total_amount=50.0),
        event(3, total_amount=200.0, customer_id="C2", country="France"),
        event(5, total_amount=7.0),
    ]
    revenue_df = metrics.REVENUE.over(make_dataframe(spark, "purchase_events", events))
    window_rows = [row[2:] for row in normalize_rows(revenue_df) if row[0] == at(0)]
    assert sorted(window_rows) == [
        ("France", 200, 1, 1, 200, 1, 200),
        ("UK", 150, 2, 1, 75, 2, 150),
    ]


def test_distinct_counts_stay_exact_across_batches_and_restarts(spark, feed):
    aggregates = [metrics.REVENUE, metrics.COUNTRIES]
    tables = live.sink_metric_tables(feed.job, feed.stream, aggregates)
    batches = make_event_batches(3, minutes=12, late_by=9)
    for batch in batches:
        feed.process(*batch)
    events_df = make_dataframe(spark, "purchase_events", sum(batches, []))
    for aggregate in aggregates:
        assert_rows_equal(
            tables[aggregate.name].read(), normalize_rows(aggregate.over(events_df))
        )


def test_late_event_updates_only_open_windows(feed):
    (table,) = live.sink_metric_tables(
        feed.job, feed.stream, [metrics.REVENUE]
    ).values()
    feed.process(event(0), event(12.5))
    feed.process(event(0, customer_id="late"))
    counts = normalize_rows(
        table.read().select("window_end", "transaction_count", "unique_customers")
    )
    closed_windows = [(at(end), 1, 1) for end in (1, 2)]
    open_windows = [(at(end), 2, 2) for end in (3, 4, 5)]
    assert sorted(counts)[:5] == closed_windows + open_windows


def test_dropped_updates_are_logged(feed, caplog):
    live.sink_metric_tables(feed.job, feed.stream, [metrics.CUSTOMER_ACTIVITY])
    feed.process(event(60))
    feed.process(event(0))
    warnings = [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ]
    assert warnings == ["customer_activity: dropped 1 updates to closed windows"]


def test_events_are_deduplicated_within_and_across_batches(feed):
    table = live.sink_deduplicated_revenue(feed.job, feed.stream)
    feed.process(event(1, unit_price=NAN), event(1, unit_price=NAN), event(2))
    feed.process(event(1, unit_price=-NAN, received_at=at(9)), event(3), event(19))
    feed.process(event(20))
    feed.process(event(2, received_at=at(21)))
    totals_df = table.read().select(
        "window_start", "total_revenue", "transaction_count"
    )
    assert_rows_equal(totals_df, [(at(0), 6.0, 3), (at(10), 2.0, 1), (at(20), 2.0, 1)])


def test_alert_is_retracted_when_later_events_clear_its_condition(feed):
    rules = [
        alerts.high_sell_rate(AlertThresholds(hourly_sell_rate=10)),
        alerts.price_anomaly(),
    ]
    table = live.sink_alert_table(feed.job, feed.stream, rules)
    feed.process(
        event(1, quantity=6), *(event(1, stock_code="B", unit_price=p) for p in (1, 9))
    )
    price_alert = ("PRICE_ANOMALY", "B", 5.0)
    alert_cols = ("alert_type", "stock_code", "observed")
    assert_rows_equal(
        table.read().select(*alert_cols), [("HIGH_SELL_RATE", "A", 12.0), price_alert]
    )
    feed.process(event(2, quantity=-1))
    assert_rows_equal(table.read().select(*alert_cols), [price_alert])


def delete_last_commits(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(commit.name)
            for commit in commits_dir.glob("[0-9]*")
            if not commit.suffix
        )
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()


def test_history_alerts_are_correct_after_restarts_and_batch_replay(
    spark, feed, tmp_path
):
    stock_levels = {"A": 300, "B": 60, "C": 0}
    stock_df = make_dataframe(
        spark,
        "stock_levels",
        [{"stock_code": c, "current_stock": n} for c, n in stock_levels.items()],
    )
    tables = live.sink_history_alerts(feed.job, feed.stream, stock=stock_df)
    batches = make_event_batches(4, minutes=150, late_by=19)
    for batch_index, batch in enumerate(batches):
        feed.process(*batch)
        if batch_index == 2:
            delete_last_commits(tmp_path / "output")

    events_df = make_dataframe(spark, "purchase_events", sum(batches, []))
    for rule in (
        history_alerts.build_demand_spike_rule(),
        history_alerts.low_stock(stock_df),
    ):
        expected = normalize_rows(rule.check(events_df).filter("raised").drop("raised"))
        assert expected
        assert_rows_equal(tables[rule.name].read(), expected)
        state_df = spark.read.load(f"{feed.job.checkpoints}/{rule.name}", "statestore")
        num_open_windows = state_df.selectExpr(
            "sum(size(value.groupState.starts))"
        ).first()[0]
        assert num_open_windows < 0.7 * rule.check(events_df).count()


def test_products_in_same_state_bucket_have_independent_baselines(spark, feed):
    rule = replace(history_alerts.build_demand_spike_rule(), buckets=1)
    table = feed.job.upsert(
        rule.name, rule.check(feed.stream), ["stock_code", "window_start"]
    )
    batches = make_event_batches(4, minutes=150, late_by=19)
    batches[2] = [row for row in batches[2] if row["stock_code"] == "A"]
    for batch in batches:
        feed.process(*batch)

    events_df = make_dataframe(spark, "purchase_events", sum(batches, []))
    assert_rows_equal(table.read(), normalize_rows(rule.check(events_df)))
    assert (
        spark.read.load(f"{feed.job.checkpoints}/{rule.name}", "statestore").count()
        == 1
    )


def test_low_stock_state_row_count_is_bounded_for_large_catalogue(spark, feed):
    codes = [f"P{i}" for i in range(5000)]
    stock_df = make_dataframe(
        spark, "stock_levels", [{"stock_code": c, "current_stock": 10} for c in codes]
    )
    rule = replace(history_alerts.low_stock(stock_df), buckets=16)
    table = rule.keep_current(feed.job, feed.stream)
    feed.process(*(event(0, stock_code=code, quantity=7) for code in codes), event(90))
    feed.process(event(91, stock_code="P1"))
    feed.process(event(121, stock_code="P1"), event(121, stock_code="P2"))

    alerts_df = table.read().select("stock_code", "window_start", "remaining_stock")
    assert_rows_equal(alerts_df, [("P1", at(90), 2), ("P2", at(120), 2)])
    assert (
        spark.read.load(f"{feed.job.checkpoints}/{rule.name}", "statestore").count()
        == 16
    )


def test_batches_without_alerts_write_no_rows(spark, feed):
    table = live.sink_alert_table(feed.job, feed.stream, [alerts.high_demand()])
    for minutes in (0, 30):
        feed.process(*(event(minutes, stock_code=str(code)) for code in range(50)))
    assert spark.read.parquet(table.path).count() == 0


def test_messages_are_decoded_once_for_all_sinks_across_restarts(spark, tmp_path):
    topic = MicroBatchSource(spark, tmp_path, "topic_messages")
    events_df = live.decode_shared_events(topic.job, topic.stream)
    tables = live.sink_dashboard_tables(topic.job, events_df)
    topic.process(order(0), order(0, EventTime="never"))
    delete_last_commits(tmp_path / "output")
    topic.process(order(0))
    assert "payload" not in events_df.columns
    assert spark.read.parquet(f"{topic.job.output}/decoded").count() == 2
    for sink in ("revenue", "products"):
        assert_rows_equal(tables[sink].read().select("transaction_count"), [(2,)] * 5)


def test_replaying_uncommitted_batch_is_idempotent(spark, tmp_path):
    topic = MicroBatchSource(spark, tmp_path, "topic_messages")
    table = live.sink_aggregate_by_id(
        topic.job, metrics.REALTIME_REVENUE, decode_messages(topic.stream)
    )
    topic.process(order(0))
    topic.process(order(0, CustomerID="C2"))
    delete_last_commits(tmp_path / "output")
    topic.process(order(0))
    totals_df = table.read().select(
        "total_revenue", "transaction_count", "unique_customers"
    )
    assert_rows_equal(totals_df, [(6.0, 3, 2)] * 5)


def test_job_runs_until_stopped_and_leaves_session_unchanged(spark, feed):
    original_conf = spark.conf.getAll
    batch_counts = Queue()
    feed.job.trigger = "1 second"
    feed.job.for_each_batch(
        "count", feed.stream, lambda batch_df: batch_counts.put(batch_df.count())
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(feed.job.run)
        try:
            for batch_size in (1, 2):
                feed.deliver(*[event(0)] * batch_size)
                assert batch_counts.get(timeout=120) == batch_size
        finally:
            feed.job.stop()
        future.result()
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf


def test_write_failure_stops_all_streams_in_job(spark, feed):
    def fail_write(_batch_df):
        raise OSError("the store is full")

    feed.job.trigger = "1 second"
    feed.job.append("archive", feed.stream)
    feed.job.for_each_batch("failing", feed.stream, fail_write)
    with pytest.raises(StreamingQueryException, match="the store is full"):
        feed.process(event(0))
    assert not spark.streams.active


def test_dashboard_tables_match_batch_aggregates(spark, data_dir):
    actual_df = realtime_stream_job(spark, data_dir)
    events_df = decode_messages(read_table(spark, data_dir, "topic_messages"))
    alerts_df = alerts.high_demand().check(events_df).filter("raised")
    expected_by_sink = {
        "revenue": metrics.REVENUE_TOTALS.over(events_df),
        "products": metrics.REALTIME_PRODUCTS.over(events_df),
        "alerts": alerts_df.withColumnRenamed("current_quantity", "total_quantity"),
    }
    for sink, expected_df in expected_by_sink.items():
        common_cols = [
            column for column in expected_df.columns if column in actual_df.columns
        ]
        assert_rows_equal(
            actual_df.filter(actual_df.sink == sink).select(common_cols),
            normalize_rows(expected_df[common_cols]),
        )
    assert (
        max(Counter(normalize_rows(actual_df.select("sink", "doc_id"))).values()) == 1
    )

    def collect_customer_counts(df):
        return {
            (r["window_start"], r["country"]): r["unique_customers"]
            for r in records(df)
        }

    exact_counts = collect_customer_counts(metrics.REVENUE.over(events_df))
    assert collect_customer_counts(
        actual_df.filter("sink = 'revenue'")
    ) == pytest.approx(exact_counts, rel=0.05, abs=1)
