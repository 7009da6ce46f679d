"""Tests for batch job outputs, reports and failure handling."""

import logging
from dataclasses import replace

import pytest

from tests.building import make_basket_lines, make_dataframe, line, write_table
from tests.comparing import assert_rows_equal, normalize_rows, run_sql
from tillroll.plans import batch
from tillroll.plans.association import RULES_TABLE, mine_associations
from tillroll.plans.context import BatchRun, JobResult
from tillroll.plans.preprocessing import CLEANED_TABLE, RETURNS_TABLE, preprocess
from tillroll.plans.replay import TOTALS_TABLE, replay_exports
from tillroll.plans.results import ServingTables
from tillroll.plans.validation import validate_lines
from tillroll.queries import baskets_sql, customers_sql, demand_sql, streams_sql
from tillroll.queries.inputs import create_batch_run
from tillroll.queries.operations import batch_run_all_job, result_tables_overview
from tillroll.settings import AlertThresholds, Settings
from tillroll.sources.formats import InvoiceLineSource
from tillroll.sources.schemas import TABLE_TYPES
from tillroll.sources.serving import SERVING_KEYS, get_serving_table
from tillroll.workspace import create_local_dataframe


@pytest.fixture
def run(spark, tmp_path):
    lines = [
        line(),
        line(),
        line(quantity=-1, stock_code=" a "),
        line(customer_id=None),
    ]
    source = InvoiceLineSource(write_table(tmp_path, "invoice_lines", lines))
    return BatchRun(spark, source, str(tmp_path / "output"))


def test_preprocessing_rerun_overwrites_tables(run):
    first, second = preprocess(run), preprocess(run)
    assert second.report == first.report
    assert second.report["removals"]["removed_count"] == 2
    assert second.report["profile"]["total_revenue"] == 4.0
    assert second.tables[CLEANED_TABLE].count() == 2
    assert_rows_equal(
        second.tables[RETURNS_TABLE].select("stock_code", "quantity"), [(" a ", -1)]
    )


def test_association_job_serving_table_and_report_match_output(spark, data_dir):
    run = create_batch_run(spark, data_dir)
    result = mine_associations(run)
    rules = normalize_rows(result.tables[RULES_TABLE])
    assert_rows_equal(ServingTables(spark, run.output).table(RULES_TABLE), rules)
    assert result.report["rules"] == len(rules)
    assert result.report["baskets"] == len(
        run_sql(data_dir, baskets_sql.INVOICE_BASKETS)
    )
    assert result.report["itemsets"] == len(
        run_sql(data_dir, baskets_sql.FREQUENT_ITEMSETS)
    )
    lifts = [lift for _, _, lift in result.report["strongest_rules"]]
    assert lifts == sorted((rule[-2] for rule in rules), reverse=True)[:20]


def test_validation_logs_warnings_and_writes_report_despite_invalid_schema(
    spark, tmp_path, caplog
):
    lines_df = make_dataframe(spark, "invoice_lines", [line(), line(quantity=-1)]).drop(
        "unit_price"
    )
    with caplog.at_level(logging.WARNING):
        validate_lines(lines_df, str(tmp_path / "report.txt"))
    assert sorted(caplog.messages) == [
        "data_types in unit_price: 1",
        "duplicates in invoice_no,stock_code: 1",
        "range_violations in quantity: 1",
    ]
    sections = (tmp_path / "report.txt").read_text().split("\n\n")
    assert len(sections) == 5
    assert "Range violations\n  quantity: 1 found (50.00%)" in sections


@pytest.mark.parametrize("stop_on_error", [False, True])
def test_job_failure_is_recorded_and_next_job_reads_cleaned_table(
    run, monkeypatch, stop_on_error
):
    source_paths = []

    def fail(_run):
        raise OSError("the store is full")

    def record_source_path(downstream_run):
        source_paths.append(downstream_run.cleaned.path)
        return JobResult({}, {})

    monkeypatch.setitem(batch.JOBS, "association", batch.Job(fail, (RULES_TABLE,)))
    monkeypatch.setitem(batch.JOBS, "forecasting", batch.Job(record_source_path, ()))
    outcomes = batch.run_jobs(
        run, {"forecasting", "association", "preprocessing"}, stop_on_error
    )
    assert source_paths == ([] if stop_on_error else [run.path(CLEANED_TABLE)])
    assert "OSError: the store is full" in batch.summary(outcomes)
    expected_successes = [(CLEANED_TABLE, "SUCCESS", 2), (RETURNS_TABLE, "SUCCESS", 1)]
    assert_rows_equal(
        batch.outcome_table(run.spark, outcomes).select(
            "table_name", "status", "row_count"
        ),
        [*expected_successes, (RULES_TABLE, "FAILED", None)],
    )


def test_downstream_job_fails_instead_of_reading_stale_cleaned_table(run, tmp_path):
    batch.run_jobs(run, ["preprocessing"])
    missing_input_run = replace(run, source=InvoiceLineSource(str(tmp_path / "absent")))
    outcomes = batch.run_jobs(missing_input_run, ["preprocessing", "association"])
    assert [outcome.status for outcome in outcomes] == ["FAILED", "FAILED"]


def test_replay_counts_each_purchase_in_five_windows_and_rejects_rerun(spark, tmp_path):
    # The last export line is deliberately truncated to simulate a malformed record.
    sales = [
        f"1,A,MUG,{units},{day}/1/2024 9:00,1.5,7,UK"
        for day, units in ((3, 4), (1, 2), (2, -1))
    ]
    exports = [
        {"file_name": "a.csv", "line_no": line_no, "raw_line": text.encode()}
        for line_no, text in enumerate(["header", *sales, "1,A"], start=1)
    ]
    result = replay_exports(
        make_dataframe(spark, "invoice_exports", exports), str(tmp_path)
    )
    assert result.report == {"lines_read": 4, "lines_left_out": 2, "messages_sent": 2}
    assert len(list(tmp_path.glob("checkpoints/realtime_revenue/commits/[0-9]"))) == 2
    assert_rows_equal(
        result.tables[TOTALS_TABLE].drop("window_date", "row_count"),
        [("revenue", 5, 15.0, None), ("revenue", 5, 30.0, None)]
        + [("products", 5, 15.0, 10), ("products", 5, 30.0, 20)],
    )
    with pytest.raises(FileExistsError):
        replay_exports(make_dataframe(spark, "invoice_exports", exports), str(tmp_path))


def test_serving_aggregates_clusters_with_same_label(spark, tmp_path):
    customers = [
        ("a", 1, 2, 3.0, 4, "New"),
        ("b", 3, 4, 5.0, 0, "New"),
        ("c", 400, 1, 1.0, 1, "Lost"),
    ]
    schema = """customer_id string, recency int, frequency long, monetary double,
        cluster int, cluster_label string"""
    table = get_serving_table(spark, str(tmp_path), "customer_segments")
    for _ in range(2):
        table.load(create_local_dataframe(spark, customers, schema))
    assert_rows_equal(
        ServingTables(spark, str(tmp_path)).cluster_labels().drop("total_monetary"),
        [
            ("New", [0, 4], 2, 3, 2 / 3, 2.0, 3.0, 4.0),
            ("Lost", [1], 1, 3, 1 / 3, 400.0, 1.0, 1.0),
        ],
    )


def test_recommendations_for_new_invoices_use_rules_from_previous_run(run, tmp_path):
    write_table(tmp_path, "invoice_lines", make_basket_lines(["AB", "AB", "CD"]))
    batch.run_jobs(run, ["association"])
    write_table(tmp_path, "invoice_lines", make_basket_lines(["AX"]))
    batch.run_jobs(run, ["recommendations"])
    assert_rows_equal(
        run.spark.read.parquet(run.path("recommendations")), [("0", "B", 1, 1.0, 1.5)]
    )


def test_assortment_job_includes_returns_removed_by_cleaning(run, tmp_path):
    sales = [line(stock_code="A", quantity=90), line(stock_code="B", quantity=10)]
    write_table(tmp_path, "invoice_lines", [*sales, line(stock_code="B", quantity=-1)])
    low_threshold_run = replace(
        run, settings=Settings(alerts=AlertThresholds(return_rate=0.05))
    )
    _, outcome = batch.run_jobs(low_threshold_run, ["preprocessing", "assortment"])
    assert outcome.row_counts == {"abc_classes": 2, "high_return_rates": 1}


def test_rejects_unknown_job(run):
    with pytest.raises(ValueError, match="Unknown jobs"):
        batch.run_jobs(run, ["forecast"])


def test_all_jobs_succeed_on_empty_tables(spark, tmp_path):
    for name in TABLE_TYPES:
        write_table(tmp_path, name, [])
    outcomes_df = batch_run_all_job(spark, str(tmp_path))
    expected = [(order, "SUCCESS", 0) for order in (1, 1, 2, 3, 3, 4)]
    assert_rows_equal(outcomes_df.select("job_order", "status", "row_count"), expected)


def test_full_run_populates_every_serving_table(spark, data_dir):
    overview = normalize_rows(result_tables_overview(spark, data_dir))
    assert [name for name, row_count, size in overview if row_count and size] == list(
        SERVING_KEYS
    )
    products_sql = f"FROM ({demand_sql.FORECAST_CANDIDATES}) WHERE sale_days >= 10"
    reference_sql = {
        "association_rules": baskets_sql.ASSOCIATION_RULES_JOB,
        "demand_forecasts": f"FROM ({products_sql}), range(30)",
        "safety_stock": products_sql,
        "customer_segments": customers_sql.CUSTOMER_RFM_SCORES,
        "realtime_revenue": streams_sql.STREAM_RESTART_JOB,
    }
    row_counts = {
        name: row_count for name, row_count, _ in overview if name in reference_sql
    }
    assert row_counts == {
        name: len(run_sql(data_dir, sql)) for name, sql in reference_sql.items()
    }
