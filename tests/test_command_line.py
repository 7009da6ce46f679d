"""End-to-end CLI tests, from CSV and message inputs to views of the serving tables."""

import random
import shlex
from datetime import datetime, time

import pyarrow.csv
import pytest

from tests.building import (
    make_arrow_table,
    make_stock_change,
    day,
    event,
    line,
    write_table,
)
from tests.comparing import assert_rows_equal, normalize_rows
from tillroll import cli
from tillroll.plans.results import ServingTables

LAST_SALE = f"{day(19)}T09:30:00"


@pytest.fixture(scope="module")
def tillroll(spark):
    """Yield a function that runs a command in the test SparkSession and returns its exit code."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda master: spark)
        yield lambda command: cli.main(shlex.split(command))


@pytest.fixture(scope="module")
def lines(tmp_path_factory):
    """Write a CSV of cups and pots sold together for 20 days and return its CLI input options."""
    rng = random.Random(7)
    rows = [
        line(
            invoice_no=str(i),
            stock_code=code,
            quantity=rng.randint(1, 9),
            invoice_date=f"{day(i)} 09:30:00",
            customer_id=f"C{i % 8}",
        )
        for i in range(20)
        for code in ("CUP", "CUP", "CUP", "POT")
    ]
    path = tmp_path_factory.mktemp("input") / "lines.csv"
    pyarrow.csv.write_csv(make_arrow_table("invoice_lines", rows), path)
    return f"--input {path} --format csv"


@pytest.fixture(scope="module")
def output(tillroll, lines, tmp_path_factory):
    """Return an output directory populated by the batch jobs and the dashboard streams."""
    output_dir = tmp_path_factory.mktemp("output")
    (output_dir / "settings.toml").write_text("[forecast]\nhorizon_days = 3\n")
    batch_command = f"batch {lines} --as-of {day(60)} --output {output_dir}"
    assert tillroll(f"--settings {output_dir}/settings.toml {batch_command}") == 0
    assert tillroll(f"publish {lines} --output {output_dir}") == 0
    stream_command = (
        f"stream --messages {output_dir}/order_messages --keep dashboard events"
    )
    assert tillroll(f"{stream_command} --output {output_dir} --once") == 0
    return output_dir


@pytest.mark.parametrize(
    ("view", "rows", "shown"),
    [
        ("overview", 7, "inventory_alerts"),
        ("lookup customer_segments C3", 1, "C3|     41|"),
        ("search safety_stock --after CUP", 1, "POT"),
        ("pages demand_forecasts --page-size 4 --page 2", 2, "POT"),
        ("superseded safety_stock", 0, "folder"),
        ("cluster-labels", 1, "[0, 1, 2, 3, 4]"),
        ("forecast CUP", 3, str(day(22))),
        ("forecast unknown", 0, "forecast_date"),
        ("stock-needs --search po", 3, "POT"),
        ("rules --product cup --limit 1", 1, "POT"),
        ("segments --by cluster_label", 1, "New Customers"),
        (f"revenue --now {LAST_SALE} --look-back 2", 3, "UK"),
        (f"top-products --now {LAST_SALE} --limit 4", 4, "MUG"),
        (f"headlines --now {LAST_SALE}", 4, "£"),
        (f"countries --now {LAST_SALE}", 1, "UK"),
        (f"best-sellers --now {LAST_SALE}", 2, "POT"),
        (f"alerts --now {LAST_SALE}", 3, "HIGH_DEMAND"),
        ("alert-summary", 1, "[CUP]"),
    ],
)
def test_show_prints_serving_table_views(tillroll, output, capsys, view, rows, shown):
    assert tillroll(f"show {view} --output {output}") == 0
    stdout = capsys.readouterr().out
    assert stdout.count("\n|") == 1 + rows
    assert shown in stdout


def test_search_pagination_returns_all_matches(spark, output):
    tables = ServingTables(spark, str(output))
    condition = "customer_id <> 'C1'"
    pages = [
        normalize_rows(
            tables.search("customer_segments", condition, 4, cursor).select(
                "customer_id"
            )
        )
        for cursor in (None, "C4")
    ]
    assert [key for page in pages for (key,) in page] == [
        f"C{n}" for n in range(8) if n != 1
    ]
    assert tables.count("customer_segments", condition) == 7


def test_overview_reports_missing_tables(spark, tmp_path):
    overview_df = ServingTables(spark, str(tmp_path)).overview()
    assert_rows_equal(overview_df.drop("table_name"), [(None, None)] * 7)


def test_live_demand_is_compared_with_published_forecast(
    spark, tillroll, output, tmp_path
):
    next_day = datetime.combine(day(20), time(9))
    sale = event(0, event_time=next_day, stock_code=" POT", quantity=500)
    events_path = write_table(tmp_path, "purchase_events", [sale])
    assert (
        tillroll(
            f"stream --events {events_path} --output {output} --keep forecast --once"
        )
        == 0
    )
    tables = ServingTables(spark, str(output))
    above_forecast_df = tables.search("demand_vs_forecast", "above_forecast")
    assert_rows_equal(
        above_forecast_df.select("stock_code", "live_quantity"), [("POT", 500)]
    )
    with pytest.raises(ValueError, match="keys stock_code, sale_date"):
        tables.lookup("demand_vs_forecast", "POT")


def test_failed_job_returns_nonzero_exit_code(tillroll, tmp_path, capsys):
    assert (
        tillroll(f"batch --input {tmp_path}/absent --output {tmp_path} --stop-on-error")
        == 1
    )
    assert "0 succeeded, 1 failed" in capsys.readouterr().out


def test_ingestion_commands_write_output_tables(spark, tillroll, lines, tmp_path):
    assert tillroll(f"convert {lines} --output {tmp_path} --to csv") == 0
    assert tillroll(f"ingest --exports {tmp_path}/csv --output {tmp_path}") == 0
    assert (
        tillroll(f"validate --input {tmp_path}/loaded_lines --report {tmp_path}/report")
        == 0
    )
    assert (
        (tmp_path / "report").read_text().startswith("Validation of 80 invoice lines")
    )

    levels_path = write_table(
        tmp_path, "stock_levels", [{"stock_code": "A"}, {"stock_code": "B"}]
    )
    changes_path = write_table(
        tmp_path, "stock_changes", [make_stock_change(0, "delete", "A")]
    )
    assert (
        tillroll(
            f"stock --levels {levels_path} --changes {changes_path} --output {tmp_path}"
        )
        == 0
    )
    assert_rows_equal(
        ServingTables(spark, str(tmp_path)).table("stock_levels"),
        [("B", None, None, None)],
    )


def test_catalogue_query_exports_to_csv(spark, tillroll, tmp_path):
    write_table(tmp_path, "invoice_lines", [line(), line(quantity=-3)])
    assert (
        tillroll(f"query returns_extract --data {tmp_path} --export {tmp_path}/returns")
        == 0
    )
    exported_df = spark.read.csv(f"{tmp_path}/returns", header=True)
    assert_rows_equal(exported_df.select("quantity"), [("-3",)])
