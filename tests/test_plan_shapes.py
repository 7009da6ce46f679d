"""Tests for physical plan properties that are required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.building import daily, make_dataframe, line
from tillroll.operators.demand import best_seller_histories, sales_histories
from tillroll.operators.seasonal import fit_horizons
from tillroll.plans.intake import order_messages
from tillroll.queries import customers, dashboard, demand, lines, stock
from tillroll.streaming.windows import drop_nearby_duplicates


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    """Return a function that explains a query with AQE off, as AQE hides reuse until execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain_query(query):
        query(session, data_dir).explain()
        return capsys.readouterr().out

    return explain_query


def test_cleaning_filters_are_pushed_down_and_unused_columns_pruned(plan_of):
    scan = plan_of(demand.daily_product_sales).partition("PushedFilters")[2]
    assert "GreaterThan(quantity,0)" in scan
    assert "IsNotNull(customer_id)" in scan
    assert "description" not in scan


def test_live_views_push_down_event_time_filter(plan_of):
    assert "GreaterThanOrEqual(event_time," in plan_of(dashboard.recent_revenue_windows)


def test_product_alerts_share_one_materialized_event_summary(plan_of):
    assert plan_of(dashboard.alert_summary).count("purchase_events") == 1


def best_sellers(spark, data_dir):
    return best_seller_histories(demand.daily_product_sales(spark, data_dir))


@pytest.mark.parametrize(
    "query", [lines.data_profile, stock.safety_stock_levels, best_sellers]
)
def test_invoice_lines_are_scanned_and_dates_parsed_once(plan_of, query):
    plan = plan_of(query)
    assert plan.count("FileScan") == 1
    assert plan.count("regexp_replace") == 1
    assert "Python" not in plan


def test_daily_sales_are_partially_aggregated_before_first_shuffle(plan_of):
    before_first_shuffle = plan_of(demand.baseline_forecast).rpartition("Exchange")[2]
    assert "partial_sum(quantity" in before_first_shuffle


def test_global_ranking_uses_range_partitions(plan_of):
    assert "Window" not in plan_of(customers.customer_rfm_scores)
    (single_partition_input,) = re.findall(
        r"SinglePartition.*\n(.*)", plan_of(stock.abc_classification)
    )
    assert "HashAggregate(keys=[_range" in single_partition_input


def test_model_fits_are_distributed_across_partitions_for_small_input(spark):
    histories_df = sales_histories(
        daily(spark, **{f"P{n}": [1, 2] * 5 for n in range(40)})
    )
    parallelism = spark.sparkContext.defaultParallelism
    fits_df = fit_horizons(histories_df, make_dataframe(spark, "holiday_calendar", []))
    assert fits_df.select(F.spark_partition_id()).distinct().count() >= min(
        parallelism, 4
    )


@pytest.mark.usefixtures("many_partitions")
def test_duplicate_lines_are_published_across_multiple_partitions(spark):
    duplicates_df = make_dataframe(spark, "invoice_lines", [line()] * 400).repartition(
        8
    )
    partition_sizes_df = (
        order_messages(duplicates_df).groupBy("topic_partition").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) <= 150


def test_hot_key_is_deduplicated_within_partitions_before_shuffle(spark):
    skewed_df = spark.range(0, 9000, 1, 3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS value"
    )
    assert drop_nearby_duplicates(skewed_df).count() == 6000 + 3
