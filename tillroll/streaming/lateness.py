"""Measure the impact of the streaming jobs' watermark delays using historical events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.functions.expressions import finite, named_columns, struct
from tillroll.functions.times import time_bucket
from tillroll.operators.ranking import with_running_totals
from tillroll.workspace import prepare_join_side


def audit_lateness(
    events_df: DataFrame,
    delays: Sequence[int] = (10, 15, 20, 30, 60),
    trigger_seconds: int = 30,
) -> DataFrame:
    """Return the count and revenue of late events for each watermark delay, given in minutes.

    Lateness is measured against the maximum event time across all previous triggers, which is
    how a streaming watermark advances.
    """
    arrivals_df = events_df.filter("event_time IS NOT NULL").select(
        *named_columns(
            trigger_no=time_bucket("received_at", trigger_seconds),
            micros="unix_micros(event_time)",
            amount=finite("total_amount"),
        )
    )
    triggers_df = arrivals_df.groupBy("trigger_no").agg(
        *named_columns(latest="max(micros)")
    )
    running_max_df = with_running_totals(
        triggers_df, ["trigger_no"], {"latest": "latest"}, combine="max"
    )

    def build_stats_expr(delay_minutes: int) -> str:
        is_late = f"latest_before - micros > {delay_minutes * 60_000_000:d}"
        return struct(
            bound_minutes=f"{delay_minutes:d}",
            total_events="count(*)",
            late_events=f"count_if({is_late})",
            late_revenue=f"coalesce(sum(amount) FILTER (WHERE {is_late}), 0)",
        )

    return (
        arrivals_df.join(
            prepare_join_side(running_max_df.select("trigger_no", "latest_before")),
            "trigger_no",
        )
        .agg(
            *named_columns(tallies=f"array({', '.join(map(build_stats_expr, delays))})")
        )
        .selectExpr("inline(tallies)")
    )
