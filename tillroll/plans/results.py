"""Read API over published job outputs, used by dashboards and services."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.expressions import named_columns
from tillroll.functions.times import timestamp_literal, utc_date
from tillroll.operators import (
    customers,
    forecast_views,
    inventory,
    live_views,
    rule_views,
)
from tillroll.operators.live_views import ONE_HOUR, QUARTER_HOUR, TEN_MINUTES
from tillroll.operators.ranking import with_running_totals
from tillroll.plans.live import EVENT_ARCHIVE
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.serving import summarise_serving_tables, get_serving_path
from tillroll.workspace import create_local_dataframe

PAGE_SIZE = 10000
_PAGE_SORT_KEYS = {"demand_forecasts": ("stock_code", "forecast_date")}


@dataclass(frozen=True)
class ServingTables:
    """Read-only access to the serving tables in an output directory. Never reruns a job."""

    spark: SparkSession
    output: str

    def table(self, name: str) -> DataFrame:
        """Return all current rows of a serving table."""
        return self._open(name).read()

    def overview(self) -> DataFrame:
        """Return the row count and storage size of each serving table."""
        return summarise_serving_tables(self.spark, self.output)

    def lookup(self, name: str, key: str) -> DataFrame:
        """Return the row with the given key, or an empty DataFrame if it is not found."""
        table = self._open(name)
        return table.read().filter(_single_key_column(table) == key)

    def search(
        self,
        name: str,
        condition: Column | str = "true",
        limit: int = PAGE_SIZE,
        after: str | None = None,
    ) -> DataFrame:
        """Return a page of matching rows, ordered by key.

        Uses keyset pagination: pass the last key of a page as ``after`` to get the next page.
        """
        table = self._open(name)
        matches = table.read().filter(condition)
        if after is not None:
            matches = matches.filter(_single_key_column(table) > after)
        return matches.orderBy(*table.keys).limit(limit)

    def pages(
        self, name: str, page_size: int = PAGE_SIZE, page: int | None = None
    ) -> DataFrame:
        """Paginate a table, adding ``page`` (1-based) and ``total_rows`` columns.

        If ``page`` is given, return only that page; an out-of-range page is empty.
        Forecasts are ordered by product and date, other tables by key.
        """
        if page_size < 1:
            raise ValueError(f"A page must hold at least one row, not {page_size}")
        table = self._open(name)
        df = table.read()
        sort_keys = _PAGE_SORT_KEYS.get(name, table.keys)
        paged = with_running_totals(df, sort_keys, {"rows": "1"}).select(
            *named_columns(page=f"int(coalesce(rows_before, 0) DIV {page_size:d} + 1)"),
            *df.columns,
            *named_columns(total_rows="rows_overall"),
        )
        return (
            paged
            if page is None
            else paged.filter(f"page = {page:d}").orderBy(*sort_keys)
        )

    def superseded(self, name: str) -> DataFrame:
        """List a table's directories with only superseded rows, for a retention job to delete."""
        folders = self._open(name).superseded_folders()
        return create_local_dataframe(
            self.spark, [(folder,) for folder in folders], "folder string"
        )

    def count(self, name: str, condition: Column | str = "true") -> int:
        """Count the rows of a table that match ``condition``."""
        return self.table(name).filter(condition).count()

    def forecast(self, stock_code: str) -> DataFrame:
        """Return a product's demand forecast by date."""
        return forecast_views.product_forecast(
            self.table("demand_forecasts"), stock_code
        )

    def stock_needs(self, search: str = "", limit: int = 20) -> DataFrame:
        """Return the top products by required stock, among those whose code contains ``search``."""
        matches = inventory.search_products(self.table("safety_stock"), search)
        return inventory.top_stock_needs(matches, limit)

    def rules(
        self,
        min_confidence: float = 0.3,
        min_lift: float = 1.0,
        min_support: float = 0.0,
        product: str | None = None,
        limit: int = 100,
    ) -> DataFrame:
        """Return the top rules by lift, filtered by the thresholds and optionally ``product``."""
        rules = self.table("association_rules")
        return rule_views.search_rules(
            rules, min_confidence, min_lift, min_support, product, limit
        )

    def segments(self, by: str = "segment") -> DataFrame:
        """Aggregate customer count and spend by ``segment`` or ``cluster_label``."""
        return customers.summarise_segments(self.table("customer_segments"), by)

    def cluster_labels(self) -> DataFrame:
        """Return the cluster IDs, customer count and mean RFM values for each cluster label."""
        segments = self.table("customer_segments")
        clusters_expr = "sort_array(collect_set(cluster))"
        return customers.summarise_segments(
            segments, "cluster_label", clusters=clusters_expr
        )

    def revenue(
        self, now: datetime, look_back: timedelta = QUARTER_HOUR, limit: int = 1000
    ) -> DataFrame:
        """Return the recent windows of the live revenue timeline, newest first."""
        return live_views.revenue_timeline(
            self.table("realtime_revenue"), now, look_back, limit
        )

    def top_products(
        self, now: datetime, look_back: timedelta = TEN_MINUTES, limit: int = 10
    ) -> DataFrame:
        """Return the recent product windows with the highest revenue."""
        windows = self.table("realtime_products")
        return live_views.top_product_windows(windows, now, look_back, limit)

    def headlines(
        self, now: datetime, look_back: timedelta = QUARTER_HOUR
    ) -> DataFrame:
        """Compute recent KPIs and their period-over-period growth from the event archive.

        The KPIs are revenue, event count, customer count and average order value.
        """
        return live_views.build_kpi_cards(
            self._events_from(now - 2 * look_back), now, look_back
        )

    def countries(
        self, now: datetime, look_back: timedelta = QUARTER_HOUR
    ) -> DataFrame:
        """Rank all countries by recent revenue, using the event archive."""
        return live_views.country_ranking(
            self._events_from(now - look_back), now, look_back
        )

    def best_sellers(
        self, now: datetime, look_back: timedelta = TEN_MINUTES, limit: int = 10
    ) -> DataFrame:
        """Return the top products by recent revenue, using the event archive."""
        events = self._events_from(now - look_back)
        return live_views.best_selling_products(events, now, look_back, limit)

    def alerts(
        self, now: datetime, look_back: timedelta = ONE_HOUR, limit: int = 100
    ) -> DataFrame:
        """Return the latest alerts with their severity and age."""
        return live_views.build_alert_cards(self._alerts(), now, look_back, limit)

    def alert_summary(self) -> DataFrame:
        """Count all alerts by type, with the affected products and customers."""
        return live_views.summarise_alerts(self._alerts())

    def _open(self, name: str) -> KeyedTable:
        return KeyedTable.open(self.spark, get_serving_path(self.output, name))

    def _alerts(self) -> DataFrame:
        """Read the alerts for all rules if stored, else fall back to dashboard demand alerts."""
        try:
            return self.table("alerts")
        except FileNotFoundError:
            return self.table("inventory_alerts")

    def _events_from(self, start: datetime) -> DataFrame:
        archive = self.spark.read.parquet(f"{self.output}/{EVENT_ARCHIVE}")
        return archive.filter(f"event_date >= {utc_date(timestamp_literal(start))}")


def _single_key_column(table: KeyedTable) -> Column:
    if len(table.keys) > 1:
        raise ValueError(
            f"The table has the keys {', '.join(table.keys)}; search by a condition"
        )
    return F.col(table.keys[0])
