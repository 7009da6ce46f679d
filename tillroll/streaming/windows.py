"""Event-time window aggregates with exact distinct counts, for streaming and batch DataFrames."""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import finite, named_columns
from tillroll.functions.times import time_bucket

# Use this instead of count(*): streaming groups also contain marker rows for distinct counts.
EVENT_COUNT = "count(event_time)"

# The initial watermark is the Unix epoch, so events at or before it would be dropped. Streaming
# event times are shifted forward by at least this offset, which moves year 1 past the epoch.
_CLOCK_LEAD_MINUTES = 2000 * 366 * 24 * 60
_SIMPLE_AGGREGATE_PATTERN = re.compile(r"\b(sum|count|min|max|avg)\((\w+)\)")


@dataclass(frozen=True)
class DistinctCount:
    """A measure for the exact count of distinct non-null values in a string column."""

    column: str


@dataclass(frozen=True)
class WindowedAggregate:
    """An aggregation grouped by ``event_time`` window and the ``by`` columns.

    ``minutes`` is the window duration, ``every`` the slide interval and ``lateness`` the watermark
    delay, all in minutes. A ``lateness`` of None retains state indefinitely. Measures are aggregate
    expressions and may reference earlier measures. Non-finite doubles are treated as null.
    With ``skip_repeats``, events are first deduplicated on all columns.
    """

    name: str
    minutes: int
    every: int
    lateness: int | None
    by: tuple[str, ...]
    measures: Mapping[str, str | DistinctCount]
    skip_repeats: bool = False

    def __post_init__(self) -> None:
        if self.minutes % self.every:
            raise ValueError(
                f"{self.name}: a window must last a whole number of its steps"
            )

    @property
    def keys(self) -> tuple[str, ...]:
        """The columns that identify a result row."""
        return ("window_start", *self.by)

    def over(self, events: DataFrame) -> DataFrame:
        """Aggregate events. Streaming results are intended for the update output mode."""
        # Offset by a multiple of both a day and the slide to preserve window alignment and hour of day.
        period = math.lcm(24 * 60, self.every)
        offset = (
            math.ceil(_CLOCK_LEAD_MINUTES / period) * period
            if events.isStreaming
            else 0
        )
        events = events.withColumn(
            "event_time", F.expr(_add_minutes_sql("event_time", offset))
        )
        if self.skip_repeats:
            watermarked = apply_watermark(
                drop_nearby_duplicates(events), self.lateness
            ).dropDuplicates()
        else:
            watermarked = apply_watermark(events, self.lateness)
        windowed = self._windowed(_with_finite_amounts(watermarked))
        distinct_cols = {
            name: m.column
            for name, m in self.measures.items()
            if isinstance(m, DistinctCount)
        }
        if distinct_cols and events.isStreaming:
            distinct_markers = self._first_sightings(
                events, list(distinct_cols.values())
            )
            windowed = windowed.unionByName(distinct_markers, allowMissingColumns=True)
            count_exprs = {
                name: f"count_if(_measure = {index})"
                for index, name in enumerate(distinct_cols)
            }
        else:
            count_exprs = {
                name: f"count(DISTINCT {column})"
                for name, column in distinct_cols.items()
            }
        bounds = [
            f"{_add_minutes_sql(f'window.{bound}', -offset)} AS window_{bound}"
            for bound in ("start", "end")
        ]
        return (
            windowed.groupBy("window", *self.by)
            .agg(*named_columns(**{**self.measures, **count_exprs}))
            .selectExpr(*bounds, *self.by, *self.measures)
        )

    def _windowed(self, events: DataFrame) -> DataFrame:
        window = F.expr(
            f"window(event_time, '{self.minutes} minutes', '{self.every} minutes')"
        )
        return events.select("*", window)

    def _first_sightings(self, events: DataFrame, columns: list[str]) -> DataFrame:
        """Return a marker row for the first occurrence of each column value per window and group.

        Streaming does not support ``count(DISTINCT)``, and a set per group would put all of a large
        country's customers into one state row. Deduplication instead keeps one small state row per
        value, distributed across partitions, and its output can be counted directly.
        """
        slide = 60 * self.every
        bucket_start = f"timestamp_seconds({time_bucket('event_time', slide)} * {slide}) AS event_time"
        explode_expr = f"posexplode(array({', '.join(columns)})) AS (_measure, _value)"
        exploded = events.selectExpr(bucket_start, *self.by, explode_expr).filter(
            "_value IS NOT NULL"
        )
        watermarked = apply_watermark(drop_nearby_duplicates(exploded), self.lateness)
        return self._windowed(watermarked).drop("event_time").dropDuplicates()


def preaggregate_events(
    aggregates: Sequence[WindowedAggregate], events: DataFrame
) -> tuple[DataFrame, list[WindowedAggregate]]:
    """Return pre-aggregated batch events and the aggregates rewritten to roll up from them.

    The aggregates must share their ``by`` columns, and use only ``sum``, ``count``, ``min``,
    ``max`` and ``avg`` of plain columns.
    """
    partial_aggs = {}

    def register_partial(function: str, column: str) -> str:
        if function == "avg":
            return f"try_divide({register_partial('sum', column)}, {register_partial('count', column)})"
        partial_aggs[f"_{function}_{column}"] = f"{function}({column})"
        return f"{'sum' if function == 'count' else function}(_{function}_{column})"

    def rewrite_aggregate(aggregate: WindowedAggregate) -> WindowedAggregate:
        measures = {
            name: _SIMPLE_AGGREGATE_PATTERN.sub(
                lambda match: register_partial(*match.groups()), expression
            )
            for name, expression in aggregate.measures.items()
        }
        return replace(aggregate, measures=measures)

    rollups = list(map(rewrite_aggregate, aggregates))
    step = 60 * math.gcd(*(aggregate.every for aggregate in aggregates))
    bucket_start = named_columns(
        event_time=f"timestamp_seconds({time_bucket('event_time', step)} * {step})"
    )
    grouped = _with_finite_amounts(events).groupBy(*bucket_start, *aggregates[0].by)
    return grouped.agg(*named_columns(**partial_aggs)), rollups


def _with_finite_amounts(events: DataFrame) -> DataFrame:
    double_cols = [name for name, dtype in events.dtypes if dtype == "double"]
    return events.withColumns({name: F.expr(finite(name)) for name in double_cols})


def _add_minutes_sql(timestamp: str, minutes: int) -> str:
    return (
        f"timestamp_micros(unix_micros({timestamp}) + {minutes * 60_000_000}L)"
        if minutes
        else timestamp
    )


def apply_watermark(events: DataFrame, delay_minutes: int | None) -> DataFrame:
    """Set a watermark on ``event_time``. No-op for batch DataFrames or when the delay is None."""
    if delay_minutes is None or not events.isStreaming:
        return events
    return events.withWatermark("event_time", f"{delay_minutes} minutes")


def drop_nearby_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Unlike aggregation, streaming deduplication has no map-side combine. This adds one, so that a
    hot key does not send all of its events to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())
