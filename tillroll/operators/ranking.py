"""Top-N queries, global row positions and running totals without a full single-partition sort."""

from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillroll.functions.expressions import named_columns, unpivot
from tillroll.workspace import checkpoint


def top_n(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    position: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1. Each task emits only its local top N."""
    rank_col = F.row_number().over(Window.orderBy(*order_by)).alias(position)
    return rows.orderBy(*order_by).limit(limit).select(rank_col, "*")


def top_n_per_measure(
    rows: DataFrame,
    measures: Sequence[str],
    ties: Sequence[str],
    limit: int,
    decimals: int,
) -> DataFrame:
    """Return the top ``limit`` rows per measure in one pass, adding ``sort_by`` and ``position``.

    Measures are rounded to ``decimals`` for comparison so floating-point noise never breaks a tie.
    """
    scores = unpivot(
        "sort_by", "_score", {name: f"round({name}, {decimals})" for name in measures}
    )
    position = f"row_number() OVER (PARTITION BY sort_by ORDER BY _score DESC, {', '.join(ties)})"
    return (
        rows.select("*", scores)
        .select("sort_by", *named_columns(position=position), *rows.columns)
        .filter(f"position <= {limit:d}")
    )


class SortedRows:
    """A table sorted by a unique key that supports row lookup by position.

    Each range partition is sorted and numbered independently. Global positions are derived from
    the cumulative partition sizes.
    """

    def __init__(self, rows: DataFrame, order_by: Sequence[str]):
        index_cols = named_columns(
            _range="spark_partition_id()", _id="monotonically_increasing_id()"
        )
        self._rows = checkpoint(rows.orderBy(*order_by).select("*", *index_cols))
        partition_stats = self._rows.groupBy("_range").agg(
            *named_columns(first_id="min(_id)", size="count(*)")
        )
        self._ranges = sorted(partition_stats.collect())
        *self._starts, self.count = accumulate(
            (partition.size for partition in self._ranges), initial=0
        )

    def at(self, positions: Iterable[int]) -> list[Row]:
        """Collect the rows at a small number of zero-based positions, in no guaranteed order."""
        row_ids = []
        for position in positions:
            partition_idx = bisect_right(self._starts, position) - 1
            row_ids.append(
                self._ranges[partition_idx].first_id
                + position
                - self._starts[partition_idx]
            )
        return (
            self._rows.filter(F.col("_id").isin(row_ids))
            .drop("_range", "_id")
            .collect()
        )


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[str],
    value_exprs: Mapping[str, str],
    groups: Sequence[str] = (),
    combine: str = "sum",
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_overall`` for each expression in ``value_exprs``.

    ``_before`` is the ``sum`` or ``max`` of the expression over the group's preceding rows, and is
    null for the first row. The ``order_by`` columns sort ascending and must uniquely identify a row
    within its group. ``groups`` must be non-null, low-cardinality columns, such as measure names.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned and
    accumulated within each partition, and only the partition subtotals are combined globally.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*groups, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_key = [*groups, "_range"]
    partition_by = f"PARTITION BY {', '.join(groups)}" if groups else ""
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    local_window = f"PARTITION BY {', '.join(range_key)} ORDER BY {', '.join(order_by)} {preceding_frame}"

    subtotal_exprs = {}
    offset_exprs = {}
    local_exprs = {}
    running_exprs = {}
    for name, value_expr in value_exprs.items():
        subtotal_exprs[name] = f"{combine}({value_expr})"
        offset_exprs[f"_{name}_carried"] = (
            f"{combine}({name}) OVER ({partition_by} ORDER BY _range {preceding_frame})"
        )
        offset_exprs[f"{name}_overall"] = f"{combine}({name}) OVER ({partition_by})"
        local_exprs[f"_{name}_within"] = (
            f"{combine}({value_expr}) OVER ({local_window})"
        )
        running_exprs[f"{name}_before"] = _merge_partial_aggregates(
            combine, f"_{name}_carried", f"_{name}_within"
        )

    # Safe to broadcast: one row per shuffle partition and group, regardless of input size.
    subtotals_df = partitioned_df.groupBy(*range_key).agg(
        *named_columns(**subtotal_exprs)
    )
    return (
        partitioned_df.join(
            F.broadcast(
                subtotals_df.select(*range_key, *named_columns(**offset_exprs))
            ),
            range_key,
        )
        .select("*", *named_columns(**local_exprs))
        .select(
            *rows.columns,
            *named_columns(**running_exprs),
            *(f"{name}_overall" for name in value_exprs),
        )
    )


def _merge_partial_aggregates(combine: str, left: str, right: str) -> str:
    """Build SQL to merge two partial aggregates, each of which is null if it covers no rows."""
    return {
        "sum": f"coalesce({left} + {right}, {left}, {right})",
        "max": f"greatest({left}, {right})",
    }[combine]
