"""Stateful streaming aggregation of running totals per product. This module runs on executors.

A product's state holds the totals over its closed windows and a sum for each of its few open ones.
Windows are keyed by start time in epoch seconds. Serializing a state row to Python costs as much as
processing hundreds of windows, so each row holds a bucket of products. Aggregation is vectorized
across all windows in a bucket, since a backlog can contain thousands of them.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming.state import GroupState

SUMS_SCHEMA = "stock_code string, start bigint, quantity bigint, event_time timestamp"
_TOTALS = "earlier_quantity bigint, earlier_windows bigint, earlier_peak bigint"
RESULT_SCHEMA = f"stock_code string, start bigint, quantity bigint, {_TOTALS}"
_RESULT_COLUMNS = RESULT_SCHEMA.split()[::2]
# Two small tables stored as parallel arrays: open windows, and per-product totals over closed windows.
STATE_SCHEMA = (
    "open_codes array<string>, starts array<bigint>, quantities array<bigint>, "
    "closed_codes array<string>, earlier_quantities array<bigint>, "
    "earlier_windows array<bigint>, earlier_peaks array<bigint>"
)
_NO_STATE = ((),) * 7
_NO_PEAK = np.iinfo(np.int64).min


def sum_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch by product and window to avoid shuffle skew from hot products."""
    for batch in batches:
        groups = pa.table(batch).group_by(["stock_code", "start"], use_threads=False)
        sums = groups.aggregate([("quantity", "sum"), ("event_time", "max")])
        yield from sums.rename_columns(batch.schema.names).to_batches()


def advance(
    window_seconds: int,
    _bucket: tuple[int],
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Update a bucket's state and yield each product's totals from its first changed window onward."""
    state_row = state.get if state.exists else _NO_STATE
    open_codes, open_starts, open_quantities, closed_codes, *stored_totals = state_row
    # Spark reports a watermark of 0 until one has been established.
    closed_cutoff = (
        state.getCurrentWatermarkMs() / 1000 or float("-inf")
    ) - window_seconds
    code_to_index = defaultdict(count().__next__)

    def encode_products(codes: Iterable[str]) -> np.ndarray:
        return np.fromiter(map(code_to_index.__getitem__, codes), np.int64)

    def to_open_sums(batch: pd.DataFrame) -> np.ndarray:
        code, start, quantity = (batch[name].to_numpy() for name in _RESULT_COLUMNS[:3])
        sums = np.array([encode_products(code), start, quantity, np.ones_like(start)])
        return sums[:, start > closed_cutoff]

    stored = [
        encode_products(open_codes),
        open_starts,
        open_quantities,
        [0] * len(open_codes),
    ]
    product, start, quantity, updates = _merge_window_totals(
        np.array(stored, np.int64), map(to_open_sums, batches)
    )
    closed_products = encode_products(closed_codes)
    closed_totals = np.tile([[0], [0], [_NO_PEAK]], len(code_to_index))
    closed_totals[:, closed_products] = stored_totals
    totals_before, totals_after = _compute_running_totals(
        product, quantity, closed_totals
    )

    is_open = start > closed_cutoff
    codes = np.array(list(code_to_index), object)
    closed_indices = np.flatnonzero(~is_open)
    last_closed_indices = closed_indices[
        np.diff(product[closed_indices], append=-1) != 0
    ]
    closed_totals[:, product[last_closed_indices]] = totals_after[
        :, last_closed_indices
    ]
    open_state = codes[product[is_open]], start[is_open], quantity[is_open]
    closed_state = codes[closed_totals[1] > 0], *closed_totals[:, closed_totals[1] > 0]
    state.update(tuple(column.tolist() for column in (*open_state, *closed_state)))

    is_changed = _cumsum_by_product(product, updates) > 0
    if is_changed.any():
        total_quantity, window_count, peak = totals_before[:, is_changed]
        window_columns = (
            codes[product[is_changed]],
            start[is_changed],
            quantity[is_changed],
        )
        earlier_columns = (
            total_quantity,
            window_count,
            np.where(window_count > 0, peak, None),
        )
        yield pd.DataFrame(
            dict(zip(_RESULT_COLUMNS, (*window_columns, *earlier_columns))), copy=False
        )


def _merge_window_totals(
    totals: np.ndarray, partial_sums: Iterable[np.ndarray]
) -> np.ndarray:
    """Merge (product, start, quantity, updates) arrays into window sums, sorted by product and start.

    Partial sums are buffered and merged whenever they outnumber the windows in ``totals``, so memory
    scales with the number of windows rather than the number of events.
    """
    buffer, buffered_count = [], 0
    for sums in partial_sums:
        if buffered_count > totals.shape[1]:
            totals = _sum_by_window(totals, *buffer)
            buffer = []
            buffered_count = 0
        buffer.append(sums)
        buffered_count += sums.shape[1]
    return _sum_by_window(totals, *buffer)


def _sum_by_window(*partial_sums: np.ndarray) -> np.ndarray:
    sums = np.hstack(partial_sums)
    keys, values = np.split(sums[:, np.lexsort((sums[1], sums[0]))], 2)
    group_offsets = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
    return np.vstack(
        [keys[:, group_offsets], np.add.reduceat(values, group_offsets, axis=1)]
    )


def _compute_running_totals(
    product: np.ndarray, quantity: np.ndarray, closed_totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative quantity, window count and peak before and after each window.

    Each product's totals continue from its values in ``closed_totals``.
    """
    initial_totals = closed_totals[:, product]
    total_quantity = initial_totals[0] + _cumsum_by_product(product, quantity)
    window_count = initial_totals[1] + _cumsum_by_product(
        product, np.ones_like(product)
    )
    peak = pd.Series(total_quantity).groupby(product, sort=False).cummax().to_numpy()
    totals_after = np.array(
        [total_quantity, window_count, np.maximum(initial_totals[2], peak)]
    )
    is_first = np.diff(product, prepend=-1) != 0
    return (
        np.where(is_first, initial_totals, np.roll(totals_after, 1, axis=1)),
        totals_after,
    )


def _cumsum_by_product(product: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``values`` within each product. ``product`` must be sorted."""
    global_cumsum = np.cumsum(values)
    return global_cumsum - (global_cumsum - values)[np.searchsorted(product, product)]
