"""Compare a bucket's incremental running totals with a full recomputation for each window."""

import random
import sys
import tracemalloc
from collections import Counter
from itertools import accumulate, repeat

import pandas as pd
import pytest

from tillroll.streaming.running_totals import advance

WINDOW = 1800


class FakeGroupState:
    """Test double for the Spark GroupState of a bucket of products."""

    def __init__(self):
        self.exists = False
        self.get = None
        self.watermark = 0

    def getCurrentWatermarkMs(self):
        return 1000 * self.watermark

    def update(self, value):
        self.exists, self.get = True, value

    def take(self, batches):
        results = advance(WINDOW, (0,), batches, self)
        return [
            tuple(row) for result in results for row in result.to_numpy(object).tolist()
        ]


def make_window_totals(rows):
    return pd.DataFrame(rows, columns=["stock_code", "start", "quantity"])


def make_expected_row(totals, code, start):
    prior_totals = [
        totals[key] for key in sorted(totals) if key[0] == code and key[1] < start
    ]
    peak = max(accumulate(prior_totals), default=None)
    return code, start, totals[code, start], sum(prior_totals), len(prior_totals), peak


@pytest.mark.parametrize("seed", range(5))
def test_running_totals_handle_closed_windows_returns_and_late_data(seed):
    rng = random.Random(seed)
    state = FakeGroupState()
    totals = Counter()
    # Synthetic stock codes that differ only in case, padding or after a null character.
    codes = ["A", "a", "A ", "", "A\0x", "A\0y"]
    for current_window in range(-10, 30):
        rows = [
            (rng.choice(codes), WINDOW * (current_window - rng.randrange(6)), quantity)
            for quantity in rng.choices(
                [0, 1, 7, -30, 2**53 + 1], k=rng.choice([1, 2, 25])
            )
        ]
        on_time_rows = [
            row
            for row in rows
            if not state.watermark or row[1] + WINDOW > state.watermark
        ]
        for code, start, quantity in on_time_rows:
            totals[code, start] += quantity
        updated_keys = [
            key
            for key in totals
            if any(c == key[0] and s <= key[1] for c, s, _ in on_time_rows)
        ]

        actual = state.take(
            make_window_totals(rows[i : i + 4]) for i in range(0, len(rows), 4)
        )
        assert Counter(actual) == Counter(
            make_expected_row(totals, *key) for key in updated_keys
        )
        state.watermark = WINDOW * (current_window - 2) or -1


def test_state_stays_empty_when_all_input_is_late():
    state = FakeGroupState()
    state.watermark = WINDOW
    assert state.take([make_window_totals([("A", 0, 5)])]) == []
    assert not any(state.get)
    assert state.take([make_window_totals([("A", WINDOW, 2)])]) == [
        ("A", WINDOW, 2, 0, 0, None)
    ]


def test_backlog_is_processed_without_per_window_python_calls():
    def count_calls(num_windows):
        backlog = make_window_totals(
            [(f"P{n % 50}", WINDOW * (n // 50), 1) for n in range(num_windows)]
        )
        events = []
        # Unlike cProfile, this profiles only the current thread, not the one releasing Java objects.
        sys.setprofile(lambda frame, event, arg: events.append(event))
        try:
            assert len(FakeGroupState().take([backlog])) == num_windows
        finally:
            sys.setprofile(None)
        return events.count("call") + events.count("c_call")

    baseline_calls = count_calls(100)
    assert count_calls(50_000) < 2 * baseline_calls


def test_memory_usage_is_bounded_for_hot_key():
    batch = make_window_totals([("A", WINDOW * n, 1) for n in range(1000)])
    tracemalloc.start()
    try:
        rows = FakeGroupState().take(repeat(batch, 300))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert max(rows) == ("A", WINDOW * 999, 300, 299_700, 999, 299_700)
    assert peak_bytes < 3_000_000
