"""Test merging keyed changes (upserts, updates and deletes) against a sequential replay."""

import random

from tests.building import make_stock_change, make_dataframe
from tests.comparing import assert_rows_equal
from tillroll.operators.changes import apply_changes
from tillroll.plans.intake import STOCK_TABLE, merge_stock_changes

FIELDS = ("current_stock", "shelf")


def replay(stock_levels, changes):
    state = {row["stock_code"]: row | {"change_id": None} for row in stock_levels}
    for change in sorted(
        changes, key=lambda row: (row["changed_at"], row["change_id"])
    ):
        code, operation = change["stock_code"], change["change_kind"]
        if operation == "index" and code is not None:
            state[code] = change
        elif operation == "update" and code in state:
            state[code] = state[code] | {
                k: v for k, v in change.items() if v is not None
            }
        elif operation == "delete":
            state.pop(code, None)
    return [
        (code, *map(row.get, FIELDS), row["change_id"]) for code, row in state.items()
    ]


def test_merge_matches_sequential_replay(spark):
    choice = random.Random(1).choice
    stock_levels = [
        {"stock_code": str(code), "current_stock": 5, "shelf": "A"}
        for code in range(40)
    ]
    codes = [*map(str, range(80)), None, *["7"] * 40]
    changes = [
        make_stock_change(
            choice(range(6)),
            choice(["index", "update", "update", "delete", "Delete", None]),
            choice(codes),
            current_stock=choice([None, 0, 9]),
            shelf=choice([None, "B", "C"]),
        )
        for _ in range(500)
    ]
    merged_df = apply_changes(
        make_dataframe(spark, "stock_levels", stock_levels),
        make_dataframe(spark, "stock_changes", reversed(changes)),
        "stock_code",
        FIELDS,
    )
    assert_rows_equal(merged_df, replay(stock_levels, changes))


def test_incremental_run_merges_into_persisted_table(spark, tmp_path):
    initial_df = make_dataframe(
        spark, "stock_levels", [{"stock_code": code} for code in "AB"]
    )
    restock = make_stock_change(0, "update", "A", current_stock=3)
    first_batch = make_dataframe(
        spark, "stock_changes", [restock, make_stock_change(0, "move", "A")]
    )
    assert merge_stock_changes(first_batch, str(tmp_path), initial_df).report == {
        "refused": 1
    }

    second_batch = make_dataframe(
        spark, "stock_changes", [make_stock_change(1, "delete", "B")]
    )
    stock_df = merge_stock_changes(second_batch, str(tmp_path)).tables[STOCK_TABLE]
    assert_rows_equal(stock_df, [("A", 3, None, restock["change_id"])])
