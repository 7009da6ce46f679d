"""Tests for KeyedTable upserts, deletes and compaction."""

import random
from functools import partial

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_rows_equal
from tillroll.sources.keyed_table import KeyedTable
from tillroll.workspace import run_concurrently, create_local_dataframe


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(
        spark, values, "key string, stock int, shelf string"
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["key"])


def test_upsert_keeps_latest_row_per_key_and_is_idempotent(table, rows):
    table.upsert(rows(("a", 1, "x"), ("b", 1, "x"), (None, 1, "x")))
    updates = [("b", 2, None), (None, 2, "y"), ("c", 2, "y")]
    for _ in range(2):
        table.upsert(rows(*updates))
    reopened = KeyedTable.open(table.spark, table.path)
    assert_rows_equal(reopened.read(), [("a", 1, "x"), *updates])


def test_patch_and_delete_affect_only_existing_rows(table, rows):
    table.upsert(rows(("a", 1, "x"), ("b", 1, "x")))
    table.patch(rows(("a", None, "y"), ("absent", 5, "y")))
    table.delete(rows(("b", None, None), ("absent", None, None)).select("key"))
    assert_rows_equal(table.read(), [("a", 1, "y")])


def test_bulk_load_rejects_rows_with_null_keys(table, rows):
    assert table.load(rows(("a", 1, "x"), (None, 2, "y"))) == (1, 1)
    assert_rows_equal(table.read(), [("a", 1, "x")])


def test_replace_accepts_dataframe_derived_from_same_table(table, rows):
    table.upsert(rows(("a", 1, "x"), ("b", 2, "x")))
    table.replace(table.read().filter("stock > 1"))
    assert_rows_equal(table.read(), [("b", 2, "x")])


def test_read_ignores_failed_and_uncommitted_writes(table, rows, tmp_path):
    table.upsert(rows(("a", 1, "x")))
    table.upsert(rows(("a", 2, "x")))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    failing_df = table.read().selectExpr(
        "key", "int(raise_error('on purpose')) AS stock", "shelf"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [("a", 1, "x")])


def test_compaction_preserves_rows_and_retains_files_from_previous_runs(
    table, rows, tmp_path
):
    table.upsert(rows(("earlier", 0, "x")))
    previous_files = set(tmp_path.rglob("*.parquet"))
    reopened = KeyedTable(table.spark, table.path, ["key"], max_loads=2)
    for stock in range(4):
        reopened.upsert(rows(("a", stock, "x")))
    assert_rows_equal(reopened.read(), [("earlier", 0, "x"), ("a", 3, "x")])
    assert previous_files < set(tmp_path.rglob("*.parquet"))
    assert len(list(tmp_path.iterdir())) == 4


def test_read_amplification_stays_bounded_across_runs(spark, rows, tmp_path):
    for run in range(7):
        table = KeyedTable(spark, str(tmp_path), ["key"], max_loads=3)
        table.upsert(rows(("a", run, "x"), ("b", run, "x")))
    active_dirs = set(map(str, tmp_path.iterdir())) - set(table.superseded_folders())
    assert_rows_equal(
        spark.read.parquet(*active_dirs).drop("_deleted"),
        [("a", 6, "x"), ("b", 6, "x")],
    )


def test_small_changes_are_compacted_without_rewriting_base_files(
    spark, rows, tmp_path
):
    rng = random.Random(9)
    expected = {str(key): (str(key), 0, rng.randbytes(50).hex()) for key in range(3000)}
    table = KeyedTable(spark, str(tmp_path), ["key"], max_loads=4)
    table.upsert(rows(*expected.values()))
    base_size_bytes = table.size_bytes()
    for step in range(1, 8):
        updated_key, deleted_key = map(str, rng.sample(range(6), 2))
        expected[updated_key] = (updated_key, step, "x")
        expected.pop(deleted_key, None)
        changes_df = rows(expected[updated_key], (deleted_key, None, None))
        table.upsert(changes_df.selectExpr("*", "stock > 0 AS stays"), keep="stays")
    assert len(expected) < 3000
    assert_rows_equal(table.read(), expected.values())
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 1.2 * base_size_bytes
    )


def test_concurrent_upserts_of_distinct_keys_all_persist(table, rows):
    expected = [(key, 1, "x") for key in "abcd"]
    run_concurrently(
        table.spark, [partial(table.upsert, rows(row)) for row in expected]
    )
    assert_rows_equal(table.read(), expected)


def test_reading_unwritten_table_raises_unless_schema_is_declared(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.declare(rows().schema)
    assert table.read().isEmpty()
