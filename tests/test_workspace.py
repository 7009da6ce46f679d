"""Tests for checkpointing, broadcast hints, concurrent actions and settings."""

import pytest
from pyspark import TaskContext

from tillroll import workspace
from tillroll.settings import Settings


def test_run_folders_are_unique_and_under_configured_checkpoint_dir(spark):
    first = workspace.new_run_folder(spark)
    second = workspace.new_run_folder(spark)
    assert spark.conf.get(workspace.CHECKPOINT_SETTING) in first
    assert first != second


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.checkpoint.unset")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        workspace.get_shared_folder(spark)


def test_metrics_do_not_double_count_rows_on_task_retry(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    df = spark.range(0, 100, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    checkpointed, metrics = workspace.checkpoint_with_metrics(
        df, rows="count(*)", total="sum(id)"
    )
    assert metrics == {"rows": 100, "total": 4950}
    assert checkpointed.count() == 100


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_join_side_is_broadcast_only_within_row_limit(
    spark, monkeypatch, rows, is_broadcast
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 10)
    hints = []
    monkeypatch.setattr(
        type(spark.range(1)), "hint", lambda df, name: hints.append(name)
    )
    workspace.prepare_join_side(spark.range(rows))
    assert hints == ["broadcast"] * is_broadcast


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert workspace.run_concurrently(
        spark, [spark.range(3).count, lambda: "done"]
    ) == [3, "done"]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("[rules]\nmin_support = 0.05\n")
    settings = Settings.from_file(path)
    assert (settings.rules.min_support, settings.rules.min_confidence) == (0.05, 0.3)
    assert settings.alerts == Settings().alerts


@pytest.mark.parametrize("content", ["[rule]\nmin_support = 1", "[rules]\nsupport = 1"])
def test_unknown_settings_are_rejected(tmp_path, content):
    path = tmp_path / "settings.toml"
    path.write_text(content)
    with pytest.raises(ValueError, match="Unknown settings"):
        Settings.from_file(path)
