"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from tillroll.queries.catalogue import all_queries
from tillroll.settings import Settings

ROOT = Path(__file__).resolve().parents[1]


def test_readme_examples_run(spark, data_dir, tmp_path):
    namespace = {"spark": spark, "data_dir": data_dir, "output": str(tmp_path)}
    for example in re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    ):
        exec(example, namespace)
    assert not namespace["stock"].isEmpty()
    assert not namespace["table"].read().isEmpty()


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`", (ROOT / "docs/queries.md").read_text(), re.MULTILINE
    )
    assert documented == list(all_queries())


def test_example_settings_match_defaults():
    assert Settings.from_file(ROOT / "settings.example.toml") == Settings()
