"""Test the execution properties required to run corpus operators on a cluster."""

import os
import re
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

import tillroll
from tests.comparing import assert_rows_equal, normalize_rows
from tests.llm.building import documents
from tillroll.llm import queries
from tillroll.llm.corpus import read_corpus
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.sharding import shuffle_into_shards
from tillroll.llm.tasks import iter_slices
from tillroll.workspace import get_shared_folder


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def get_physical_plan(query):
        query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return get_physical_plan


def unwritten_shards(spark, data_dir):
    return shuffle_into_shards(read_corpus(spark, data_dir), 4)


def clean_documents(spark, data_dir):
    return queries.benchmark_contamination(spark, data_dir).where("NOT contaminated")


@pytest.mark.parametrize("query", [unwritten_shards, queries.quality_verdicts])
def test_sharding_and_quality_rules_use_no_python_udfs(plan_of, query):
    assert not re.search("Python|Pandas|Arrow", plan_of(query))


@pytest.mark.parametrize(
    "query", [clean_documents, queries.page_articles, queries.unigram_token_counts]
)
def test_plan_evaluates_udf_once_without_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "source" not in plan.partition("ReadSchema")[2]


def test_slices_respect_byte_and_row_limits():
    texts = pa.array(["x" * 5000, *[None] * 20, *["y" * 400] * 4])
    batches = [
        texts[row_slice].to_pylist() for row_slice in iter_slices(texts, size=1000)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert max(map(len, batches)) <= 4
    assert max(sum(len(text or "") for text in batch[1:]) for batch in batches) <= 1000


def test_operator_cleans_up_intermediate_tables(spark):
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_markers = set(folder.rglob("_SUCCESS"))
    remove_repeats(documents(spark, ["the same", "the same"]), 4)
    assert len(set(folder.rglob("_SUCCESS")) - existing_markers) == 1


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    docs = documents(spark, [f"text number {i % 7}" for i in range(30)])
    flaky_df = docs.mapInArrow(fail_first_attempt, docs.schema)
    for operator in (shuffle_into_shards, remove_repeats):
        assert_rows_equal(operator(flaky_df, 13), normalize_rows(operator(docs, 13)))


def test_tasks_run_without_library_installed_on_executors(tmp_path):
    script = f"""import sys
sys.path.append({str(Path(tillroll.__file__).parents[1])!r})
from tillroll.llm.extraction import extract_articles
from tillroll.session import build_session
pages = build_session(master="local[1]").sql("SELECT '<p>Hello.' AS html")
print(extract_articles(pages).first().text)"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, env=env
    )
    assert stdout.split()[-1] == b"Hello."
