"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.awkward_rows import EDGE_CASE_ROWS
from tests.building import make_arrow_table
from tillroll.session import build_session
from tillroll.sources.schemas import TABLE_TYPES
from tillroll.sources.tables import get_table_path
from tillroll.workspace import CHECKPOINT_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local Spark session that retries a failed task once.

    The session time zone is deliberately far from UTC, since results must not depend on it.
    """
    spark_conf = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session("tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(
    spark: SparkSession, request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Run a test twice: once allowing broadcast joins and once forcing shuffle joins."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    if request.param == "shuffled":
        monkeypatch.setattr("tillroll.workspace.MAX_BROADCAST_ROWS", -1)
        spark.conf.set(conf_key, "-1")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the medium-sized sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the sample tables with the edge-case rows appended and return their directory."""
    output_dir = str(tmp_path_factory.mktemp("tables"))
    for name in TABLE_TYPES:
        edge_cases = make_arrow_table(name, EDGE_CASE_ROWS[name])
        sample = pq.read_table(
            get_table_path(sample_dir, name), columns=edge_cases.column_names
        )
        combined = pa.concat_tables([sample.cast(edge_cases.schema), edge_cases])
        pq.write_table(combined, get_table_path(output_dir, name))
    return output_dir
