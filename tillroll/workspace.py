"""Reliable checkpoints for intermediate results, stored under ``spark.checkpoint.dir``.

Any result that a job reads more than once is written there, so losing an executor causes task
retries rather than a job failure.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tillroll.functions.expressions import named_columns
from tillroll.session import is_local, get_parallelism

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000

T = TypeVar("T")

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, which all executors must be able to access.

    Only a local session may leave it unconfigured, and gets a temporary directory removed on exit.
    """
    with _folder_lock:
        return _init_checkpoint_dir(
            spark.sparkContext, spark.conf.get(CHECKPOINT_SETTING, None)
        )


@cache
def _init_checkpoint_dir(context: SparkContext, configured: str | None) -> str:
    if configured or context.getCheckpointDir() is None:
        context.setCheckpointDir(configured or _create_temp_folder(context))
    return context.getCheckpointDir()


def _create_temp_folder(context: SparkContext) -> str:
    if not is_local(context):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillroll-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory for one run's tables."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return the checkpointed DataFrame."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute global aggregates in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, *named_columns(**measures)))
    return checkpointed, observation.get


def prepare_join_side(rows: DataFrame, weight: str = "1") -> DataFrame:
    """Checkpoint the small side of a join and add a broadcast hint if it is within the limit.

    ``weight`` is a SQL expression for a row's size relative to a narrow row. Above the limit the join
    shuffles, and adaptive query execution splits skewed partitions.
    """
    checkpointed, metrics = checkpoint_with_metrics(
        rows, size=f"coalesce(sum({weight}), 0)"
    )
    return broadcast_if_small(checkpointed, metrics["size"])


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint unless ``count`` exceeds ``MAX_BROADCAST_ROWS``. Assumes narrow rows."""
    return rows.hint("broadcast") if count <= MAX_BROADCAST_ROWS else rows


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame before expensive parsing if most cores would otherwise be idle."""
    parallelism = get_parallelism(rows.sparkSession)
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, such as model parameters or a job report."""
    struct = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
