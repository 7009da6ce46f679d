"""Run streaming queries that incrementally update tables."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillroll.session import is_local
from tillroll.sources.files import Location
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.serving import get_serving_table
from tillroll.streaming.progress import MonitoredStream

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Defaults applied at query startup, unless already set on the session.
STREAM_DEFAULTS = {
    # Keep state on disk so that it does not have to fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Filter late events using the watermark from all prior batches. Otherwise Spark lags by one
    # batch to support chained aggregations (unused here) and reopens closed windows.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Distinct counts add a second, coarser watermark on the same events. Use the finer one.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    # Empty micro-batches produce no output in update mode.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

DEFAULT_TRIGGER = "30 seconds"

_POLL_SECONDS = 0.5
_settings_lock = threading.Lock()


class StreamingJob:
    """A group of streaming queries that share an output directory and start and stop together.

    Each query resumes from its own checkpoint. With ``trigger=None``, the job processes all
    available data and exits; otherwise it runs one micro-batch per interval until stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoints: str | None = None,
        trigger: str | None = DEFAULT_TRIGGER,
    ):
        self.spark = spark
        self.output = output
        self.checkpoints = checkpoints or f"{output}/checkpoints"
        self.trigger = trigger
        self._writers: dict[str, DataStreamWriter] = {}
        self._relays: set[str] = set()
        self._stopping = False

    def table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Open a keyed table in the job's output directory."""
        return get_serving_table(self.spark, self.output, name, keys)

    def upsert(
        self, name: str, df: DataFrame, keys: Sequence[str], keep: str | None = None
    ) -> KeyedTable:
        """Upsert ``df`` into table ``name``, deleting keys where ``keep``, if set, is not true."""
        return self.upsert_into(self.table(name, keys), name, df, keep)

    def upsert_into(
        self, table: KeyedTable, name: str, df: DataFrame, keep: str | None = None
    ) -> KeyedTable:
        """Like :meth:`upsert`, but for a table shared by queries that write disjoint keys."""
        table.declare((df.drop(keep) if keep else df).schema)
        self.for_each_batch(name, df, lambda batch_df: table.upsert(batch_df, keep))
        return table

    def for_each_batch(
        self, name: str, df: DataFrame, write_batch: Callable[[DataFrame], None]
    ) -> None:
        """Pass each micro-batch's updated rows to ``write_batch``, which must be idempotent."""
        writer = df.writeStream.outputMode("update")
        self._add(name, writer.foreachBatch(lambda batch_df, _: write_batch(batch_df)))

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Register an exactly-once Parquet sink for an append-only stream and return its path."""
        path = f"{self.output}/{name}"
        writer = df.writeStream.format("parquet").partitionBy(*partition_by)
        self._add(name, writer.option("path", path))
        return path

    def relay(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to Parquet and return a stream that reads it back.

        Each query evaluates its full plan, so this avoids recomputing expensive shared steps.
        """
        path = self.append(name, df)
        self._relays.add(name)
        Location(self.spark, path).make_folder()
        return self.spark.readStream.schema(df.schema).parquet(path)

    def run(self) -> None:
        """Run until all queries terminate or :meth:`stop` is called.

        If one query fails, the others are stopped and its error is raised.
        """
        self._stopping = False
        if self.trigger:
            self._run_together(list(self._writers), processingTime=self.trigger)
            return
        # availableNow only reads data present at startup, so upstream relays must finish first.
        for is_relay in (True, False):
            names = [
                name for name in self._writers if (name in self._relays) == is_relay
            ]
            self._run_together(names, availableNow=True)

    def stop(self) -> None:
        """Tell :meth:`run` to stop all queries and return. Safe from other threads and handlers."""
        self._stopping = True

    def _run_together(
        self, names: Sequence[str], **trigger_options: str | bool
    ) -> None:
        with ExitStack() as stack:
            running = []
            with _stream_defaults(self.spark):
                for name in names:
                    writer = self._writers[name].trigger(**trigger_options)
                    query = writer.start(
                        checkpointLocation=f"{self.checkpoints}/{name}"
                    )
                    stack.callback(query.stop)
                    running.append(MonitoredStream(name, query))
            while running and not self._stopping:
                running = [
                    stream
                    for stream in running
                    if not stream.ends_within(_POLL_SECONDS)
                ]

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        if name in self._writers:
            raise ValueError(f"The job already has a stream named {name}")
        self._writers[name] = writer


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults to the session. Queries copy the config at startup."""
    defaults = dict(STREAM_DEFAULTS)
    if is_local(spark.sparkContext):
        # Use one state store per core, and avoid spawning subprocesses for local file renames.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
    with _settings_lock, ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
