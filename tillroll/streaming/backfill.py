"""Replay historical rows through a streaming job, one delivery per micro-batch."""

import re
import time
import uuid

from pyspark.sql import DataFrame

from tillroll.sources.files import Location
from tillroll.streaming.job import StreamingJob
from tillroll.workspace import new_run_folder

_PARTITION_PREFIX = "delivery="
# Spark part file names contain the partition ID and a file counter within that partition.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.")


def write_delivery_partitions(rows: DataFrame, folder: str) -> dict[int, str]:
    """Write a new directory partitioned by ``delivery`` and return its paths by ascending ID."""
    rows.write.parquet(folder, partitionBy="delivery")
    partition_names = Location(rows.sparkSession, folder).child_names(_PARTITION_PREFIX)
    delivery_ids = sorted(
        int(name.removeprefix(_PARTITION_PREFIX)) for name in partition_names
    )
    return {
        delivery_id: f"{folder}/{_PARTITION_PREFIX}{delivery_id}"
        for delivery_id in delivery_ids
    }


def append_in_order(
    rows: DataFrame, sort_col: str, path: str, max_rows_per_file: int
) -> None:
    """Append rows already sorted by ``sort_col`` as Parquet, so a stream reads them in order.

    Tasks write files of at most ``max_rows_per_file`` rows in parallel to a hidden staging
    directory. The files are then moved into place one at a time with increasing modification
    times, which determine the order in which streams read them. If the file system cannot set
    modification times, the files are rewritten sequentially instead.
    """
    spark = rows.sparkSession
    staging_path = f"{path}/_staged-{uuid.uuid4().hex}"
    target_dir = Location(spark, path)
    staging_dir = Location(spark, staging_path)
    mtime_ms = 0
    try:
        rows.write.option("maxRecordsPerFile", max_rows_per_file).parquet(staging_path)
        for name in sorted(staging_dir.child_names("part-"), key=_part_file_sort_key):
            file, mtime_ms = staging_dir.child(name), max(
                mtime_ms + 1, time.time_ns() // 1_000_000
            )
            if file.try_dating(mtime_ms):
                file.move_to(target_dir.child(name))
            else:
                part_df = spark.read.schema(rows.schema).parquet(
                    f"{staging_path}/{name}"
                )
                part_df.coalesce(1).sortWithinPartitions(sort_col).write.parquet(
                    path, "append"
                )
    finally:
        staging_dir.remove()


def _part_file_sort_key(file_name: str) -> tuple[int, ...]:
    return tuple(map(int, _PART_FILE_PATTERN.match(file_name).groups()))


class Backfill:
    """Replay historical rows, partitioned and ordered by the integer ``delivery`` column.

    Each delivery is a directory with any number of files. It is moved into the stream's input
    directory while the job is stopped, so it is read in parallel as exactly one micro-batch on any
    file system.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        run_dir = new_run_folder(spark)
        self._waiting = write_delivery_partitions(rows, run_dir)
        self._inbox = Location(spark, run_dir).child("inbox")
        self._inbox.make_folder()
        reader = spark.readStream.schema(rows.drop("delivery").schema)
        self.stream = reader.parquet(f"{run_dir}/inbox/*")

    def run(self, job: StreamingJob) -> None:
        """Run a job on :attr:`stream` once per delivery; each run resumes from its checkpoints."""
        if job.trigger is not None:
            raise ValueError(
                "A backfill needs a job that ends when it has caught up: trigger=None"
            )
        for delivery_id in list(self._waiting):
            Location(job.spark, self._waiting.pop(delivery_id)).move_to(
                self._inbox.child(str(delivery_id))
            )
            job.run()
