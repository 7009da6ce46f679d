"""Merge-on-read upserts on plain Parquet: append changes and read the latest row per key."""

import threading
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.expressions import named_columns
from tillroll.sources.files import Location
from tillroll.workspace import create_local_dataframe

_LOAD_PREFIX = "load=v"
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class LoadReport(NamedTuple):
    """Counts of rows written by a bulk load and rows rejected for a null key."""

    loaded: int
    failed: int


class _Load(NamedTuple):
    """A load directory covering table versions ``first`` through ``last``."""

    last: int
    first: int
    name: str

    @classmethod
    def new(cls, first: int, last: int) -> "_Load":
        return cls(last, first, f"{_LOAD_PREFIX}{last:012d}-{first}-{uuid.uuid4().hex}")

    @classmethod
    def parse(cls, name: str) -> "_Load":
        last, first, _ = name.removeprefix(_LOAD_PREFIX).split("-")
        return cls(int(last), int(first), name)


class KeyedTable:
    """A merge-on-read table of versioned Parquet loads, resolved to the latest row per key.

    Each write appends one load, so its cost scales with the change rather than the table size. A
    load becomes visible only once Spark writes its success marker, so writes are atomic, even on
    object stores. Upserts are idempotent, which makes micro-batch retries safe. Null is a valid
    key value.

    Only one application may write to a table at a time. Its threads must share one instance and
    write disjoint sets of keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_loads: int = 30
    ):
        """Initialize the table at ``path``. Compaction triggers at ``max_loads`` active loads."""
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)
        self._folder = Location(spark, path)
        self._max_loads = max_loads
        self._schema: str | None = None
        self._lock = threading.Lock()
        self._unfinished: set[_Load] = set()
        self._own_loads: set[_Load] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table, reading its key columns from the latest load's metadata."""
        load_names = Location(spark, path).complete_child_names(_LOAD_PREFIX)
        if not load_names:
            raise FileNotFoundError(f"No table has been written at {path}")
        latest_df = spark.read.parquet(f"{path}/{load_names[-1]}")
        table = cls(spark, path, latest_df.schema["_deleted"].metadata["keys"])
        table.declare(latest_df.drop("_deleted").schema)
        return table

    def declare(self, schema: StructType) -> None:
        """Set the schema so that reads before the first load return an empty DataFrame."""
        self._schema = schema.toNullable().toDDL()

    def exists(self) -> bool:
        """Return whether the table has a committed load, even an empty one."""
        return bool(self._current_loads())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, valid until two more compactions have run."""
        loads = self._current_loads()
        if loads:
            return self._newest(loads).filter("NOT _deleted").drop("_deleted")
        if self._schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return create_local_dataframe(self.spark, [], self._schema)

    def upsert(self, rows: DataFrame, keep: str | None = None) -> None:
        """Insert or fully replace rows by key. ``rows`` must have at most one row per key.

        ``keep`` names a boolean column that is not stored. Where it is false or null, the row's
        key is deleted from the table instead.
        """
        loads = self._current_loads()
        if keep is None:
            self._add_load(_mark_not_deleted(rows))
        else:
            changes_df = rows.withColumn(
                "_deleted", F.expr(f"{keep} IS NOT TRUE")
            ).drop(keep)
            self._add_load(self._without_idle_removals(changes_df, loads))
        if len(loads) + 1 >= self._max_loads:
            self.compact()

    def load(self, rows: DataFrame) -> LoadReport:
        """Upsert the rows with non-null keys and return the loaded and rejected counts."""
        has_key = " AND ".join(f"{key} IS NOT NULL" for key in self.keys)
        counts = named_columns(
            loaded=f"count_if({has_key})", failed=f"count_if(NOT ({has_key}))"
        )
        observation = Observation()
        self.upsert(rows.observe(observation, *counts).filter(has_key))
        return LoadReport(**observation.get)

    def patch(self, changes_df: DataFrame) -> None:
        """Update existing rows by key with the non-null values in ``changes_df``."""
        existing_df = self.read()
        exprs = {
            name: (
                f"coalesce(new.{name}, old.{name})"
                if name in changes_df.columns
                else f"old.{name}"
            )
            for name in existing_df.columns
        }
        self.upsert(
            self._match(existing_df, changes_df, "inner").select(
                *named_columns(**exprs)
            )
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with the given keys, ignoring keys that do not exist."""
        matched_df = self._match(self.read(), keys, "left_semi")
        self.upsert(matched_df.withColumn("_keep", F.lit(False)), keep="_keep")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from :meth:`read`."""
        self._add_load(_mark_not_deleted(rows), replaces_all=True)

    def compact(self) -> None:
        """Merge loads into one to reduce read amplification.

        An old load that is larger than all newer loads combined is skipped. Each row is therefore
        rewritten only a logarithmic number of times, however long a stream appends to the table.

        Loads written by this instance are deleted one compaction after they are merged, giving
        active readers time to finish. Loads from earlier runs are not deleted.
        """
        with self._lock:
            active = self._current_loads()
            to_merge = [
                load
                for load in active
                if all(load < other for other in self._unfinished)
            ]
            if len(to_merge) < 2:
                return
            sizes = [self._folder.child(load.name).size_bytes() for load in to_merge]
            while len(to_merge) > 2 and sizes[0] > sum(sizes[1:]):
                del to_merge[0], sizes[0]
            merged_df = self._newest(to_merge)
            if to_merge[0] == active[0]:
                merged_df = merged_df.filter("NOT _deleted")
            compacted_load = _Load.new(to_merge[0].first, to_merge[-1].last)
            self._write(merged_df, compacted_load)
            expired = self._own_loads - {*active, *self._unfinished}
            for load in expired:
                self._folder.child(load.name).remove()
            self._own_loads = (self._own_loads - expired) | {compacted_load}

    def size_bytes(self) -> int:
        """Return the total size of the active loads in bytes."""
        return sum(
            self._folder.child(load.name).size_bytes() for load in self._current_loads()
        )

    def superseded_folders(self) -> list[str]:
        """Return superseded load paths, which a retention job may delete after a grace period."""
        committed_names = self._folder.complete_child_names(_LOAD_PREFIX)
        active_names = {load.name for load in self._current_loads()}
        return [
            f"{self.path}/{name}"
            for name in committed_names
            if name not in active_names
        ]

    def _without_idle_removals(
        self, df: DataFrame, loads: Sequence[_Load]
    ) -> DataFrame:
        """Drop tombstones for keys not in the table, such as groups that never raised an alert."""
        if not loads:
            return df.filter("NOT _deleted")
        keys_df = (
            self._newest(loads)
            .filter("NOT _deleted")
            .selectExpr(*self.keys, "true AS _stored")
        )
        return (
            self._match(df, keys_df, "left")
            .filter("_stored OR NOT _deleted")
            .select("old.*")
        )

    def _current_loads(self) -> list[_Load]:
        """Return the active loads (committed and not superseded), oldest first."""
        loads = map(_Load.parse, self._folder.complete_child_names(_LOAD_PREFIX))
        active: list[_Load] = []
        for load in sorted(loads, key=lambda load: (-load.last, load.first)):
            if not active or load.last < active[0].first:
                active.insert(0, load)
        return active

    def _add_load(self, df: DataFrame, replaces_all: bool = False) -> None:
        with self._lock:
            loads = [
                *map(_Load.parse, self._folder.child_names(_LOAD_PREFIX)),
                *self._unfinished,
            ]
            version = max((load.last for load in loads), default=0) + 1
            load = _Load.new(1 if replaces_all else version, version)
            self._unfinished.add(load)
            self._own_loads.add(load)
        try:
            self._write(df, load)
        finally:
            with self._lock:
                self._unfinished.remove(load)
        self.declare(df.drop("_deleted").schema)

    def _write(self, df: DataFrame, load: _Load) -> None:
        # Sort by time and key so lookups and recent-data queries can skip files on min/max stats.
        timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
        sorted_df = df.sortWithinPartitions(*timestamp_cols[:1], *self.keys)
        output_df = sorted_df.withMetadata("_deleted", {"keys": self.keys})
        output_df.write.option(_SUCCESS_MARKER_CONF, True).parquet(
            f"{self.path}/{load.name}"
        )

    def _scan(self, loads: Sequence[_Load]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            reader = reader.schema(f"{self._schema}, _deleted boolean, load string")
        return reader.parquet(*(f"{self.path}/{load.name}" for load in loads))

    def _match(self, old_df: DataFrame, new_df: DataFrame, how: str) -> DataFrame:
        join_condition = " AND ".join(f"old.{key} <=> new.{key}" for key in self.keys)
        return old_df.alias("old").join(
            new_df.alias("new"), F.expr(join_condition), how
        )

    def _newest(self, loads: Sequence[_Load]) -> DataFrame:
        """Return the latest row or tombstone per key, without ranking the large base load."""
        df = self._scan(loads[:1])
        if len(loads) > 1:
            changes_df = self._scan(loads[1:])
            rank = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY load DESC)"
            latest_df = (
                changes_df.withColumn("_age", F.expr(rank))
                .filter("_age = 1")
                .drop("_age")
            )
            df = self._match(df, changes_df, "left_anti").unionByName(latest_df)
        return df.drop("load")


def _mark_not_deleted(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_deleted", F.lit(False))
