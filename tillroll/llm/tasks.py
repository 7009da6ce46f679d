"""Arrow UDF helpers for processing text on executors in size-bounded batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.llm.arrays import changes
from tillroll.sources.files import Location
from tillroll.workspace import get_shared_folder

SLICE_BYTES = 1 << 20
# Per-row overhead added to each text's size, so that slices of empty texts are also bounded.
_ROW_BYTES = 256

ColumnArrays = Sequence[Sequence | np.ndarray | pa.Array]


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over row slices of at most ``size`` bytes, excluding each slice's first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(_ROW_BYTES)
    )
    bounds = [*np.flatnonzero(changes(end_offsets // size)).tolist(), len(texts)]
    return (slice(*bound) for bound in pairwise(bounds))


def with_computed_columns(
    rows: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], ColumnArrays],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to slices of a text column and add the resulting columns.

    Existing columns with the same names are replaced. Only the text column is sent to Python.
    """
    spark_schema, arrow_schema = _prepare_task(rows.sparkSession, schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        batches = (
            _to_record_batch(compute(texts[s]), arrow_schema)
            for s in iter_slices(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Wrap the UDF in a generator so that a downstream filter cannot make Spark evaluate it twice.
    computed_cols = F.inline(
        F.array(F.arrow_udf(process_batch, spark_schema)(text_col))
    )
    return rows.drop(*spark_schema.names).select("*", computed_cols)


def map_slices(
    rows: DataFrame,
    text_col: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnArrays]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition, passed as batches sliced by the size of ``text_col``."""
    spark_schema, arrow_schema = _prepare_task(rows.sparkSession, schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (batch[s] for batch in batches for s in iter_slices(batch[text_col]))
        return (_to_record_batch(columns, arrow_schema) for columns in compute(slices))

    return rows.mapInArrow(process_partition, spark_schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], ColumnArrays],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each group. The caller is responsible for bounding group sizes."""
    spark_schema, arrow_schema = _prepare_task(rows.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(compute(group), arrow_schema)])

    return rows.groupBy(*keys).applyInArrow(process_group, spark_schema)


def _to_record_batch(columns: ColumnArrays, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, dtype)
        for values, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema)


def _prepare_task(spark: SparkSession, schema: str) -> tuple[StructType, pa.Schema]:
    _ship_library(spark.sparkContext, get_shared_folder(spark))
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


@cache
def _ship_library(context: SparkContext, folder: str) -> None:
    """Distribute this package to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{folder}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    Location(SparkSession.active(), zip_path).write_bytes(buffer.getvalue())
    context.addPyFile(zip_path)
