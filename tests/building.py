"""Builders for small test tables. Rows have defaults, so tests only specify overrides."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_lines
from tillroll.sources.schemas import TABLE_TYPES
from tillroll.sources.tables import read_stream_with_schema, get_table_path
from tillroll.streaming.job import StreamingJob
from tillroll.workspace import create_local_dataframe

NAN, INFINITY = float("nan"), float("inf")
MONDAY = date(2024, 1, 1)
NOON = datetime(2024, 12, 10, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Start above the IDs in the sample tables to avoid collisions.
_ids = count(10**12)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return MONDAY + timedelta(days=offset)


def at(minutes: float) -> datetime:
    """Return the UTC timestamp ``minutes`` after ``NOON``."""
    return NOON + timedelta(minutes=minutes)


def line(**overrides: object) -> dict:
    """Build an invoice line whose defaults pass cleaning."""
    return {
        "invoice_no": "1001",
        "stock_code": "A",
        "description": "MUG",
        "quantity": 1,
        "invoice_date": "2024-01-01 09:30:00",
        "unit_price": 2.0,
        "customer_id": "C1",
        "country": "UK",
    } | overrides


def event(minutes: float, **overrides: object) -> dict:
    """Build a purchase event that occurs ``minutes`` after ``NOON`` and arrives on time."""
    timestamps = {"event_time": at(minutes), "received_at": at(minutes)}
    return line(event_id=next(_ids), total_amount=2.0, **timestamps) | overrides


def message(payload: str | dict | None) -> dict:
    """Build an order topic message, serializing dict payloads as JSON."""
    raw_payload = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "topic_partition": 0,
        "topic_offset": next(_ids),
        "payload": raw_payload,
        "received_at": NOON,
    }


def order(minutes: float, **overrides: object) -> dict:
    """Build a well-formed order topic message with an event time ``minutes`` after ``NOON``."""
    defaults = {
        "StockCode": "A",
        "Description": "MUG",
        "Quantity": 1,
        "TotalAmount": 2.0,
    }
    customer = {"CustomerID": "C1", "Country": "UK"}
    return message(
        defaults | customer | {"EventTime": f"{at(minutes).isoformat()}Z"} | overrides
    )


def make_stock_change(
    minutes: float, change_kind: str | None, stock_code: str | None, **overrides: object
) -> dict:
    """Build a change record for the stock levels table."""
    change = {
        "change_id": next(_ids),
        "changed_at": at(minutes),
        "change_kind": change_kind,
    }
    return change | {"stock_code": stock_code} | overrides


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_TYPES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_table(folder: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Write rows to the named Parquet table in ``folder`` and return its path."""
    path = get_table_path(str(folder), table_name)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return path


def cleaned(spark: SparkSession, lines: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of invoice lines and clean it."""
    return clean_lines(make_dataframe(spark, "invoice_lines", lines))


def make_basket_lines(baskets: Iterable[Iterable[str]]) -> list[dict]:
    """Build invoice lines with one invoice per basket, numbered from 0."""
    return [
        line(invoice_no=str(invoice_no), stock_code=stock_code)
        for invoice_no, basket in enumerate(baskets)
        for stock_code in basket
    ]


def daily(spark: SparkSession, **series: Sequence[int]) -> DataFrame:
    """Build daily sales from per-product quantities starting on ``MONDAY``, omitting zeros."""
    rows = [
        (stock_code, day(offset), int(quantity))
        for stock_code, quantities in series.items()
        for offset, quantity in enumerate(quantities)
        if quantity
    ]
    return create_local_dataframe(
        spark, rows, "stock_code string, sale_date date, quantity bigint"
    )


class MicroBatchSource:
    """A file source that feeds a streaming job one micro-batch at a time."""

    def __init__(
        self, spark: SparkSession, folder: Path, table_name: str = "purchase_events"
    ):
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.stream = read_stream_with_schema(spark, str(self.inbox), table_name)
        self.job = StreamingJob(spark, str(folder / "output"), trigger=None)
        self._table = table_name

    def deliver(self, *rows: dict) -> None:
        """Add an input file atomically, staging it under a hidden name that streams ignore."""
        staging_path = self.inbox / "_arriving"
        pq.write_table(make_arrow_table(self._table, rows), staging_path)
        staging_path.rename(self.inbox / f"{next(_ids)}.parquet")

    def process(self, *rows: dict) -> None:
        """Add rows and run the job over them, restarting it from its checkpoints."""
        self.deliver(*rows)
        self.job.run()
