"""Explicit schemas. Schema inference would require an extra scan and drop leading zeros."""

from collections.abc import Mapping

LINE_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "string",
    "unit_price": "double",
    "customer_id": "string",
    "country": "string",
}

MESSAGE_TYPES = LINE_TYPES | {"total_amount": "double", "event_time": "string"}

# Column names used by the point-of-sale system in CSV headers and JSON order messages.
SOURCE_COLUMN_NAMES = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
    "total_amount": "TotalAmount",
    "event_time": "EventTime",
}

TABLE_TYPES = {
    "invoice_lines": LINE_TYPES,
    "invoice_exports": {
        "file_name": "string",
        "line_no": "bigint",
        "raw_line": "binary",
    },
    "topic_messages": {
        "topic_offset": "bigint",
        "topic_partition": "bigint",
        "message_key": "string",
        "payload": "string",
        "received_at": "timestamp",
    },
    "purchase_events": {
        "event_id": "bigint",
        **LINE_TYPES,
        "total_amount": "double",
        "event_time": "timestamp",
        "received_at": "timestamp",
    },
    "product_names": {"stock_code": "string", "description": "string"},
    "stock_levels": {"stock_code": "string", "current_stock": "int", "shelf": "string"},
    "stock_changes": {
        "change_id": "bigint",
        "changed_at": "timestamp",
        "change_kind": "string",
        "stock_code": "string",
        "current_stock": "int",
        "shelf": "string",
    },
    "holiday_calendar": {"holiday_date": "date", "holiday_name": "string"},
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def with_source_column_names(column_types: Mapping[str, str]) -> dict[str, str]:
    """Return the column types keyed by their source system column names."""
    return {SOURCE_COLUMN_NAMES[name]: dtype for name, dtype in column_types.items()}
