"""Apply a keyed change log to a table.

A change record has the table's columns, plus ``change_id``, ``changed_at`` and ``change_kind``:

* ``index`` upserts the full row, including nulls;
* ``update`` applies its non-null values to an existing row;
* ``delete`` removes the row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.expressions import named_columns


def _is_valid_change(key: str) -> str:
    return f"({key} IS NOT NULL AND change_kind IN ('index', 'update', 'delete'))"


def refused_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the changes with a null key or a missing or unknown ``change_kind``."""
    return changes.filter(f"{_is_valid_change(key)} IS NOT TRUE")


def apply_changes(
    table: DataFrame, changes: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Merge changes into the table as if applied in ``changed_at``, ``change_id`` order.

    The log is aggregated rather than replayed. A row exists if its last ``index`` follows its last
    ``delete``, and each field takes its value from the last change that sets it. These ``max_by``
    aggregates are partially computed before the shuffle, however many changes a key has.
    ``last_change_id`` identifies the last change applied to a row.
    """
    # Treat existing rows as inserts with a null timestamp, which sorts before every change.
    existing = table.withColumnRenamed("last_change_id", "change_id").withColumn(
        "change_kind", F.expr("'index'")
    )
    change_log = changes.filter(_is_valid_change(key)).unionByName(
        existing, allowMissingColumns=True
    )

    def latest_value(value: str, condition: str = "true") -> str:
        return (
            f"max_by({value}, struct(changed_at, change_id)) FILTER (WHERE {condition})"
        )

    values = {
        name: latest_value(name, f"change_kind = 'index' OR {name} IS NOT NULL")
        for name in fields
    }
    exists = latest_value("change_kind = 'index'", condition="change_kind <> 'update'")
    return (
        change_log.groupBy(key)
        .agg(
            *named_columns(
                **values, last_change_id=latest_value("change_id"), _exists=exists
            )
        )
        .filter("_exists")
        .drop("_exists")
    )
