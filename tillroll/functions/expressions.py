"""Helpers for building column expressions as Spark SQL strings.

The library writes most expressions as SQL strings: one call passes the whole expression to Spark,
whereas building it from ``Column`` operators costs a dozen JVM calls per operator. Values from
callers or data are interpolated only through :func:`double`, :func:`text` and :func:`identifier`.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Differences below this are floating-point noise.
FLOAT_TOLERANCE = "1e-9D"


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``. Each may reference earlier aliases."""
    return [
        F.expr(f"{value} AS {identifier(name)}") for name, value in expressions.items()
    ]


def desc_nulls_last(expression: str) -> Column:
    """Return a descending sort expression with nulls last."""
    return F.expr(expression).desc()


def double(value: float) -> str:
    """Return a SQL double literal. Without the suffix, ``0.3`` would be parsed as a decimal."""
    return f"({float(value)!r}D)"


def text(value: str) -> str:
    """Return a SQL string literal. ``$`` is also escaped to prevent ``${...}`` substitution."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def finite(expression: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"if(abs({expression}) < double('inf'), {expression}, NULL)"


def struct(**fields: str) -> str:
    """Build a SQL struct from named field expressions."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def growth_percent(current: str, previous: str) -> str:
    """Return SQL for the percent change relative to ``abs(previous)``; 0 if undefined or negligible."""
    growth = f"try_divide(100 * ({current} - {previous}), abs({previous}))"
    return f"if(abs({growth}) > {FLOAT_TOLERANCE}, {growth}, 0D)"


def case_when(conditions: Mapping[str, str], otherwise: str) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    cases = " ".join(
        f"WHEN {cond} THEN {text(label)}" for label, cond in conditions.items()
    )
    return f"CASE {cases} ELSE {text(otherwise)} END"


def unpivot(label: str, value: str, expressions: Mapping[str, str]) -> Column:
    """Unpivot to one row per expression, with its name in ``label`` and result in ``value``."""
    stack_args = ", ".join(
        f"{text(name)}, {expr}" for name, expr in expressions.items()
    )
    return F.expr(f"stack({len(expressions)}, {stack_args}) AS ({label}, {value})")


def where_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where an expensive derived column is null, evaluating the column only once.

    Predicate pushdown would move a plain filter below the projection and duplicate the column's
    expression. Wrapping the column in a generator blocks the pushdown.
    """
    exploded_df = df.withColumn(column, F.expr(f"explode(array({column}))"))
    return exploded_df.filter(f"{column} IS NOT NULL")
