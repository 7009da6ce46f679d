"""Data quality checks for any table.

Checks return findings with the columns ``check_name``, ``column_name``, ``issue_count``,
``issue_pct`` and ``total_rows``. Passing checks also produce a row.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tillroll.functions.expressions import (
    double,
    identifier,
    named_columns,
    struct,
    text,
)

Ranges = Mapping[str, tuple[float | None, float | None]]

# Maps (check name, column name) to the SQL expression that counts its issues.
_IssueCounts = dict[tuple[str, str], str]


def validate(
    df: DataFrame,
    keys: Sequence[str],
    expected_types: Mapping[str, str],
    ranges: Ranges,
) -> DataFrame:
    """Check for missing values, type mismatches, out-of-range values and duplicate keys.

    The first three checks share one scan. Missing columns are reported by the type check and
    skipped by the others.
    """
    count_exprs = (
        _missing_counts(df)
        | _type_mismatch_counts(df, expected_types)
        | _out_of_range_counts(df, ranges)
    )
    findings = _build_findings(df, count_exprs)
    if set(keys) <= set(df.columns):
        return findings.unionByName(count_duplicate_keys(df, keys))
    return findings


def missing_values(df: DataFrame) -> DataFrame:
    """Count nulls and NaNs in every column."""
    return _build_findings(df, _missing_counts(df))


def count_type_mismatches(
    df: DataFrame, expected_types: Mapping[str, str]
) -> DataFrame:
    """Report one issue for each expected column that is missing or has the wrong type."""
    return _build_findings(df, _type_mismatch_counts(df, expected_types))


def range_violations(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Count values outside each column's inclusive (min, max) range. None means unbounded."""
    return _build_findings(df, _out_of_range_counts(df, ranges))


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the distinct keys that appear in more than one row."""
    count_exprs = {("duplicates", ",".join(keys)): "count_if(_copies > 1)"}
    return _build_findings(
        _count_rows_by_key(df, keys), count_exprs, total="sum(_copies)"
    )


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Count the rows that deduplicating on all columns would remove."""
    count_exprs = {("duplicates", "*"): "sum(_copies - 1)"}
    return _build_findings(
        _count_rows_by_key(df, df.columns), count_exprs, total="sum(_copies)"
    )


def list_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its total, distinct and exact-duplicate row counts."""
    return (
        _count_rows_by_key(df, df.columns)
        .groupBy(*keys)
        .agg(
            *named_columns(
                line_count="sum(_copies)",
                distinct_lines="count(*)",
                exact_copies="line_count - distinct_lines",
            )
        )
        .filter("line_count > 1")
    )


def count_orphans(
    child_tables: Mapping[str, DataFrame],
    parent_tables: Mapping[str, DataFrame],
    key: str,
) -> DataFrame:
    """Count child rows whose key is missing from the parent, for each child/parent table pair.

    Rows with a null key are always orphans. All tables are counted by key in a single aggregation
    instead of one anti-join per pair, so skewed keys are partially aggregated before the shuffle.
    """
    tables = [*child_tables.values(), *parent_tables.values()]
    tagged_dfs = (
        df.select(*named_columns(key=key, source=str(i))) for i, df in enumerate(tables)
    )
    key_counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("key")
        .agg(
            *named_columns(
                **{f"rows_{i}": f"count_if(source = {i})" for i in range(len(tables))}
            )
        )
    )
    pair_structs = [
        struct(
            child_table=text(child_name),
            parent_table=text(parent_name),
            total_records=f"coalesce(sum(rows_{child_idx}), 0)",
            orphaned_records=f"coalesce(sum(if(rows_{parent_idx} = 0 OR key IS NULL, rows_{child_idx}, 0)), 0)",
            orphaned_codes=f"count_if(rows_{child_idx} > 0 AND rows_{parent_idx} = 0 AND key IS NOT NULL)",
        )
        for child_idx, child_name in enumerate(child_tables)
        for parent_idx, parent_name in enumerate(parent_tables, start=len(child_tables))
    ]
    return (
        key_counts.agg(*named_columns(pairs=f"array({', '.join(pair_structs)})"))
        .selectExpr("inline(pairs)")
        .select(
            "*",
            *named_columns(orphaned_pct=_percent("orphaned_records", "total_records")),
        )
    )


def _count_rows_by_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*map(identifier, columns)).agg(*named_columns(_copies="count(*)"))


def _missing_counts(df: DataFrame) -> _IssueCounts:
    count_exprs = {}
    for name, dtype in df.dtypes:
        column = identifier(name)
        value_expr = (
            f"nanvl({column}, NULL)" if dtype in ("float", "double") else column
        )
        count_exprs["missing_values", name] = f"count_if({value_expr} IS NULL)"
    return count_exprs


def _type_mismatch_counts(
    df: DataFrame, expected_types: Mapping[str, str]
) -> _IssueCounts:
    actual_types = dict(df.dtypes)
    return {
        ("data_types", name): f"{actual_types.get(name) != dtype:d}"
        for name, dtype in expected_types.items()
    }


def _out_of_range_counts(df: DataFrame, ranges: Ranges) -> _IssueCounts:
    count_exprs = {}
    for name, (min_value, max_value) in ranges.items():
        if name in df.columns:
            value_expr = f"nanvl(try_cast({identifier(name)} AS DOUBLE), NULL)"
            below_min = (
                "false" if min_value is None else f"{value_expr} < {double(min_value)}"
            )
            above_max = (
                "false" if max_value is None else f"{value_expr} > {double(max_value)}"
            )
            count_exprs["range_violations", name] = (
                f"count_if({below_min} OR {above_max})"
            )
    return count_exprs


def _build_findings(
    df: DataFrame, count_exprs: _IssueCounts, total: str = "count(*)"
) -> DataFrame:
    if not count_exprs:
        raise ValueError("The table has none of the columns to check")
    finding_structs = ", ".join(
        struct(
            check_name=text(check),
            column_name=text(column),
            issue_count=f"nvl({count_expr}, 0L)",
        )
        for (check, column), count_expr in count_exprs.items()
    )
    pct_expr = (
        f"if(check_name = 'data_types', NULL, {_percent('issue_count', 'total_rows')})"
    )
    return (
        df.agg(
            *named_columns(
                found=f"array({finding_structs})", total_rows=f"coalesce({total}, 0)"
            )
        )
        .selectExpr("inline(found)", "total_rows")
        .select(
            "check_name",
            "column_name",
            "issue_count",
            *named_columns(issue_pct=pct_expr),
            "total_rows",
        )
    )


def _percent(numerator: str, denominator: str) -> str:
    return f"coalesce(round(try_divide(100 * {numerator}, {denominator}), 2), 0)"
