"""Validation job: data quality checks on a batch of raw invoice lines."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from tillroll.operators.cleaning import OUTLIER_LIMIT
from tillroll.operators.quality import validate
from tillroll.sources.files import Location
from tillroll.sources.schemas import LINE_TYPES
from tillroll.workspace import create_local_dataframe

log = logging.getLogger(__name__)

LINE_KEY = ("invoice_no", "stock_code")
ALLOWED_RANGES = {"quantity": (0, OUTLIER_LIMIT), "unit_price": (0, OUTLIER_LIMIT)}
EXPECTED_TYPES = {name: LINE_TYPES[name] for name in (*LINE_KEY, *ALLOWED_RANGES)}


def validate_lines(lines: DataFrame, report_path: str) -> DataFrame:
    """Run all checks, log a warning for each failed check, write a report and return the results."""
    results_df = validate(lines, LINE_KEY, EXPECTED_TYPES, ALLOWED_RANGES)
    results = results_df.collect()
    for row in results:
        if row.issue_count:
            log.warning(
                "%s in %s: %d", row.check_name, row.column_name, row.issue_count
            )
    Location(lines.sparkSession, report_path).write_text(render_report(results))
    return create_local_dataframe(
        lines.sparkSession, results, results_df.schema.toNullable().toDDL()
    )


def render_report(results: Sequence[Row]) -> str:
    """Format the validation results as text, with one section per check."""
    sections: dict[str, list[str]] = {}
    for row in results:
        status = f"{row.issue_count:,} found" if row.issue_count else "ok"
        pct_suffix = (
            f" ({row.issue_pct:.2f}%)" if row.issue_count and row.issue_pct else ""
        )
        sections.setdefault(row.check_name, []).append(
            f"  {row.column_name}: {status}{pct_suffix}"
        )
    report_lines = [f"Validation of {results[0].total_rows:,} invoice lines"]
    for check_name, entries in sections.items():
        report_lines += ["", check_name.replace("_", " ").capitalize(), *entries]
    return "\n".join(report_lines) + "\n"
