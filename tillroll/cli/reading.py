"""Commands that query the serving tables or a source data directory."""

from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.results import ServingTables
from tillroll.queries.catalogue import all_queries
from tillroll.sources.formats import export_csv


def minutes(count: str) -> timedelta:
    """Parse a look-back duration given in minutes on the command line."""
    return timedelta(minutes=float(count))


# Maps each view parameter to its CLI argument and argparse options. The views define the defaults.
_PARAMETERS = {
    "name": ("name", {"metavar": "TABLE", "help": "any table in OUTPUT/serving"}),
    "key": ("key", {}),
    "stock_code": ("stock_code", {}),
    "condition": ("--where", {"dest": "condition", "help": "a condition in Spark SQL"}),
    "after": ("--after", {"help": "the last key of the page before"}),
    "search": ("--search", {"help": "part of a product code"}),
    "product": ("--product", {"help": "part of a product code"}),
    "min_confidence": ("--min-confidence", {"type": float}),
    "min_lift": ("--min-lift", {"type": float}),
    "min_support": ("--min-support", {"type": float}),
    "by": ("--by", {"choices": ("segment", "cluster_label")}),
    "now": (
        "--now",
        {"type": datetime.fromisoformat, "help": "ISO 8601, in UTC unless it says"},
    ),
    "look_back": ("--look-back", {"type": minutes, "metavar": "MINUTES"}),
    "limit": ("--limit", {"type": int}),
    "page": ("--page", {"type": int, "help": "from 1; by default all pages"}),
    "page_size": ("--page-size", {"type": int}),
}

_VIEWS = {
    "overview": (ServingTables.overview, ()),
    "lookup": (ServingTables.lookup, ("name", "key")),
    "search": (ServingTables.search, ("name", "condition", "after", "limit")),
    "pages": (ServingTables.pages, ("name", "page_size", "page")),
    "superseded": (ServingTables.superseded, ("name",)),
    "forecast": (ServingTables.forecast, ("stock_code",)),
    "stock-needs": (ServingTables.stock_needs, ("search", "limit")),
    "rules": (
        ServingTables.rules,
        ("min_confidence", "min_lift", "min_support", "product", "limit"),
    ),
    "segments": (ServingTables.segments, ("by",)),
    "cluster-labels": (ServingTables.cluster_labels, ()),
    "revenue": (ServingTables.revenue, ("now", "look_back", "limit")),
    "top-products": (ServingTables.top_products, ("now", "look_back", "limit")),
    "headlines": (ServingTables.headlines, ("now", "look_back")),
    "countries": (ServingTables.countries, ("now", "look_back")),
    "best-sellers": (ServingTables.best_sellers, ("now", "look_back", "limit")),
    "alerts": (ServingTables.alerts, ("now", "look_back", "limit")),
    "alert-summary": (ServingTables.alert_summary, ()),
}


def add_commands(add_parser: Callable[..., ArgumentParser]) -> None:
    """Register ``show`` and ``query``, with one subcommand per view or query."""
    output = ArgumentParser(add_help=False)
    output.add_argument("--rows", type=int, default=40, help="how many rows to print")
    output.add_argument(
        "--export", help="new folder to which all rows are written as CSV"
    )

    show = add_parser("show", help="read the tables that the jobs have published")
    views = show.add_subparsers(title="views", metavar="VIEW", required=True)
    for name, (method, parameters) in _VIEWS.items():
        view_parser = views.add_parser(
            name, parents=[output], help=_get_help_text(method)
        )
        view_parser.add_argument(
            "--output", required=True, help="the output folder of the jobs"
        )
        for flag, kwargs in map(_PARAMETERS.get, parameters):
            view_parser.add_argument(flag, default=SUPPRESS, **kwargs)
        view_parser.set_defaults(action=_run_show, view=method, parameters=parameters)

    query = add_parser("query", help="run a ready-made query over a data folder")
    queries = query.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, function in all_queries().items():
        query_parser = queries.add_parser(
            name, parents=[output], help=_get_help_text(function)
        )
        query_parser.add_argument(
            "--data", required=True, help="folder with the shop's tables"
        )
        query_parser.set_defaults(action=_query, query=function)


def _get_help_text(function: Callable) -> str:
    return (
        (function.__doc__ or "").partition("\n")[0].replace("``", "").replace("%", "%%")
    )


def _run_show(spark: SparkSession, options: Namespace) -> None:
    option_values = {"now": datetime.now(UTC)} | vars(options)
    kwargs = {
        name: option_values[name]
        for name in options.parameters
        if name in option_values
    }
    _output_rows(options.view(ServingTables(spark, options.output), **kwargs), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    _output_rows(options.query(spark, options.data), options)


def _output_rows(rows: DataFrame, options: Namespace) -> None:
    if options.export:
        rows = export_csv(rows, options.export)
    rows.show(options.rows, truncate=40)
