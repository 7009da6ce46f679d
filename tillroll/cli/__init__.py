"""Command-line interface. Each module registers subcommands with an ``action`` handler."""

import argparse
import logging
from collections.abc import Sequence

from tillroll.cli import batch, live, reading
from tillroll.session import build_session
from tillroll.settings import Settings


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail analytics on PySpark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument(
        "--settings", type=_settings, default=Settings(), metavar="FILE.toml"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (batch, live, reading):
        module.add_commands(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    return options.action(build_session(master=options.master), options) or 0


def _settings(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
