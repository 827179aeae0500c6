"""Command-line interface with one subcommand per job."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from moodwire.catalog import get_named_queries
from moodwire.cli import batch, streams
from moodwire.cli.arguments import spark_conf_arg
from moodwire.plans.report import RefusedFilesError
from moodwire.session import build_session
from moodwire.sources.workspace import freeing_stages


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in get_named_queries().items():
            print(f"{name}: {query_fn.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("moodwire").setLevel(logging.INFO)
    try:
        spark = build_session(f"moodwire {args.command}", dict(args.conf))
        freeing_stages(args.run)(spark, args)
    except RefusedFilesError as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="moodwire", description="Keyword and sentiment jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, groups in (*streams.command.listed, *batch.command.listed):
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_group in (*groups, spark_conf_arg):
            add_group(subparser)
    subparsers.add_parser("list", help="List the named queries.")
    return parser
