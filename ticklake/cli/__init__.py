"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from ticklake.cli import options
from ticklake.cli.commands import COMMANDS
from ticklake.session import create_job_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exit with a non-zero status on failure so the job can be retried."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ticklake").setLevel(logging.INFO)
    args.run(create_job_session(f"ticklake {args.command}", dict(args.conf)), args)


def build_parser() -> ArgumentParser:
    """Build the parser for all commands. ``@FILE`` reads arguments from a file, one per line."""
    parser = ArgumentParser(
        prog="ticklake",
        description="A lakehouse for market quotes.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for handler, command_options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in (*command_options, options.SPARK_SETTINGS):
            add_option(subparser)
    return parser
