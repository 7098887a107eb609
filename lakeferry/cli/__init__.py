"""Command-line interface with one subcommand per job.

The exit status is 0 on success, 1 if any payload is undelivered, and 2 for invalid configuration.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from lakeferry.cli import jobs, services
from lakeferry.cli.settings import Settings
from lakeferry.session import build_session
from lakeferry.sinks.posting import DeliveryError

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        if delivery := options.run(Settings(build_session(), options)):
            delivery.raise_if_incomplete()
    except DeliveryError as exc:
        _log.error("%s", exc)
        return 1
    except (ValueError, FileExistsError) as exc:
        _log.error("%s", exc)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeferry",
        description=__doc__,
        epilog="@FILE reads further arguments from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_groups in {**jobs.COMMANDS, **services.COMMANDS}.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for add_options in option_groups:
            add_options(subparser)
    return parser
