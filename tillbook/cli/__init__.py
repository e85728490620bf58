"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from tillbook.cli.arguments import parse_args
from tillbook.session import build_session
from tillbook.sources.workspace import clean_up, shared_root

log = logging.getLogger("tillbook")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Arguments are validated before Spark starts or anything is written."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    with build_session(f"tillbook {args.command}") as spark:
        log.info("intermediate tables go under %s", shared_root(spark))
        try:
            args.action(spark, args)
        finally:
            clean_up(spark)
