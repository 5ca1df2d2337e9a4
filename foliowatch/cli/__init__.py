"""Command-line interface. ``arguments`` defines the commands and ``commands`` implements them."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from foliowatch.cli.arguments import build_parser
from foliowatch.cli.commands import NoRowsFoundError
from foliowatch.scratch import temporary_scratch
from foliowatch.serving.requests import InvalidRequestError
from foliowatch.session import build_session

EXIT_NOT_FOUND = 1
EXIT_INVALID = 2


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session(args.master)
    try:
        with temporary_scratch(spark):
            args.run(spark, args)
    except (NoRowsFoundError, InvalidRequestError) as error:
        print(error, file=sys.stderr)
        return (
            EXIT_INVALID if isinstance(error, InvalidRequestError) else EXIT_NOT_FOUND
        )
    return 0
