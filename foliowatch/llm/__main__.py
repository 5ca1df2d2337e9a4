"""CLI entry point: ``python -m foliowatch.llm QUERY --data FOLDER --output FOLDER``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from foliowatch.llm import queries
from foliowatch.scratch import temporary_scratch
from foliowatch.session import build_session

COMMANDS = (
    queries.page_articles,
    queries.url_verdicts,
    queries.quality_scores,
    queries.near_copies,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.token_counts,
    queries.packed_sequences,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query and write its result as Parquet."""
    parser = ArgumentParser(
        prog="python -m foliowatch.llm",
        description="Prepare text for training language models.",
    )
    subcommands = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        command = subcommands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session()
    with temporary_scratch(spark):
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
