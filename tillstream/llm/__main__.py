"""``python -m tillstream.llm QUERY CORPUS OUTPUT``: write one query's result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstream.llm import queries
from tillstream.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in ``argv``, creating a session unless ``spark`` is given."""
    parser = argparse.ArgumentParser(
        prog="python -m tillstream.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
            subparser.add_argument(
                "corpus", help="a folder that holds each table as <name>.parquet"
            )
            subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"tillstream {args.name}")
    getattr(queries, args.name)(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
