"""Run a predefined corpus query from a shell or spark-submit."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pricetrail.llm import queries
from pricetrail.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query named in `argv` and show its result or write it as Parquet."""
    parser = argparse.ArgumentParser(prog="pricetrail.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="the folder to read from"
            )
            subparser.add_argument(
                "--output",
                help="write the result to this new Parquet folder instead of showing it",
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(spark or build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
