"""Run a corpus report on a data directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from valuescreen.llm import queries
from valuescreen.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Print a report's first rows, or write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m valuescreen.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if report.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=report.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
            subparser.add_argument("--output", help="new folder to write to")
            subparser.set_defaults(report=report)
    arguments = parser.parse_args(argv)
    result = arguments.report(
        SparkSession.getActiveSession() or build_session(), arguments.data
    )
    if arguments.output is None:
        result.show()
    else:
        result.write.parquet(arguments.output)


if __name__ == "__main__":
    main()
