"""Run a corpus query on a dataset folder and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from cohortmill.llm import queries
from cohortmill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m cohortmill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of the Parquet tables"
            )
            subparser.add_argument(
                "--out", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
