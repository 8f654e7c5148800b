"""CLI entry point: ``python -m routecast.llm <query> --input <folder> --output <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from routecast.llm.queries import QUERIES
from routecast.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="routecast.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).partition("\n")[0]
        )
        subparser.set_defaults(query=query)
        add_argument = subparser.add_argument
        add_argument(
            "--input",
            dest="folder",
            required=True,
            help="folder of the tables, as <name>.parquet",
        )
        add_argument("--output", required=True, help="new folder for the result")
        if "ledger" in inspect.signature(query).parameters:
            add_argument(
                "--ledger", help="folder that remembers what earlier calls have scanned"
            )

    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("output")
    query(session_builder(query.__name__).getOrCreate(), **options).write.parquet(
        output_path
    )


if __name__ == "__main__":
    main()
