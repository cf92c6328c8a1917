"""Command-line entry point: ``python -m chatsieve.llm QUERY DATA_DIR OUTPUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from chatsieve.llm import queries
from chatsieve.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "chatsieve.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if inspect.getmodule(
            query
        ) is queries and "data_dir" in inspect.get_annotations(query):
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(query).replace("%", "%%")
            )
            subparser.add_argument(
                "data_dir", help="the folder with documents and labels"
            )
            subparser.add_argument(
                "output_dir", help="a new folder for the result, as Parquet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"chatsieve {args.query.__name__}")
    args.query(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
