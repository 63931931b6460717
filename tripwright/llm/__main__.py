"""Run a built-in corpus query: ``python -m tripwright.llm NAME --data FOLDER``."""

from __future__ import annotations

import argparse
import inspect

from tripwright.llm import queries
from tripwright.scratch import temporary_scratch
from tripwright.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="tripwright.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(query).replace("%", "%%")
            )
            subparser.add_argument("--data", required=True, help="the corpus folder")
            subparser.add_argument(
                "--output", help="a new Parquet folder; without it, a preview"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    spark = build_session()
    with temporary_scratch(spark):
        result_df = args.query(spark, args.data)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
