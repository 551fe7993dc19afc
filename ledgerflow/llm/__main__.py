"""Command-line interface for running a corpus report on a directory of tables."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc, getmembers, isfunction, signature

from ledgerflow.llm import queries
from ledgerflow.session import build_session

REPORTS = {
    name: function
    for name, function in getmembers(queries, isfunction)
    if list(signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parent_parser = ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--data", required=True, help="folder of the corpus tables"
    )
    parent_parser.add_argument(
        "--output", help="new folder for the result; default: print a preview"
    )
    parent_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    parent_parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE"
    )
    parser = ArgumentParser(
        prog="ledgerflow.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="report", required=True, metavar="NAME")
    for name, report in REPORTS.items():
        description = getdoc(report)
        subparsers.add_parser(
            name,
            parents=[parent_parser],
            help=description.split("\n")[0],
            description=description,
        )

    args = parser.parse_args(argv)
    spark = build_session(
        master=args.master, conf=dict(pair.split("=", 1) for pair in args.conf)
    )
    result_df = REPORTS[args.report](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
