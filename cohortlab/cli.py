"""Command-line interface: one subcommand per query, with an option for each of its parameters."""

import argparse
import inspect
import sys
from collections.abc import Mapping, Sequence
from datetime import date

from cohortlab import catalog
from cohortlab.session import build_session
from cohortlab.sources.csv_tables import csv_path, write_csv_table
from cohortlab.sources.scratch import new_scratch_path
from cohortlab.sources.warehouse import Warehouse


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a keyword parameter, inferring its type from the default value."""
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if isinstance(default, bool):
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        subparser.add_argument(flag, nargs="+", default=default)
    elif default is None:
        subparser.add_argument(flag)
    else:
        parse = date.fromisoformat if isinstance(default, date) else type(default)
        subparser.add_argument(
            flag, type=parse, default=default, help=f"default: {default}"
        )


def _get_keyword_parameters(query: catalog.Query) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def build_parser(
    queries: Mapping[str, catalog.Query] | None = None,
) -> argparse.ArgumentParser:
    """Build the argument parser for the given queries, defaulting to the full catalog."""
    parser = argparse.ArgumentParser(
        prog="cohortlab", description="Run a query on a folder of tables, with Spark."
    )
    subparsers = parser.add_subparsers(
        title="queries", metavar="QUERY", dest="name", required=True
    )
    for name, query in (queries or catalog.queries()).items():
        subparser = subparsers.add_parser(
            name,
            help=catalog.get_query_summary(query),
            description=inspect.getdoc(query),
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        for parameter in _get_keyword_parameters(query):
            _add_option(subparser, parameter)
        general = subparser.add_argument_group("general options")
        general.add_argument(
            "--master",
            help="a Spark master such as local[8]; leave it out under spark-submit",
        )
        general.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the whole result here instead of printing",
        )
        general.add_argument(
            "--format", choices=["parquet", "csv"], default="parquet", help="for --save"
        )
        general.add_argument(
            "--rows", type=int, default=25, help="how many rows to print; default: 25"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    queries: Mapping[str, catalog.Query] | None = None,
) -> None:
    """Run one query. Exceptions propagate, so a failed job exits with a non-zero status."""
    args = build_parser(queries).parse_args(argv)
    kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_keyword_parameters(args.query)
    }
    spark = build_session(args.master)
    if "out_dir" in kwargs and not kwargs["out_dir"]:
        kwargs["out_dir"] = new_scratch_path(spark, args.name)
        print(f"Writing to {kwargs['out_dir']}", file=sys.stderr)
    result_df = args.query(spark, args.data_dir, **kwargs)
    if not args.save:
        result_df.show(args.rows, truncate=60)
    elif args.format == "csv":
        write_csv_table(result_df, csv_path(args.save, args.name), result_df.schema)
    else:
        Warehouse(spark, args.save).save(args.name, result_df)
