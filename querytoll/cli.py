"""Run a registered query or job on a data directory: python -m querytoll <query> <data_dir> [options].

A query's options are derived from its function signature. A dataclass parameter expands to one option per field.
"""

import argparse
import inspect
import sys
from collections.abc import Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime
from typing import Any, get_args

from pyspark.errors import AnalysisException

from querytoll import VERSION
from querytoll.catalog import Query, all_queries
from querytoll.plans.parameters import Clock
from querytoll.session import build_session

# Parsers for option types that can't be constructed directly from a string.
_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _get_options(query_fn: Query) -> list[inspect.Parameter]:
    """Return the parameters after `spark` and `data_dir`, defaulting any `Clock` to the system clock."""
    options = list(inspect.signature(query_fn).parameters.values())[2:]
    return [
        (
            option.replace(default=Clock.of_machine())
            if option.annotation is Clock
            else option
        )
        for option in options
    ]


def _build_flag(name: str, annotation: Any, default: Any) -> tuple[str, dict[str, Any]]:
    arg_type = (get_args(annotation) or [annotation])[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": _TYPE_PARSERS.get(arg_type, arg_type)}
    )
    return f"--{name.replace('_', '-')}", {
        "default": default,
        "help": "default: %(default)r",
        **kwargs,
    }


def _add_command(parser: argparse.ArgumentParser, query_fn: Query) -> None:
    parser.add_argument(
        "data_dir",
        help="the folder that holds the input tables, each as <table>.parquet",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet to this new folder",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print if nothing is saved",
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        action="append",
        default=[],
        help="a Spark setting",
    )
    for option in _get_options(query_fn):
        if is_dataclass(option.default):
            group = parser.add_argument_group(
                option.name, inspect.getdoc(option.annotation)
            )
            flags = [
                _build_flag(field.name, field.type, getattr(option.default, field.name))
                for field in fields(option.default)
            ]
        else:
            group = parser
            flags = [_build_flag(option.name, option.annotation, option.default)]
        for flag, kwargs in flags:
            group.add_argument(flag, **kwargs)


def build_parser(queries: Mapping[str, Query] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in `queries` (default: all registered queries)."""
    parser = argparse.ArgumentParser(
        prog="querytoll", description="Find the SQL statements that cost the most."
    )
    parser.add_argument("--version", action="version", version=VERSION)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query_fn in (queries or all_queries()).items():
        docstring = inspect.getdoc(query_fn)
        help_kwargs = {
            "help": docstring.splitlines()[0].replace("%", "%%"),
            "description": docstring,
        }
        _add_command(
            subparsers.add_parser(
                name,
                formatter_class=argparse.RawDescriptionHelpFormatter,
                **help_kwargs,
            ),
            query_fn,
        )
    return parser


def _get_option_value(option: inspect.Parameter, parsed_args: dict[str, Any]) -> Any:
    if is_dataclass(option.default):
        return replace(
            option.default,
            **{field.name: parsed_args[field.name] for field in fields(option.default)},
        )
    return parsed_args[option.name]


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] | None = None
) -> int:
    """Run the CLI and return its exit code: 0 on success, or 1 if a parameter or input is invalid."""
    queries = queries or all_queries()
    args = build_parser(queries).parse_args(argv)
    query_fn = queries[args.query]
    try:
        options = {
            option.name: _get_option_value(option, vars(args))
            for option in _get_options(query_fn)
        }
        spark = build_session(
            settings=dict(setting.split("=", 1) for setting in args.conf)
        )
        result_df = query_fn(spark, args.data_dir, **options)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            (
                result_df.orderBy("row_num")
                if "row_num" in result_df.columns
                else result_df
            ).show(args.show, truncate=60)
    except (ValueError, AnalysisException) as error:
        print(f"querytoll: {error}", file=sys.stderr)
        return 1
    return 0
