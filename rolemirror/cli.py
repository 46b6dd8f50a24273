"""Command-line interface to verify weekly extracts and run the sync, the audit or a query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from rolemirror.config import DEFAULTS, SyncConfig
from rolemirror.jobs.audit import AUDITS, open_audit_reports, run_weekly_audit
from rolemirror.jobs.inputs import resolve_extract_paths, import_week
from rolemirror.jobs.verification import verify_extracts
from rolemirror.jobs.weekly import STEPS, RevocationError, run_weekly_sync
from rolemirror.operators.rows import RegexError
from rolemirror.queries.catalog import QUERIES
from rolemirror.runtime.session import build_session
from rolemirror.runtime.workspace import new_folder_path
from rolemirror.sources.extracts import ExtractError
from rolemirror.sources.layouts import EXTRACTS


def _config(path: str) -> SyncConfig:
    try:
        return SyncConfig.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_file_name_arg(argument: str) -> tuple[str, str]:
    extract, _, file_name = argument.partition("=")
    weekly_extracts = [name for name in EXTRACTS if name != "staff_directory"]
    if extract not in weekly_extracts or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected EXTRACT=PATH with one of {', '.join(weekly_extracts)}"
        )
    return extract, file_name


def _encoding(argument: str) -> tuple[str, str]:
    extract, _, encoding = argument.partition("=")
    if extract not in EXTRACTS or not encoding:
        raise argparse.ArgumentTypeError(
            f"expected EXTRACT=NAME with one of {', '.join(EXTRACTS)}"
        )
    return extract, encoding


def _load_config(arguments: argparse.Namespace) -> SyncConfig:
    """Return the ``--config`` settings with any ``--encoding`` overrides applied."""
    encodings = {**arguments.config.encodings, **dict(arguments.encoding)}
    return replace(arguments.config, encodings=encodings)


def _build_parser() -> argparse.ArgumentParser:
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument("week_dir", help="the folder with the week's CSV extracts")
    input_args.add_argument("directory_file", help="the staff directory")
    read_args = argparse.ArgumentParser(add_help=False)
    read_args.add_argument(
        "--config", type=_config, default=DEFAULTS, help="a JSON file of settings"
    )
    read_args.add_argument(
        "--file",
        type=_parse_file_name_arg,
        action="append",
        default=[],
        metavar="EXTRACT=PATH",
        help="where an extract lies within the week's folder",
    )
    read_args.add_argument(
        "--encoding",
        type=_encoding,
        action="append",
        default=[],
        metavar="EXTRACT=NAME",
        help="the encoding of an extract that is not UTF-8, such as ISO-8859-1",
    )

    parser = argparse.ArgumentParser(prog="rolemirror", description=__doc__)
    add_command = parser.add_subparsers(required=True).add_parser

    verify_parser = add_command(
        "verify", parents=[input_args, read_args], help="list all unreadable records"
    )
    verify_parser.add_argument("output_dir", help="the folder for the list")
    verify_parser.set_defaults(command=_run_verify)

    sync_parser = add_command(
        "sync", parents=[input_args, read_args], help="run or finish the weekly sync"
    )
    sync_parser.add_argument("output_dir", help="the folder for tables and reports")
    sync_parser.add_argument(
        "--stop-after", choices=STEPS, default=STEPS[-1], help="the last step"
    )
    sync_parser.add_argument(
        "--single-part", action="store_true", help="write each report as one file"
    )
    sync_parser.set_defaults(command=_run_sync)

    audit_parser = add_command(
        "audit", parents=[input_args, read_args], help="check a week's extracts"
    )
    audit_parser.add_argument(
        "expression", help="a regular expression to look for in the accounts"
    )
    audit_parser.add_argument("output_dir", help="the folder for the reports")
    audit_parser.add_argument(
        "--report",
        choices=AUDITS,
        action="append",
        metavar="NAME",
        help=f"write only this report; may be repeated; one of {', '.join(AUDITS)}",
    )
    audit_parser.set_defaults(command=_run_audit)

    query_parser = add_command(
        "query", parents=[read_args], help="run a query on tables or on extracts"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="as given by the list command"
    )
    query_parser.add_argument(
        "data_dir", help="the folder of Parquet tables, or of a week's extracts"
    )
    query_parser.add_argument(
        "--directory-file", help="read CSV extracts, with this staff directory"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    query_parser.add_argument(
        "--output-dir", help="the folder for any tables and reports that it writes"
    )
    query_parser.add_argument(
        "--save", metavar="PATH", help="store the result as a new Parquet table"
    )
    query_parser.set_defaults(command=_run_query)

    add_command("list", help="list the queries").set_defaults(command=_list_queries)
    return parser


def _run_verify(arguments: argparse.Namespace) -> None:
    counts = verify_extracts(
        build_session(),
        arguments.week_dir,
        arguments.directory_file,
        arguments.output_dir,
        _load_config(arguments),
        file_names=dict(arguments.file),
    )
    print(json.dumps(counts, indent=2))


def _run_sync(arguments: argparse.Namespace) -> None:
    checks = run_weekly_sync(
        build_session(),
        arguments.week_dir,
        arguments.directory_file,
        arguments.output_dir,
        _load_config(arguments),
        file_names=dict(arguments.file),
        stop_after=arguments.stop_after,
        single_part=arguments.single_part,
    )
    print(json.dumps(checks, indent=2))


def _run_audit(arguments: argparse.Namespace) -> None:
    spark = build_session()
    written_reports = run_weekly_audit(
        spark,
        arguments.week_dir,
        arguments.directory_file,
        arguments.expression,
        arguments.output_dir,
        _load_config(arguments),
        reports=arguments.report or AUDITS,
        file_names=dict(arguments.file),
    )
    print(
        *map(open_audit_reports(spark, arguments.output_dir).path, written_reports),
        sep="\n",
    )


def _get_query_defaults(query_name: str) -> Mapping[str, object]:
    """Return a query's optional parameters and their default values."""
    parameters = inspect.signature(QUERIES[query_name]).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _parse_query_option(
    argument: str, defaults: Mapping[str, object]
) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, converting the value to the type of the parameter's default."""
    name, _, raw_value = argument.partition("=")
    if name not in defaults:
        valid_names = ", ".join(defaults) or "none"
        raise argparse.ArgumentTypeError(
            f"the query has no parameter {name}; it has {valid_names}"
        )
    value_type = str if defaults[name] is None else type(defaults[name])
    try:
        return name, (
            value_type.fromisoformat(raw_value)
            if issubclass(value_type, date)
            else value_type(raw_value)
        )
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"{name}: {error}") from error


def _run_query(arguments: argparse.Namespace) -> None:
    defaults = _get_query_defaults(arguments.name)
    options = dict(
        _parse_query_option(argument, defaults) for argument in arguments.set
    )
    if "output_dir" in defaults:
        options.setdefault("output_dir", arguments.output_dir)
    has_extract_options = (
        arguments.file or arguments.encoding or arguments.config is not DEFAULTS
    )
    if has_extract_options and not arguments.directory_file:
        raise argparse.ArgumentTypeError(
            "--config, --file and --encoding go with --directory-file"
        )

    spark = build_session()
    data_dir = arguments.data_dir
    if arguments.directory_file:
        paths = resolve_extract_paths(
            data_dir, arguments.directory_file, dict(arguments.file)
        )
        data_dir = new_folder_path(spark, "week")
        import_week(spark, paths, data_dir, _load_config(arguments))
    result_df = QUERIES[arguments.name](spark, data_dir, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=40)


def _list_queries(_arguments: argparse.Namespace) -> None:
    def format_query_summary(name: str) -> str:
        options = "".join(
            f" [{option}]"
            for option in _get_query_defaults(name)
            if option != "output_dir"
        )
        return f"{name:32} {inspect.getdoc(QUERIES[name]).splitlines()[0]}{options}\n"

    sys.stdout.write("".join(map(format_query_summary, QUERIES)))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rolemirror").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (
        ExtractError,
        RegexError,
        RevocationError,
        argparse.ArgumentTypeError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
