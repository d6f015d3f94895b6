"""Command-line interface. See ``python -m tallyloom --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from tallyloom import rule_editing
from tallyloom.ingest import IngestTables, ingest_folder
from tallyloom.plans import (
    classification,
    cleaning,
    duplicates,
    estimates,
    ingest,
    learning,
    ledger,
    rules,
    spending,
    statements,
    streams,
    taxonomy,
)
from tallyloom.schemas import TABLE_SPECS, RULE_FIELDS, RULES
from tallyloom.service import UPLOAD_GRACE_PERIOD, LedgerService
from tallyloom.session import build_session
from tallyloom.sources.statement_folder import StatementFolder, Uploads
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming import corrections, totals, transactions
from tallyloom.streaming.runner import Feed

_PLAN_MODULES = (
    ingest,
    statements,
    cleaning,
    duplicates,
    classification,
    rules,
    taxonomy,
    ledger,
    spending,
    estimates,
    learning,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _PLAN_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

STREAMS = {
    "statement_files": transactions.follow_statement_files,
    "statement_rows": transactions.follow_statement_rows,
    "daily_intake": totals.follow_daily_intake,
    "period_totals": totals.follow_period_totals,
    "rule_requests": corrections.follow_rule_requests,
    "ledger_patches": corrections.follow_ledger_patches,
}

# Parsers for job parameters, keyed by the type of the parameter's default value.
_PARSERS = {
    int: int,
    str: str,
    datetime: datetime.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _parse_job_options(args: argparse.Namespace) -> dict[str, object]:
    parameters = inspect.signature(JOBS[args.job]).parameters
    if args.out and "out_dir" not in parameters:
        raise SystemExit(f"{args.job} changes no table; use --save to keep its result")
    options = {"out_dir": args.out} if args.out else {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in parameters or type(parameters[name].default) not in _PARSERS:
            raise SystemExit(f"{args.job} has no parameter {name}")
        options[name] = _PARSERS[type(parameters[name].default)](raw_value)
    return options


def _run_job(args: argparse.Namespace) -> None:
    options = _parse_job_options(args)
    result_df = JOBS[args.job](build_session(), args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)


def _open_warehouse_in_place(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.data, out_dir=args.data)


def _ingest(args: argparse.Namespace) -> None:
    warehouse = _open_warehouse_in_place(args)
    folder = StatementFolder(warehouse.spark, args.folder)
    summary = ingest_folder(
        folder, IngestTables.of(warehouse), Uploads.quiet_for(args.quiet)
    )
    print(json.dumps(summary._asdict()))


def _advance(args: argparse.Namespace) -> None:
    warehouse = _open_warehouse_in_place(args)
    service = LedgerService(
        warehouse, StatementFolder(warehouse.spark, args.folder), args.quiet
    )
    for summary in service.advance((args.until or datetime.now(UTC)).astimezone(UTC)):
        print(json.dumps(summary._asdict()))


def _follow(args: argparse.Namespace) -> None:
    feed = Feed(args.inbox, args.every, quiet_period=args.quiet)
    STREAMS[args.stream](_open_warehouse_in_place(args), feed).awaitTermination()


def _compact(args: argparse.Namespace) -> None:
    warehouse = _open_warehouse_in_place(args)
    for name in TABLE_SPECS:
        warehouse.table(name).compact()


def _list_superseded(args: argparse.Namespace) -> None:
    warehouse = _open_warehouse_in_place(args)
    for name in TABLE_SPECS:
        for folder in warehouse.table(name).superseded_folders():
            print(folder)


def _extract_rule_fields(args: argparse.Namespace) -> dict[str, str | None]:
    return {name: value for name, value in vars(args).items() if name in RULE_FIELDS}


def _edit_rule(args: argparse.Namespace) -> None:
    table = _open_warehouse_in_place(args).table(RULES)
    if args.edit == "add":
        response = rule_editing.add_rule(table, _extract_rule_fields(args))
    elif args.edit == "patch":
        response = rule_editing.patch_rule(
            table, args.rule_id, _extract_rule_fields(args)
        )
    else:
        response = rule_editing.delete_rule(table, args.rule_id)
    print(json.dumps(response.asDict(), ensure_ascii=False))


def _find_rules(args: argparse.Namespace) -> None:
    rules_df = _open_warehouse_in_place(args).read(RULES)
    rule_editing.find_rules(rules_df, _extract_rule_fields(args)).show(
        args.rows, truncate=False
    )


def _add_command(
    subparsers, name: str, handler: Callable, help_text: str
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=help_text, description=help_text)
    parser.set_defaults(action=handler)
    parser.add_argument("--data", required=True, help="folder that holds the tables")
    return parser


def _add_quiet_option(parser: argparse.ArgumentParser, default: timedelta) -> None:
    parser.add_argument(
        "--quiet",
        type=lambda seconds: timedelta(seconds=float(seconds)),
        default=default,
        metavar="SECONDS",
        help="how long a file must be unchanged to count as a finished upload",
    )


def _add_rule_commands(subparsers) -> None:
    add_parser = _add_command(subparsers, "add", _edit_rule, "store a new rule")
    patch_parser = _add_command(
        subparsers, "patch", _edit_rule, "change some fields of a rule"
    )
    delete_parser = _add_command(subparsers, "delete", _edit_rule, "remove a rule")
    find_parser = _add_command(
        subparsers, "find", _find_rules, "show the rules that contain the given texts"
    )
    for parser in (patch_parser, delete_parser):
        parser.add_argument("rule_id")
    for parser in (add_parser, patch_parser, find_parser):
        for flag, field in zip(
            ("--pattern", "--category", "--subcategory"), RULE_FIELDS
        ):
            parser.add_argument(
                flag, dest=field, metavar="TEXT", default=argparse.SUPPRESS
            )
    patch_parser.add_argument(
        "--no-subcategory",
        dest="manual_subcategory",
        action="store_const",
        default=argparse.SUPPRESS,
    )
    find_parser.add_argument(
        "--rows", type=int, default=100, help="number of rules to show"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyloom")
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(action=_list_jobs)

    run_parser = _add_command(
        subparsers, "run", _run_job, "run a job and show or save its result"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--out", help="folder for changed tables; without it nothing is kept"
    )
    run_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="number of rows to show"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )

    ingest_parser = _add_command(
        subparsers, "ingest", _ingest, "ingest a folder of statements into the ledger"
    )
    ingest_parser.add_argument("folder")
    _add_quiet_option(ingest_parser, timedelta(0))

    advance_parser = _add_command(
        subparsers, "advance", _advance, "run a cycle: rules, patches, then uploads"
    )
    advance_parser.add_argument("folder")
    advance_parser.add_argument(
        "--until", type=datetime.fromisoformat, help="end of the cycle; else now"
    )
    _add_quiet_option(advance_parser, UPLOAD_GRACE_PERIOD)

    follow_parser = _add_command(
        subparsers, "follow", _follow, "keep the tables current as files arrive"
    )
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument("inbox")
    follow_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    _add_quiet_option(follow_parser, Feed.quiet_period)

    rule_parser = subparsers.add_parser(
        "rule", help="add, change, remove or find single rules"
    )
    _add_rule_commands(rule_parser.add_subparsers(dest="edit", required=True))

    _add_command(
        subparsers,
        "compact",
        _compact,
        "partition a plain ledger and join up small writes",
    )
    _add_command(
        subparsers,
        "superseded",
        _list_superseded,
        "list the folders that no table reads",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    try:
        args.action(args)
    except (FileNotFoundError, rule_editing.RequestRejected) as error:
        raise SystemExit(str(error)) from error
