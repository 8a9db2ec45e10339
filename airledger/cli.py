"""Command-line interface. See ``python -m airledger --help``."""

import argparse
import inspect
import logging
from collections import Counter
from collections.abc import Sequence
from datetime import date, time

from pyspark.sql import DataFrame, SparkSession

from airledger.catalog import all_queries
from airledger.errors import AirledgerError, MissingSnapshotError
from airledger.functions.dates import DEFAULT_YEAR
from airledger.operators.aliases import Aliases
from airledger.plans.daily import get_completed_stages, daily_run
from airledger.plans.deliveries import STATES, summarize_backlog, reconcile
from airledger.plans.folders import run_delta_from_folders
from airledger.plans.links import BACKFILL, DAILY, NO_RUN, REPLAY, RunKey
from airledger.plans.page_folder import ingest_page_folder
from airledger.plans.publish import DEFAULT_RUN_TIME, log_run_counts
from airledger.plans.resolve import SNAPSHOTS, export_snapshots
from airledger.plans.submission import (
    BATCH_SIZE,
    acknowledge,
    fetch_batch,
    hand_over,
    pending_batches,
)
from airledger.session import build_session
from airledger.sources.alias_folders import (
    NAME_COLUMNS,
    read_alias_folders,
    report_groups_without_teams,
)
from airledger.sources.inputs import InputTables
from airledger.sources.store import Store


def _aliases(spark: SparkSession, root: str, header: Sequence[str]) -> Aliases:
    aliases = read_alias_folders(spark, root, tuple(header))
    report_groups_without_teams(aliases)
    return aliases


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def _run(args: argparse.Namespace) -> None:
    spark = build_session()
    counts_df = daily_run(
        spark,
        args.input,
        args.store,
        run_dates=args.date,
        year=args.year,
        groups=args.group,
        run_time=args.run_time,
        strict=args.strict,
        redo=args.redo,
        aliases=(
            _aliases(spark, args.alias_folders, args.alias_header)
            if args.alias_folders
            else None
        ),
        page_folder=args.page_folder,
        repair=args.repair,
        free_form=args.free_dates,
    )
    log_run_counts(counts_df)
    hand_over(Store(spark, args.store), args.batch_size)


def _run_ingest(args: argparse.Namespace) -> None:
    spark = build_session()
    ingest_page_folder(
        Store(spark, args.store),
        InputTables(spark, args.input),
        args.page_folder,
        args.repair,
    )


def _run_delta(args: argparse.Namespace) -> None:
    spark = build_session()
    aliases = _aliases(spark, args.desk, args.alias_header)
    delta_df = run_delta_from_folders(
        Store(spark, args.store), args.desk, aliases, args.date, args.group, args.year
    )
    _output_result(delta_df.orderBy("grp", "row_no"), args)


def _run_status(args: argparse.Namespace) -> None:
    for stage, partitions in get_completed_stages(
        Store(build_session(), args.store)
    ).items():
        if stage == "ingested":
            days = [str(day) for day in sorted(partitions)]
        else:
            days = [
                f"{day} ({count} groups)"
                for day, count in sorted(Counter(day for day, _ in partitions).items())
            ]
        print(f"{stage}: {', '.join(days) or 'nothing'}")


def _run_export(args: argparse.Namespace) -> None:
    store = Store(build_session(), args.store)
    partitions = store[SNAPSHOTS].partitions()
    if missing_dates := sorted(set(args.date or ()) - {day for day, _ in partitions}):
        raise MissingSnapshotError(f"Not stored: {', '.join(map(str, missing_dates))}")
    export_snapshots(
        store,
        args.folder,
        [(day, grp) for day, grp in partitions if not args.date or day in args.date],
    )


def _run_hand_over(args: argparse.Namespace) -> None:
    hand_over(Store(build_session(), args.store), args.batch_size)


def _run_pending(args: argparse.Namespace) -> None:
    _output_result(pending_batches(Store(build_session(), args.store)), args)


def _parse_optional_date(text: str) -> date | None:
    return None if text == "-" else date.fromisoformat(text)


def _get_run_from_args(args: argparse.Namespace) -> RunKey:
    return (args.date, args.group) if args.date else NO_RUN


def _run_fetch(args: argparse.Namespace) -> None:
    _output_result(
        fetch_batch(
            Store(build_session(), args.store),
            _get_run_from_args(args),
            args.batch,
            args.job,
        ),
        args,
    )


def _run_acknowledge(args: argparse.Namespace) -> None:
    acknowledge(
        Store(build_session(), args.store),
        _get_run_from_args(args),
        args.batch,
        args.job,
    )


def _run_reconcile(args: argparse.Namespace) -> None:
    spark = build_session()
    sort_cols = ["run_date", "grp", "job"]
    links_df = reconcile(
        Store(spark, args.store), InputTables(spark, args.input)["broadcast_links"]
    )
    if args.state:
        _output_result(
            links_df.filter(links_df.state == args.state).orderBy(
                *sort_cols, "batch_no", "item_no"
            ),
            args,
        )
    else:
        _output_result(summarize_backlog(links_df).orderBy(*sort_cols), args)


def _run_list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    query_params = inspect.signature(query).parameters
    # Map each CLI option to its candidate query parameters and their values.
    option_kwargs = {
        "store": {"output_dir": args.store},
        "year": {"year": args.year},
        "group": {"groups": args.group},
        "date": {"run_dates": args.date, "days": args.date},
    }
    if len(args.date or ()) == 1:
        option_kwargs["date"]["run_date"] = args.date[0]
    query_kwargs = {}
    for option in filter(vars(args).get, option_kwargs):
        if not (
            supported := {
                name: value
                for name, value in option_kwargs[option].items()
                if name in query_params
            }
        ):
            raise AirledgerError(f"{args.name} doesn't take --{option} as given")
        query_kwargs |= supported
    _output_result(query(build_session(), args.input, **query_kwargs), args)


def _build_parser() -> argparse.ArgumentParser:
    resolve_opts = argparse.ArgumentParser(add_help=False)
    resolve_opts.add_argument(
        "--group", action="append", help="a group to run (default: all)"
    )
    resolve_opts.add_argument(
        "--year",
        type=int,
        default=DEFAULT_YEAR,
        help="the year of the guide's headings",
    )
    resolve_opts.add_argument(
        "--alias-header",
        nargs=2,
        default=NAME_COLUMNS,
        metavar="NAME",
        help="columns of the alias files",
    )

    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to show"
    )
    output_opts.add_argument(
        "--save", help="write the whole result to this new Parquet folder instead"
    )

    html_opts = argparse.ArgumentParser(add_help=False)
    html_opts.add_argument(
        "--repair", action="store_true", help="add the end tags that pages leave out"
    )

    batch_opts = argparse.ArgumentParser(add_help=False)
    batch_opts.add_argument(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="links per batch for the submitting tool",
    )

    parser = argparse.ArgumentParser(
        prog="airledger", description="Attach television channels to sports fixtures."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    run_cmd = commands.add_parser(
        "run",
        parents=[html_opts, resolve_opts, batch_opts],
        help="take the pending days from pages to batches of new links",
    )
    run_cmd.add_argument("input", help="folder of input tables")
    run_cmd.add_argument("store", help="output folder; running again resumes it")
    run_cmd.add_argument(
        "--date",
        action="append",
        type=date.fromisoformat,
        help="a run date (default: all pending)",
    )
    run_cmd.add_argument(
        "--run-time",
        type=time.fromisoformat,
        default=DEFAULT_RUN_TIME,
        help="time in the audit logs",
    )
    run_cmd.add_argument(
        "--strict",
        action="store_true",
        help="fail on a tracked listing with an unreadable date",
    )
    run_cmd.add_argument(
        "--redo",
        action="store_true",
        help="run complete days again, adding only what is new",
    )
    run_cmd.add_argument(
        "--alias-folders", help="read the aliases from this tree of CSV files"
    )
    run_cmd.add_argument(
        "--page-folder", help="read the pages from this folder of HTML files"
    )
    run_cmd.add_argument(
        "--free-dates",
        action="store_true",
        help="also read freely written headings and times",
    )
    run_cmd.set_defaults(handle=_run)

    ingest_cmd = commands.add_parser(
        "ingest",
        parents=[html_opts],
        help="turn new days of HTML files into raw CSV files",
    )
    ingest_cmd.add_argument("input", help="folder of input tables")
    ingest_cmd.add_argument(
        "store", help="output folder; the CSV files go to its _logs"
    )
    ingest_cmd.add_argument(
        "page_folder", help="folder with one subfolder of page files per day"
    )
    ingest_cmd.set_defaults(handle=_run_ingest)

    delta_cmd = commands.add_parser(
        "delta",
        parents=[resolve_opts, output_opts],
        help="one day's delta from a tree of CSV files",
    )
    delta_cmd.add_argument(
        "desk",
        help="folder with the aliases, raw snapshots and earlier resolved snapshots",
    )
    delta_cmd.add_argument(
        "store", help="output folder, which keeps the snapshots from now on"
    )
    delta_cmd.add_argument("date", type=date.fromisoformat)
    delta_cmd.set_defaults(handle=_run_delta)

    status_cmd = commands.add_parser(
        "status", help="show which stages of which days are complete"
    )
    status_cmd.add_argument("store")
    status_cmd.set_defaults(handle=_run_status)

    export_cmd = commands.add_parser(
        "export", help="write the stored snapshots as one CSV file per group and day"
    )
    export_cmd.add_argument("store")
    export_cmd.add_argument("folder")
    export_cmd.add_argument(
        "--date",
        action="append",
        type=date.fromisoformat,
        help="a day to write (default: all)",
    )
    export_cmd.set_defaults(handle=_run_export)

    hand_over_cmd = commands.add_parser(
        "hand-over",
        parents=[batch_opts],
        help="batch the links that any job has added since",
    )
    hand_over_cmd.add_argument("store")
    hand_over_cmd.set_defaults(handle=_run_hand_over)

    pending_cmd = commands.add_parser(
        "pending",
        parents=[output_opts],
        help="the batches of links still to be submitted",
    )
    pending_cmd.add_argument("store")
    pending_cmd.set_defaults(handle=_run_pending)

    run_key_opts = argparse.ArgumentParser(add_help=False)
    run_key_opts.add_argument("store")
    run_key_opts.add_argument(
        "date", type=_parse_optional_date, help=f"the run date, or - for {REPLAY}"
    )
    run_key_opts.add_argument("group", help=f"the group, or - for {REPLAY}")
    run_key_opts.add_argument(
        "--job",
        choices=(DAILY, BACKFILL, REPLAY),
        default=DAILY,
        help="the job that added the links",
    )

    fetch_cmd = commands.add_parser(
        "fetch",
        parents=[run_key_opts, output_opts],
        help="the links of one batch, in order",
    )
    fetch_cmd.add_argument("batch", type=int)
    fetch_cmd.set_defaults(handle=_run_fetch)

    acknowledge_cmd = commands.add_parser(
        "acknowledge", parents=[run_key_opts], help="record that batches were submitted"
    )
    acknowledge_cmd.add_argument("batch", type=int, nargs="+")
    acknowledge_cmd.set_defaults(handle=_run_acknowledge)

    reconcile_cmd = commands.add_parser(
        "reconcile",
        parents=[output_opts],
        help="hold the batches against a new export of links",
    )
    reconcile_cmd.add_argument(
        "input", help="folder of input tables with the new broadcast_links"
    )
    reconcile_cmd.add_argument("store")
    reconcile_cmd.add_argument(
        "--state",
        choices=STATES,
        help="list the links in this state instead of the backlog",
    )
    reconcile_cmd.set_defaults(handle=_run_reconcile)

    commands.add_parser("list", help="list the queries").set_defaults(handle=_run_list)

    query_cmd = commands.add_parser(
        "query", parents=[output_opts], help="run one query"
    )
    query_cmd.add_argument("name", choices=all_queries(), metavar="name")
    query_cmd.add_argument("input", help="folder of input tables")
    query_cmd.add_argument(
        "--store", help="keep what the job stores in this folder, and resume from it"
    )
    query_cmd.add_argument(
        "--year",
        type=int,
        help=f"the year of the guide's headings (default: {DEFAULT_YEAR})",
    )
    query_cmd.add_argument(
        "--group", action="append", help="a group to run (default: all)"
    )
    query_cmd.add_argument(
        "--date", action="append", type=date.fromisoformat, help="a day to run"
    )
    query_cmd.set_defaults(handle=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    try:
        args.handle(args)
    except AirledgerError as error:
        raise SystemExit(f"airledger: {error}") from error
