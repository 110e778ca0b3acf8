"""Command-line interface to run built-in jobs and to declare, run, inspect and drop a lake's syncs."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from tidemark.errors import UnsafeOperationError, TidemarkError
from tidemark.lake import Lake, Link
from tidemark.lake.upkeep import compact
from tidemark.operators.monitoring import find_runs, sync_health
from tidemark.plans import JOBS
from tidemark.plans.streams.feeding import LandingZone
from tidemark.session import build_session
from tidemark.settings import from_record
from tidemark.streaming.landing import ingest_folder
from tidemark.streaming.ticks import schedule_syncs
from tidemark.sync import Syncs
from tidemark.sync.audit import SyncAudit


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. On ``TidemarkError``, print the error to stderr and return 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    try:
        args.action(args)
    except TidemarkError as error:
        print(f"tidemark: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs(args: Namespace) -> None:
    """List the built-in jobs."""
    print(
        "\n".join(
            f"{name:27}{inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        )
    )


def _run_job(args: Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    job = JOBS[args.name]
    parameters = inspect.signature(job).parameters
    if args.lake and "lake_dir" not in parameters:
        raise UnsafeOperationError(f"{args.name} keeps nothing in a lake")
    if (args.landing or args.every) and not (
        args.landing and args.lake and "landing" in parameters
    ):
        raise UnsafeOperationError(
            "--landing needs --lake and a streaming job, and --every needs --landing"
        )
    options = {"lake_dir": args.lake} if args.lake else {}
    options |= (
        {"landing": LandingZone(args.landing, args.every)} if args.landing else {}
    )
    _write_or_show(job(build_session(), args.input_dir, **options), args)


def _declare_sync(args: Namespace) -> None:
    """Declare a sync from a JSON file and backfill its target."""
    sync = from_record(json.loads(args.definition.read_text(encoding="utf-8")))
    _load_syncs(args).declare(sync, args.as_of)


def _run_syncs(args: Namespace) -> None:
    """Run the named sync once, or all syncs if no name is given."""
    if args.name:
        _load_syncs(args).run(args.name, args.as_of)
    else:
        _load_syncs(args).run_all(args.as_of)


def _run_syncs_periodically(args: Namespace) -> None:
    """Run all syncs at a fixed interval until interrupted."""
    schedule_syncs(_load_syncs(args), args.every).awaitTermination()


def _ingest_landing_folder(args: Namespace) -> None:
    """Append new Parquet files from a landing folder to a table, once or at a fixed interval."""
    lake = Lake(build_session(), args.lake)
    ingest_folder(
        lake, args.landing, args.table, args.schema, args.time_column, every=args.every
    )


def _show_status(args: Namespace) -> None:
    """Show each sync's definition, watermark and run outcomes."""
    control = _load_syncs(args).control
    registry = control.registry()
    progress = control.progress()
    health = sync_health(registry, progress, control.runs())
    _write_or_show(
        registry.join(progress, "sync_name", "left")
        .join(health, "sync_name")
        .orderBy("sync_name"),
        args,
    )


def _show_run_history(args: Namespace) -> None:
    """Show past runs, newest first."""
    _write_or_show(find_runs(_load_syncs(args).control.runs(), args.containing), args)


def _check_sync(args: Namespace) -> None:
    """Compare a sync's source and target row counts up to its watermark, or list differing rows with --rows."""
    audit = SyncAudit(_load_syncs(args), args.name, args.since)
    _write_or_show(audit.differing_rows() if args.rows else audit.counts(), args)


def _repair_sync(args: Namespace) -> None:
    """Reload the date partitions where a sync's target has drifted from its source."""
    reloaded_dates = SyncAudit(_load_syncs(args), args.name, args.since).repair()
    print(f"reloaded {len(reloaded_dates)} dates:", *sorted(map(str, reloaded_dates)))


def _drop_sync(args: Namespace) -> None:
    """Drop a sync without deleting its target data."""
    _load_syncs(args).drop(args.name)


def _compact_table(args: Namespace) -> None:
    """Compact a table's small files."""
    compact(Lake(build_session(), args.lake).table(args.table))


def _run_query(args: Namespace) -> None:
    """Run a read-only query, with each schema.table in the lake exposed as <link>_schema.table."""
    with Link(build_session(), args.lake, args.link) as link:
        _write_or_show(link.sql(args.sql), args)


def _load_syncs(args: Namespace) -> Syncs:
    return Syncs(Lake(build_session(), args.lake))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)


def _build_parser() -> ArgumentParser:
    lake_args = ArgumentParser(add_help=False)
    lake_args.add_argument("lake", help="the lake's location")
    as_of_args = ArgumentParser(add_help=False)
    as_of_args.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the run's ISO time (default: now)"
    )
    audit_args = ArgumentParser(add_help=False)
    audit_args.add_argument("name")
    audit_args.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="leave out rows before this ISO time",
    )
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--show", type=int, default=20, help="rows to print otherwise (default: 20)"
    )

    parser = ArgumentParser(prog="tidemark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("jobs", _list_jobs)
    job_parser = add_command("job", _run_job, output_args)
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument("input_dir")
    job_parser.add_argument(
        "--lake", help="keep the job's tables here instead of in a scratch lake"
    )
    job_parser.add_argument(
        "--landing",
        help="stream the files that arrive in this folder instead of the input table",
    )
    job_parser.add_argument(
        "--every", help="keep streaming at this interval, such as '1 minute'"
    )
    declare_parser = add_command("declare", _declare_sync, lake_args, as_of_args)
    declare_parser.add_argument("definition", type=Path)
    add_command("run", _run_syncs, lake_args, as_of_args).add_argument(
        "name", nargs="?"
    )
    add_command("tick", _run_syncs_periodically, lake_args).add_argument(
        "--every", default="1 minute"
    )
    follow_parser = add_command("follow", _ingest_landing_folder, lake_args)
    follow_parser.add_argument("landing")
    follow_parser.add_argument("table")
    follow_parser.add_argument(
        "schema", help="the columns to read, such as 'id bigint, ts timestamp'"
    )
    follow_parser.add_argument(
        "--time-column", help="what a new table is partitioned by"
    )
    follow_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    add_command("status", _show_status, lake_args, output_args)
    runs_parser = add_command("runs", _show_run_history, lake_args, output_args)
    runs_parser.add_argument(
        "--containing", default="", help="a piece of the command text"
    )
    check_parser = add_command("check", _check_sync, lake_args, audit_args, output_args)
    check_parser.add_argument(
        "--rows", action="store_true", help="list the rows that differ"
    )
    add_command("repair", _repair_sync, lake_args, audit_args)
    add_command("drop", _drop_sync, lake_args).add_argument("name")
    add_command("compact", _compact_table, lake_args).add_argument("table")
    query_parser = add_command("query", _run_query, lake_args, output_args)
    query_parser.add_argument("sql")
    query_parser.add_argument(
        "--link", default="lake", help="the name of the temporary link (default: lake)"
    )
    return parser
