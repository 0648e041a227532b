"""Command-line interface: ``python -m reelkeep`` or ``spark-submit reelkeep/__main__.py``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from reelkeep.jobs import discover_jobs
from reelkeep.plans.curation.titles import curate_csv
from reelkeep.plans.deliveries.backfill import backfill
from reelkeep.plans.deliveries.load import load_folder
from reelkeep.plans.deliveries.refresh import STAGES, refresh
from reelkeep.schemas import (
    CHANGE_SCHEMA,
    COMMON_ALIASES,
    CSV_TEXT_SCHEMA,
    INBOX_SCHEMA,
    WAREHOUSE_SCHEMA,
)
from reelkeep.session import build_session
from reelkeep.sources.inbox import list_inbox
from reelkeep.storage.lake import Lake
from reelkeep.storage.scratch import Scratch
from reelkeep.storage.snapshots import SnapshotStore
from reelkeep.streaming import changes, deliveries, monitoring
from reelkeep.streaming.runner import process_available_data

# Exit code signaling to the scheduler that some sources failed and retained their previous rows.
EXIT_PARTIAL_FAILURE = 3

# Maps each stream name to its job function and input schema.
_STREAMING_JOBS = {
    "archives": (deliveries.land_arriving_archives, INBOX_SCHEMA),
    "csv": (deliveries.append_arriving_csv, CSV_TEXT_SCHEMA),
    "clean": (changes.clean_arriving_changes, CHANGE_SCHEMA),
    "catalogue": (changes.apply_arriving_changes, CHANGE_SCHEMA),
    "quality": (monitoring.count_feed_quality, CHANGE_SCHEMA),
    "sessions": (monitoring.track_edit_sessions, CHANGE_SCHEMA),
    "returns": (monitoring.track_returns, CHANGE_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reelkeep").setLevel(logging.INFO)
    return options.run(options) or 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reelkeep")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], int | None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("refresh", _cmd_refresh)
    command.add_argument("inbox", help="folder with one download folder per source")
    start_group = command.add_mutually_exclusive_group()
    start_group.add_argument("--from", dest="start", choices=STAGES, default=STAGES[0])
    start_group.add_argument(
        "--resume", action="store_true", help="finish a run that was stopped"
    )
    command.add_argument("--through", choices=STAGES, default=STAGES[-1])
    command.add_argument(
        "--fallback", metavar="NAME", help="loose CSV to land if none is unpacked"
    )
    _add_lake_arguments(command)
    _add_rename_argument(command)

    command = add_command("backfill", _cmd_backfill)
    command.add_argument("inbox", help="folder with one download folder per source")
    _add_lake_arguments(command)
    _add_rename_argument(command)

    command = add_command("curate", _cmd_curate)
    command.add_argument("csv", help="a CSV file, or a folder of files with one header")
    command.add_argument("processed", help="folder of the Parquet snapshots")
    command.add_argument("--files", type=int, help="number of data files to write")
    _add_rename_argument(command)

    command = add_command("load", _cmd_load)
    command.add_argument(
        "parquet", help="folder of *.parquet files with the warehouse columns"
    )
    _add_lake_arguments(command)
    _add_rename_argument(command)

    command = add_command("follow", _cmd_follow)
    command.add_argument("stream", choices=_STREAMING_JOBS)
    command.add_argument("feed", help="folder in which Parquet files arrive")
    _add_lake_arguments(command)
    _add_rename_argument(command)

    command = add_command("expire", _cmd_expire)
    command.add_argument(
        "store", help="folder of Parquet snapshots, such as <lake>/processed"
    )
    command.add_argument(
        "--keep", type=int, default=7, help="number of versions to keep"
    )

    command = add_command("run", _cmd_run)
    command.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    command.add_argument("data_dir", help="folder of <table>.parquet inputs")
    command.add_argument(
        "--output", help="new folder for the result; by default it is previewed"
    )

    add_command("list", _cmd_list)
    return parser


def _add_lake_arguments(command: ArgumentParser) -> None:
    command.add_argument("lake", help="folder for the zones, reports and table files")
    command.add_argument(
        "--table", default="titles", help="name of the lake's catalog table"
    )


def _add_rename_argument(command: ArgumentParser) -> None:
    def parse_rename(text: str) -> tuple[str, str]:
        old_name, new_name = text.split("=")
        return old_name, new_name

    command.add_argument(
        "--rename",
        type=parse_rename,
        action="append",
        default=list(COMMON_ALIASES.items()),
        metavar="OLD=NEW",
        help=f"treat a name as a usual column, as is done for {', '.join(COMMON_ALIASES)}",
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("reelkeep")


def _open_lake(options: Namespace) -> Lake:
    return Lake(_get_spark_session(), options.lake, options.table)


def _cmd_refresh(options: Namespace) -> int:
    """Load every source's newest archive into the warehouse table."""
    start_stage = None if options.resume else options.start
    needs_inbox = start_stage == STAGES[0] or options.fallback
    with Scratch(_get_spark_session(), "inbox"):
        inbox_df = (
            list_inbox(_get_spark_session(), options.inbox) if needs_inbox else None
        )
        report_df = refresh(
            inbox_df,
            _open_lake(options),
            start_stage,
            options.through,
            dict(options.rename),
            options.fallback,
        )
    failed_df = report_df.filter(col("failed_stage").isNotNull())
    if failed_df.isEmpty():
        return 0
    failed_df.select("source_name", "failed_stage", "status", "missing_columns").show(
        truncate=False
    )
    return EXIT_PARTIAL_FAILURE


def _cmd_backfill(options: Namespace) -> None:
    """Backfill the lake's history from all retained archives."""
    with Scratch(_get_spark_session(), "inbox"):
        backfill(
            list_inbox(_get_spark_session(), options.inbox),
            _open_lake(options),
            dict(options.rename),
        )


def _cmd_curate(options: Namespace) -> None:
    """Clean and deduplicate one CSV delivery, and print the folder of the new snapshot."""
    processed_store = SnapshotStore(_get_spark_session(), options.processed)
    curate_csv(
        options.csv,
        processed_store,
        renames=dict(options.rename),
        n_files=options.files,
    )
    print(*map(processed_store.locate, processed_store.current().folders))


def _cmd_load(options: Namespace) -> None:
    """Overwrite the warehouse table with the rows from a Parquet folder."""
    load_folder(
        _open_lake(options).warehouse(WAREHOUSE_SCHEMA),
        options.parquet,
        dict(options.rename),
    )


def _cmd_follow(options: Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    job, schema = _STREAMING_JOBS[options.stream]
    if job is deliveries.append_arriving_csv:
        job = partial(job, renames=dict(options.rename))
    process_available_data(
        job,
        _open_lake(options),
        _get_spark_session().readStream.schema(schema).parquet(options.feed),
    )


def _cmd_expire(options: Namespace) -> None:
    """Expire old snapshots and print the folders that are no longer needed."""
    for folder in SnapshotStore(_get_spark_session(), options.store).expire(
        options.keep
    ):
        print(folder)


def _cmd_run(options: Namespace) -> None:
    """Run a built-in job on the standard tables."""
    result_df = discover_jobs()[options.job](_get_spark_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _cmd_list(_: Namespace) -> None:
    """List the built-in jobs and their descriptions."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
