"""Run the feeds from the command line, with ``python -m sheetfeed`` or ``spark-submit``."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sheetfeed.jobs.exports import import_exports
from sheetfeed.jobs.feeds import run_feeds
from sheetfeed.jobs.polling import RemoteWatch, poll_folder
from sheetfeed.jobs.remote import reload_remote
from sheetfeed.jobs.staging import FileSource, stage_workbooks
from sheetfeed.operators.payloads import Envelope
from sheetfeed.operators.sheets import BATCH_SIZE
from sheetfeed.plans.spec import FeedSet, SpecError
from sheetfeed.quality.files import publish_inventory
from sheetfeed.session import build_session
from sheetfeed.sinks.delivery import PAUSE_SECONDS
from sheetfeed.sinks.senders import HttpSender, Sender, dry_run
from sheetfeed.sinks.table import PublishedFolder, Table
from sheetfeed.sources.config import feeds_from_json, read_feeds
from sheetfeed.sources.exports import scan_export_folder
from sheetfeed.sources.folder import scan_folder
from sheetfeed.sources.staging import StagingArea
from sheetfeed.streaming.triggers import POLL_SECONDS
from sheetfeed.streaming.watching import start_folder_refresh


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, which is 1 if a feed or a request failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sheetfeed").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        is_json = args.config.endswith(".json")
        feeds = (
            feeds_from_json(args.config) if is_json else read_feeds(spark, args.config)
        )
        return args.command(spark, feeds.only(*args.feed) if args.feed else feeds, args)
    except SpecError as error:
        parser.error(str(error))


def _run_command(spark: SparkSession, feeds: FeedSet, args: Namespace) -> int:
    """Run one cycle of each feed into its target table."""
    sender, _ = _load_service_config(args)
    options = {"send": sender, "pause": args.pause, "allow_empty": args.allow_empty}
    runs = run_feeds(spark, _files(spark, args), feeds, args.out, **options)
    for run in runs:
        print(json.dumps(asdict(run)))
    return int(any(run.error for run in runs))


def _watch_command(spark: SparkSession, feeds: FeedSet, args: Namespace) -> int:
    """Run a feed's cycle whenever its workbooks change; with --service, in its hosted table too."""
    sender, envelope = _load_service_config(args)
    options = {"send": sender, "pause": args.pause, "allow_empty": args.allow_empty}
    query = start_folder_refresh(
        spark,
        args.landing,
        feeds,
        args.out,
        args.poll_seconds,
        envelope=envelope,
        **options,
    )
    query.awaitTermination()
    return 0


def _watch_remote_command(spark: SparkSession, feeds: FeedSet, args: Namespace) -> int:
    """Purge and reload the hosted tables at every poll; without --service, a dry run."""
    (sender, envelope), feeds = _load_service_config(args), feeds.reloaded
    options = {
        "envelope": envelope,
        "batch_size": args.batch_size or None,
        "pause": args.pause,
    }
    RemoteWatch(spark, feeds, sender or dry_run, args.out, **options).run(
        lambda _: poll_folder(
            spark, _files(spark, args), feeds, f"{args.out}/last_poll"
        ),
        args.last_poll,
        args.poll_seconds,
    )
    return 0


def _reload_remote_command(spark: SparkSession, feeds: FeedSet, args: Namespace) -> int:
    """Purge and reload the positional feeds' hosted tables; without --service, a dry run."""
    sender, envelope = _load_service_config(args)
    files = _files(spark, args)
    batch_size = args.batch_size or None
    requests_df = reload_remote(
        spark,
        files,
        feeds.positional,
        sender or dry_run,
        args.out,
        envelope,
        batch_size,
        args.pause,
    )
    return int(not requests_df.filter("NOT accepted").isEmpty())


def _convert_command(spark: SparkSession, feeds: FeedSet, args: Namespace) -> int:
    """Convert the feeds' workbooks to CSV files."""
    _, totals = stage_workbooks(spark, _files(spark, args), feeds, args.out)
    print(json.dumps(totals))
    return 0


def _import_csv_command(spark: SparkSession, feeds: FeedSet, args: Namespace) -> int:
    """Append what "convert" staged, or a folder of one feed's CSV exports, to the target tables."""
    candidate_dirs = (args.landing, f"{args.landing}/staging")
    staging_dir = next(
        (d for d in candidate_dirs if PublishedFolder(spark, d).locations()), None
    )
    if not staging_dir and (len(feeds) != 1 or not feeds.positional):
        raise SpecError("name exactly one positional feed with --feed")
    for feed in feeds.positional.names:
        if staging_dir:
            files_df = (
                StagingArea(spark, staging_dir).chunks().filter(F.col("feed") == feed)
            )
        else:
            files_df = scan_export_folder(spark, args.landing, feed)
        feed_dir = f"{args.out}/{feed}"
        import_exports(
            files_df, feeds.only(feed), Table(spark, f"{feed_dir}/target"), feed_dir
        )
    return 0


def _scan_command(spark: SparkSession, feeds: FeedSet, args: Namespace) -> int:
    """List every file of the folder with its size, its digest and the feeds that take it."""
    publish_inventory(scan_folder(spark, args.landing), feeds, args.out)
    counts = dict(Table(spark, f"{args.out}/feed_counts").read().collect())
    print(json.dumps(dict.fromkeys(feeds.names, 0) | counts))
    return 0


def _files(spark: SparkSession, args: Namespace) -> FileSource:
    return spark.read.parquet(args.landing) if args.file_table else args.landing


def _load_service_config(args: Namespace) -> tuple[Sender | None, Envelope]:
    if not args.service:
        return None, Envelope()
    settings = json.loads(Path(args.service).read_text(encoding="utf-8"))
    envelope = Envelope(**settings.pop("envelope", {}))
    return HttpSender(**settings), envelope


def _build_parser() -> ArgumentParser:
    (
        common_opts,
        table_opts,
        service_opts,
        poll_opts,
        batch_opts,
        empty_opts,
        stop_opts,
    ) = (ArgumentParser(add_help=False) for _ in range(7))
    common_opts.add_argument("landing", help="the folder with the input files")
    common_opts.add_argument(
        "out", help="the folder for targets, staged files and reports"
    )
    common_opts.add_argument(
        "--config",
        required=True,
        help="a JSON file of specs, or a folder with the spec tables",
    )
    common_opts.add_argument(
        "--feed", action="append", help="a feed to run; by default all of them"
    )
    table_opts.add_argument(
        "--file-table", action="store_true", help="landing is a table of files"
    )
    service_opts.add_argument(
        "--service", help="a JSON file with the hosted service's urls and headers"
    )
    service_opts.add_argument(
        "--pause", type=float, default=PAUSE_SECONDS, help="seconds per batch"
    )
    poll_opts.add_argument("--poll-seconds", type=float, default=POLL_SECONDS)
    batch_opts.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="0: one per file"
    )
    empty_opts.add_argument(
        "--allow-empty",
        action="store_true",
        help="purge a target even without a usable workbook",
    )
    stop_opts.add_argument(
        "--last-poll", type=int, help="the number of the poll after which to stop"
    )

    parser = ArgumentParser(
        prog="sheetfeed", description="Load item-master spreadsheets."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, command, options in (
        ("run", _run_command, [table_opts, service_opts, empty_opts]),
        ("watch", _watch_command, [service_opts, poll_opts, empty_opts]),
        (
            "watch-remote",
            _watch_remote_command,
            [table_opts, service_opts, poll_opts, batch_opts, stop_opts],
        ),
        (
            "reload-remote",
            _reload_remote_command,
            [table_opts, service_opts, batch_opts],
        ),
        ("convert", _convert_command, [table_opts]),
        ("import-csv", _import_csv_command, []),
        ("scan", _scan_command, []),
    ):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, parents=[common_opts, *options]
        )
        subparser.set_defaults(command=command)
    return parser
