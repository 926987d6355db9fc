"""The command line. A collection's parameters are checked before Spark starts."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics.search import build_search_corpus, search
from feedmill.backfill.inventory import profile_folder, extract_listed_authors
from feedmill.backfill.load import load_files
from feedmill.ingest.comments import load_pages
from feedmill.ingest.counters import refresh_counters
from feedmill.ingest.run import CollectionRun
from feedmill.plans.awaiting import repair_store_log
from feedmill.plans.parameters import (
    DATED_STAGES,
    DEFAULT_EDGE_QUOTA,
    PERIOD_FORMATS,
    STAGES,
    BoardPeriod,
    DateRange,
    validate_quota,
)
from feedmill.registry import discover_queries
from feedmill.schemas import LEADERBOARD
from feedmill.session import build_session
from feedmill.sources.database import configured_database
from feedmill.sources.dataset import Dataset
from feedmill.sources.delimited import COMMA, read_records
from feedmill.sources.scratch import staged
from feedmill.store.erasure import copy_excluding_accounts, erase_from_store
from feedmill.store.exports import export_comments, export_old_site_lists
from feedmill.store.maintenance import move_period
from feedmill.store.mirror import mirror, mirror_snapshots
from feedmill.store.naming import Naming
from feedmill.store.setup import set_up, write_snapshot
from feedmill.store.sync import sync
from feedmill.store.warehouse import Store
from feedmill.streaming.activity import CommenterSessions, TopicWindows
from feedmill.streaming.loads import CommentLoad, EdgeRefresh, PostLoad
from feedmill.streaming.monitors import BoardProgress, CaptureHealth, PostGrowth

STREAMS = {
    "comments": CommentLoad,
    "posts": PostLoad,
    "edges": EdgeRefresh,
    "board-progress": BoardProgress,
    "post-growth": PostGrowth,
    "capture-health": CaptureHealth,
    "topic-windows": TopicWindows,
    "commenter-sessions": CommenterSessions,
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show its report or write it to ``--output``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _collect:
        try:
            args.days = DateRange.parse(args.start_date, args.end_date)
            args.period = args.board_date and BoardPeriod.parse(
                args.period_type, args.board_date
            )
            validate_quota(args.edge_quota)
        except ValueError as error:
            parser.error(str(error))
    if args.command is _erase and bool(args.data) != bool(args.folder):
        parser.error("give a new folder with --data, and none with --store")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feedmill").setLevel(logging.INFO)
    report = args.command(build_session(settings=dict(args.conf)), args)
    if report is None:
        return
    if args.output:
        report.write.parquet(args.output)
    else:
        report.show(args.show, truncate=80)


def _open_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.store, args.earlier and Dataset(spark, args.earlier))


def _setup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the store's tables, moving the rows of earlier runs into them."""
    return set_up(
        Store(spark, args.store), args.earlier and Dataset(spark, args.earlier)
    )


def _collect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the captures of some authors and days. Run it again to resume."""
    captures = Dataset(spark, args.data)
    run = CollectionRun(
        _open_store(spark, args), captures, args.days, args.stages, args.edge_quota
    )
    if args.period:
        return run.for_period(args.period)
    return run.for_authors(_read_account_lists(spark, args.authors))


def _read_account_lists(spark: SparkSession, path: str) -> DataFrame:
    return extract_listed_authors(
        staged(read_records(spark, path, COMMA), "account-lists"), suffix=".csv"
    )


def _load_comments(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load all captured comments and replies. Several such loads may share a store."""
    return load_pages(
        _open_store(spark, args), Dataset(spark, args.data)["comment_pages"]
    )[1]


def _refresh_counters(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give the stored posts the counters that were captured since their last crawl."""
    return refresh_counters(
        _open_store(spark, args), Dataset(spark, args.data)["feed_pages"]
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of old delimited files, each once."""
    return load_files(_open_store(spark, args), args.folder).files


def _inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the records, lines and bytes of the delimited files in a folder."""
    return profile_folder(spark, args.folder)


def _move_period(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Correct the date of one period in the store's own leaderboard table."""
    wrong, right = [
        BoardPeriod.parse(args.period_type, day) for day in (args.wrong, args.right)
    ]
    return move_period(
        _open_store(spark, args).table(LEADERBOARD), wrong, right
    ).filter(right.matches())


def _export_comments(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the current comments and replies to a folder of tab-separated files."""
    return export_comments(_open_store(spark, args).comments(), args.folder)


def _export_old_lists(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the fans and follows on pages of the older site to comma-separated files."""
    return export_old_site_lists(Dataset(spark, args.data)["edge_pages"], args.folder)


def _mirror(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Send new and corrected rows to the database at spark.feedmill.database.url."""
    send = mirror_snapshots if args.snapshots else mirror
    with configured_database(spark) as database:
        return send(_open_store(spark, args), database, _build_naming(args))


def _sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give the store and that database each the rows that only the other holds."""
    with configured_database(spark) as database:
        received = sync(_open_store(spark, args), database, _build_naming(args))
        counts = [
            rows.selectExpr(f"'{name}'", "count(*)") for name, rows in received.items()
        ]
        return staged(
            reduce(DataFrame.union, counts).toDF("target", "appended"), "sync-report"
        )


def _build_naming(args: argparse.Namespace) -> Naming:
    return Naming(dict(args.table), dict(args.column), args.omit)


def _repair_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reopen the logged work that the captures show to be unfinished."""
    return repair_store_log(_open_store(spark, args), Dataset(spark, args.data))


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase some accounts and their threads from a store, or from a copy of a data folder."""
    accounts = _read_account_lists(spark, args.accounts)
    if args.store:
        return erase_from_store(Store(spark, args.store), accounts)
    return copy_excluding_accounts(
        Dataset(spark, args.data), accounts, Dataset(spark, args.folder)
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give tables of the store the names by which SQL reads them."""
    _open_store(spark, args).publish(dict(args.names))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the published names."""
    return _open_store(spark, args).sql(args.text, dict(args.value))


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the posts and comments that match each phrase best."""
    store = _open_store(spark, args)
    found = search(
        build_search_corpus(store.posts(), store.comments()), args.phrases, args.hits
    )
    return found.orderBy("phrase", "place")


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the store's rows as the stored tables of a data folder, for the queries."""
    write_snapshot(_open_store(spark, args), args.data)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Follow a landing folder. Run it again with the same state folder to resume."""
    job = STREAMS[args.job](Dataset(spark, args.data), args.state, args.files_per_batch)
    job.start(args.every).awaitTermination()
    return job.result()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a data folder."""
    return discover_queries()[args.name](spark, args.data)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedmill")
    commands = parser.add_subparsers(required=True)

    def add(
        run: Command, store: bool = False, data: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_").replace("_", "-"), help=run.__doc__
        )
        command.set_defaults(command=run)
        if store:
            command.add_argument(
                "--store", required=True, help="root folder of the written tables"
            )
            command.add_argument(
                "--earlier", help="data folder with the tables of earlier runs"
            )
        if data:
            command.add_argument(
                "--data", required=True, help="folder of <name>.parquet tables"
            )
        command.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        command.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        return command

    add(_setup, store=True)

    collect = add(_collect, store=True, data=True)
    source = collect.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--authors", help="a .csv file with a uid column, or a folder of them"
    )
    source.add_argument(
        "--board-date", help="yyyy-MM-dd for a week, yyyy-MM for a month"
    )
    collect.add_argument("--period-type", choices=PERIOD_FORMATS, default="week")
    collect.add_argument("--start-date", required=True, help="first day, yyyy-MM-dd")
    collect.add_argument("--end-date", required=True, help="last day, included")
    collect.add_argument("--stages", nargs="+", choices=STAGES, default=DATED_STAGES)
    collect.add_argument("--edge-quota", type=int, default=DEFAULT_EDGE_QUOTA)

    add(_backfill, store=True).add_argument("folder")
    add(_inspect).add_argument("folder")
    add(_export_comments, store=True).add_argument("folder")
    add(_export_old_lists, data=True).add_argument("folder")
    add(_snapshot, store=True, data=True)
    add(_repair_log, store=True, data=True)
    add(_load_comments, store=True, data=True)
    add(_refresh_counters, store=True, data=True)
    add(_publish, store=True).add_argument(
        "names", type=_setting, nargs="+", metavar="TABLE=NAME"
    )

    sql = add(_sql, store=True)
    sql.add_argument("text")
    sql.add_argument(
        "--value",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="the text that :NAME stands for",
    )

    find = add(_search, store=True)
    find.add_argument("phrases", nargs="+")
    find.add_argument(
        "--hits", type=int, default=10, help="texts to find for each phrase"
    )

    send = add(_mirror, store=True)
    send.add_argument(
        "--snapshots", action="store_true", help="keep every crawl of a key"
    )
    for command in (send, add(_sync, store=True)):
        for kind in ("table", "column"):
            command.add_argument(
                f"--{kind}",
                type=_setting,
                action="append",
                default=[],
                metavar="OURS=THEIRS",
                help=f"the database's name for a {kind}",
            )
        command.add_argument(
            "--omit", nargs="+", default=[], help="columns that may be left out"
        )

    erase = add(_erase)
    holder = erase.add_mutually_exclusive_group(required=True)
    holder.add_argument(
        "--store", help="root folder of the written tables, which are rewritten"
    )
    holder.add_argument("--data", help="a data folder, which is copied")
    erase.add_argument(
        "--accounts", required=True, help="a .csv file with a uid column"
    )
    erase.add_argument("folder", nargs="?", help="new folder for the copy of --data")

    move = add(_move_period, store=True)
    move.add_argument("wrong", help="the date that the period has")
    move.add_argument("right", help="the date that it should have")
    move.add_argument("--period-type", choices=PERIOD_FORMATS, default="week")

    stream = add(_stream, data=True)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--state", required=True, help="folder for the checkpoint and the tables"
    )
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.add_argument("--files-per-batch", type=int)

    add(_query, data=True).add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    return parser
