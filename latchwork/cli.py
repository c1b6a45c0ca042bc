"""Run reminder campaigns, take in their responses and report on them."""

import argparse
import inspect
import json
import logging
import pkgutil
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Row, SparkSession

from latchwork import defaults
from latchwork.analytics.funnel import get_report_start
from latchwork.analytics.incremental import (
    refresh_funnel,
    refresh_weekly_reach,
    read_stored_funnel,
)
from latchwork.analytics.sketches import estimate_rolling_reach
from latchwork.delivery.campaigns import complete_running_campaigns, with_outbox_size
from latchwork.delivery.dispatch import Pace
from latchwork.delivery.receipts import log_deliveries
from latchwork.delivery.tokens import prune_dead_tokens
from latchwork.functions.identifiers import campaign_key
from latchwork.maintenance import activity, changes, constraints, retention, scrubbing
from latchwork.named_queries import named_queries
from latchwork.plans.campaign import (
    Campaign,
    prepare_campaign,
    resume_campaign,
    run_campaign,
)
from latchwork.plans.report import REPORT_KINDS, publish_report
from latchwork.plans.retries import retry_failed_messages
from latchwork.plans.weekly_cycle import summarise_cycle, run_weekly_cycle
from latchwork.session import build_session
from latchwork.sources import dumps, tables
from latchwork.sources.database import read_database_table
from latchwork.sources.exports import export_new_rows
from latchwork.sources.files import Location
from latchwork.sources.lock_documents import DIALECTS, load_lock_scan
from latchwork.sources.store import Store, TableFolder, Transaction, open_tables
from latchwork.streaming import follow_ups, metrics, requests, sessions, stale_locks
from latchwork.streaming.runner import read_parquet_stream
from latchwork.tracking import loads

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100

# Each kind of raw input, with its table definition and the job that takes it in.
INGEST_HANDLERS = {
    "clicks": (tables.CLICK_REQUESTS, loads.record_clicks),
    "checks": (tables.CHECK_REQUESTS, loads.record_checks),
    "locks": (tables.LOCK_EXPORT, changes.merge_lock_export),
    "mappings": (tables.PENDING_WRITES, changes.upsert_mappings),
    "signups": (tables.PENDING_WRITES, changes.import_users),
    "send-logs": (tables.PENDING_WRITES, changes.append_send_logs),
    "erasures": (tables.PENDING_WRITES, retention.erase_queued_users),
}

# Upkeep jobs, as functions of a transaction and the run time.
MAINTENANCE_TASKS = {
    "log-deliveries": lambda change, _: log_deliveries(change),
    "replay-checks": lambda change, _: loads.replay_rejected_checks(change),
    "complete-campaigns": complete_running_campaigns,
    "prune-tokens": prune_dead_tokens,
    "archive": lambda change, as_of: retention.archive_campaigns(
        change, get_report_start(as_of)
    ),
    "index-activity": lambda change, _: activity.index_activity(change),
    "compact": lambda change, _: retention.compact_tables(change),
}

# Each stream, with the function that starts it and the tables whose arriving files it reads.
STREAMS = {
    "clicks": (requests.start_click_recording, [tables.CLICK_REQUESTS]),
    "checks": (requests.start_check_recording, [tables.CHECK_REQUESTS]),
    "funnel": (metrics.start_live_funnel, [tables.CLICKS, tables.CHECKS]),
    "deliveries": (metrics.start_delivery_progress, [tables.RECEIPTS]),
    "alarms": (metrics.start_error_alarms, [tables.RECEIPTS]),
    "activity": (metrics.start_hourly_activity, tables.EVENT_TABLES),
    "bursts": (metrics.start_address_bursts, [tables.CLICKS]),
    "sessions": (sessions.start_click_sessions, [tables.CLICKS]),
    "follow-ups": (follow_ups.start_follow_ups, [tables.SENDS, tables.CHECKS]),
    "stale-locks": (stale_locks.start_stale_locks, [tables.LOCK_EXPORT]),
}


def _attach(spark: SparkSession, args: Namespace) -> None:
    """Start a store from a folder of Parquet tables, without copying them."""
    Store(spark, args.store).apply(
        Transaction.attach, args.folder, *(tables.CATALOG[name] for name in args.tables)
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load the six relational tables from a folder of CSV dumps, or from a jdbc: URL."""
    contents = {
        table: (
            read_database_table(spark, table, args.origin)
            if args.origin.startswith("jdbc:")
            else dumps.read_dump(spark, table, f"{args.origin}/{table.name}")
        )
        for table in tables.RELATIONAL_TABLES
    }
    Store(spark, args.store).apply(
        constraints.load_checked if args.enforce else dumps.load_tables, contents
    )


def _dump(spark: SparkSession, args: Namespace) -> None:
    """Dump the six relational tables as CSV."""
    dumps.dump_tables(open_tables(spark, args.store), args.output)


def _scan_locks(spark: SparkSession, args: Namespace) -> None:
    """Replace the lock table with a full JSON-lines export."""
    Store(spark, args.store).apply(load_lock_scan, args.folder, args.dialect)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Take in Parquet files of requests, lock documents or queued writes. Repeating it adds nothing."""
    raw, job = INGEST_HANDLERS[args.kind]
    Store(spark, args.store).apply(
        job, spark.read.schema(raw.schema).parquet(args.input)
    )


def _scrub(spark: SparkSession, args: Namespace) -> None:
    """Store an inbox's request logs and write queue without the rows of erased users, and copy them to a new one."""
    store = Store(spark, args.store)
    cleaned = TableFolder(spark, args.output)
    store.apply(scrubbing.scrub_raw_inputs, TableFolder(spark, args.inbox))
    for table in tables.RAW_INPUTS:
        store.read(table).write.parquet(cleaned.path_of(table))


def _look_up(spark: SparkSession, args: Namespace) -> None:
    """Print all activity of some users or locks as JSON lines, as of the last `upkeep index-activity`."""
    found = activity.look_up(
        Store(spark, args.store).snapshot(), args.users, args.locks
    )
    for line in found.toJSON().toLocalIterator():
        print(line)


def _upkeep(spark: SparkSession, args: Namespace) -> None:
    """Repair or tidy the stored tables."""
    Store(spark, args.store).apply(MAINTENANCE_TASKS[args.kind], args.as_of)


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders that the store no longer uses. Nothing is deleted."""
    for folder in Store(spark, args.store).superseded():
        print(folder)


def _refresh_funnel(spark: SparkSession, args: Namespace) -> None:
    """Add the clicks and checks in a folder of Parquet tables to the stored funnel, once, and print it."""
    store = Store(spark, args.store)
    load = TableFolder(spark, args.folder)
    store.apply(
        refresh_funnel,
        Location(spark, load.path).uri(),
        load.read(tables.CLICKS),
        load.read(tables.CHECKS),
    )
    read_stored_funnel(store.snapshot()).show(MAX_DISPLAY_ROWS, truncate=False)


def _refresh_reach(spark: SparkSession, args: Namespace) -> None:
    """Add the new sends to the stored weekly sketches, and print how many users were reached."""
    store = Store(spark, args.store)
    store.apply(refresh_weekly_reach)
    estimate_rolling_reach(store.read(tables.WEEKLY_REACH)).orderBy(
        "week_start", ascending=False
    ).show(MAX_DISPLAY_ROWS)


def _feed(spark: SparkSession, args: Namespace) -> None:
    """Copy the store's new sends, clicks, checks and receipts into the inbox of the streams that follow them."""
    source = open_tables(spark, args.store)
    inbox = TableFolder(spark, args.inbox)
    for table in (*tables.EVENT_TABLES, tables.RECEIPTS):
        export_new_rows(source, table, inbox.path_of(table))


def _campaign_from_args(args: Namespace) -> Campaign:
    campaign_id = args.campaign_id or str(uuid.uuid4())
    log.info("to continue after a stop, pass --campaign-id %s", campaign_id)
    options = {
        name: getattr(args, name)
        for name in ("threshold_days", "batch_size", "frequency_cap", "spare_holdout")
    }
    return Campaign(campaign_id, args.as_of, args.base_url, **options)


def _rate_limit_from_args(args: Namespace) -> Pace:
    return Pace(args.pause, args.lanes, args.wave_batches)


def _print_campaign(stored: Row | None) -> None:
    print(json.dumps(stored.asDict() if stored else None, default=datetime.isoformat))


def _open_campaign(spark: SparkSession, args: Namespace) -> None:
    """Open a campaign and fill its outbox for review. Nothing is sent until it is run with the same id."""
    store = Store(spark, args.store)
    campaign = _campaign_from_args(args)
    store.apply(prepare_campaign, campaign)
    with_outbox_size(store.snapshot(), campaign.campaign_id).show(
        truncate=False, vertical=True
    )


def _run_campaign(spark: SparkSession, args: Namespace) -> None:
    """Run a reminder campaign, or continue the one with the given id."""
    store = Store(spark, args.store)
    pace = _rate_limit_from_args(args)
    _print_campaign(run_campaign(store, _campaign_from_args(args), args.sender(), pace))


def _resume_campaign(spark: SparkSession, args: Namespace) -> None:
    """Finish a campaign that was left running, by default the newest."""
    store = Store(spark, args.store)
    pace = _rate_limit_from_args(args)
    _print_campaign(
        resume_campaign(
            store,
            args.as_of,
            args.base_url,
            args.sender(),
            pace,
            args.campaign_id,
            args.batch_size,
        )
    )


def _retry(spark: SparkSession, args: Namespace) -> None:
    """Send the passing failures of all running campaigns again. The same --as-of continues a retry."""
    log.info("to continue after a stop, pass --as-of %s", args.as_of.isoformat())
    store = Store(spark, args.store)
    pace = _rate_limit_from_args(args)
    retry_failed_messages(
        store, args.as_of, args.base_url, args.sender(), pace, args.batch_size
    )


def _weekly_cycle(spark: SparkSession, args: Namespace) -> None:
    """Take in changes, run a campaign, load the request logs and report. The same campaign id continues a cycle."""
    store = Store(spark, args.store)
    campaign = _campaign_from_args(args)
    pace = _rate_limit_from_args(args)
    report = run_weekly_cycle(
        store,
        TableFolder(spark, args.inbox),
        campaign,
        args.sender(),
        args.output,
        pace,
    )
    summarise_cycle(store.snapshot(), campaign.campaign_id, report).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Export the analytics report, or one part of it, as JSON, and print it."""
    sections = publish_report(
        open_tables(spark, args.store), args.kind, args.output, args.as_of, args.weeks
    )
    for name, rows in sections.items():
        print(name)
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep tables current from files arriving in <inbox>/<table>.parquet/."""
    start, inputs = STREAMS[args.kind]
    inbox = TableFolder(spark, args.inbox)
    arrivals = [
        read_parquet_stream(spark, table, inbox.path_of(table)) for table in inputs
    ]
    cutoff = (
        [args.as_of, args.threshold_days]
        if start is stale_locks.start_stale_locks
        else []
    )
    start(
        Store(spark, args.store), *arrivals, *cutoff, every=args.every
    ).awaitTermination()


def _cast_to_default_type(default: Any, text: str) -> Any:
    if isinstance(default, tuple):
        return tuple(
            _cast_to_default_type(default[0] if default else 0, part)
            for part in text.split(",")
        )
    if isinstance(default, datetime):
        return datetime.fromisoformat(text)
    return text if default is None else type(default)(text)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and print its first rows or save all of them. It changes no table that it reads."""
    query = named_queries()[args.kind]
    optional = dict(list(inspect.signature(query).parameters.items())[2:])
    given = dict(setting.partition("=")[::2] for setting in args.set)
    if unknown := given.keys() - optional.keys():
        raise SystemExit(
            f"{args.kind} has no parameter {', '.join(unknown)}; it has {', '.join(optional) or 'none'}"
        )
    if "as_of" in optional:
        given.setdefault("as_of", datetime.now(UTC).isoformat())
    rows = query(
        spark,
        args.store,
        **{
            name: _cast_to_default_type(optional[name].default, text)
            for name, text in given.items()
        },
    )
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _add_message_options(parser: ArgumentParser) -> None:
    parser.add_argument("--base-url", required=True, help="where tracking links point")
    parser.add_argument("--batch-size", type=int, default=defaults.BATCH_SIZE)


def _add_sending_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--sender",
        required=True,
        type=pkgutil.resolve_name,
        help="module:function that makes the sender, such as latchwork.delivery.senders:rehearsal_sender",
    )
    parser.add_argument(
        "--pause",
        type=float,
        default=defaults.PAUSE_SECONDS,
        help="seconds between any two batches",
    )
    parser.add_argument(
        "--lanes", type=int, default=Pace.lanes, help="tasks that take turns at sending"
    )
    parser.add_argument(
        "--wave-batches",
        type=int,
        default=Pace.wave_batches,
        help="batches that a crash can repeat",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="latchwork", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, kinds: Sequence[str] = (), dated: bool = False
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        if kinds:
            sub.add_argument(
                "kind", choices=list(kinds), metavar="name" if len(kinds) > 12 else None
            )
        for path in ("store", *paths):
            sub.add_argument(path)
        if dated:
            sub.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                default=datetime.now(UTC),
                help="default: now",
            )
        return sub

    attached = [
        table.name
        for table in (tables.LOCKS, *tables.RELATIONAL_TABLES, tables.RECEIPTS)
    ]
    choices = [
        *attached,
        tables.TRIAL_CASES.name,
        tables.TRIAL_CHECKS.name,
        tables.CLICK_REVIEWS.name,
    ]
    command(_attach, "folder").add_argument(
        "--tables", nargs="+", choices=choices, default=attached
    )
    command(_load, "origin").add_argument(
        "--enforce", action="store_true", help="refuse rows that break a constraint"
    )
    command(_dump, "output")
    command(_scan_locks, "folder").add_argument(
        "--dialect", choices=list(DIALECTS), default="plain"
    )
    command(_ingest, "input", kinds=INGEST_HANDLERS)
    command(_upkeep, kinds=MAINTENANCE_TASKS, dated=True)
    command(_scrub, "inbox", "output")
    lookup = command(_look_up)
    for ids in ("--users", "--locks"):
        lookup.add_argument(ids, nargs="+", type=int, default=[], metavar="ID")
    command(_superseded)
    command(_refresh_funnel, "folder")
    command(_refresh_reach)
    command(_feed, "inbox")

    opening, campaign, resume = (
        command(run, dated=True)
        for run in (_open_campaign, _run_campaign, _resume_campaign)
    )
    cycle = command(_weekly_cycle, "inbox", "output", dated=True)
    stream = command(_stream, "inbox", kinds=STREAMS, dated=True)
    stream.add_argument(
        "--every",
        help='keep running with this interval, such as "30 seconds" (default: catch up)',
    )
    retry = command(_retry, dated=True)
    for sub in (opening, campaign, resume, cycle):
        sub.add_argument("--campaign-id", type=campaign_key)
    for sub in (opening, campaign, resume, cycle, retry):
        _add_message_options(sub)
    for sub in (campaign, resume, cycle, retry):
        _add_sending_options(sub)
    for sub in (opening, campaign, cycle):
        sub.add_argument(
            "--frequency-cap",
            type=int,
            help="skip whom this many campaigns reminded in four weeks",
        )
        sub.add_argument(
            "--spare-holdout", action="store_true", help="skip the stored control group"
        )
    for sub in (opening, campaign, cycle, stream):
        sub.add_argument("--threshold-days", type=int, default=defaults.THRESHOLD_DAYS)

    report = command(_report, "output", kinds=REPORT_KINDS, dated=True)
    report.add_argument("--weeks", type=int, default=defaults.REPORT_WEEKS)

    catalogue = named_queries()
    query = command(_query, kinds=catalogue)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {function.__doc__.splitlines()[0]}"
        for name, function in catalogue.items()
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    query.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet into this new folder",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("latchwork").setLevel(logging.INFO)
    args.run(build_session(), args)
