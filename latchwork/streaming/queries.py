"""Named queries that stream a directory's tables into a scratch store and return the final result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from latchwork.analytics.funnel import FUNNEL_COUNT_COLUMNS
from latchwork.defaults import AS_OF, THRESHOLD_DAYS
from latchwork.sources import tables
from latchwork.sources.store import TableFolder, create_scratch_store
from latchwork.sources.tables import CAMPAIGNS, CHECKS, CLICKS, RECEIPTS, SENDS, Table
from latchwork.streaming import follow_ups, metrics, requests, sessions, stale_locks
from latchwork.streaming.runner import read_parquet_stream
from latchwork.tracking.loads import CHECK_INTAKE, CLICK_INTAKE


def _read_streams(
    spark: SparkSession, folder: str, *source_tables: Table
) -> list[DataFrame]:
    source = TableFolder(spark, folder)
    return [
        read_parquet_stream(spark, table, source.path_of(table))
        for table in source_tables
    ]


def stream_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clicks ingested from the click request stream."""
    store = create_scratch_store(spark, folder, CAMPAIGNS, tables.USERS)
    requests.start_click_recording(
        store, *_read_streams(spark, folder, tables.CLICK_REQUESTS)
    ).awaitTermination()
    return CLICK_INTAKE.accepted(store.snapshot()).drop("id")


def stream_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the battery checks ingested from the check request stream."""
    store = create_scratch_store(spark, folder, SENDS)
    requests.start_check_recording(
        store, *_read_streams(spark, folder, tables.CHECK_REQUESTS)
    ).awaitTermination()
    return CHECK_INTAKE.accepted(store.snapshot()).drop("id")


def stream_campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return live funnel metrics per campaign."""
    store = create_scratch_store(spark, folder, CAMPAIGNS)
    metrics.start_live_funnel(
        store, *_read_streams(spark, folder, CLICKS, CHECKS)
    ).awaitTermination()
    funnel = metrics.live_funnel(store.snapshot())
    return funnel.select(
        "campaign_id", *FUNNEL_COUNT_COLUMNS, "click_through_rate", "conversion_rate"
    )


def stream_delivery_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of attempts, sent messages and failed messages per campaign, from the receipt stream."""
    store = create_scratch_store(spark, folder)
    metrics.start_delivery_progress(
        store, *_read_streams(spark, folder, RECEIPTS)
    ).awaitTermination()
    return store.read(tables.DELIVERY_PROGRESS)


def stream_error_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five-minute windows with failed push attempts."""
    store = create_scratch_store(spark, folder)
    metrics.start_error_alarms(
        store, *_read_streams(spark, folder, RECEIPTS)
    ).awaitTermination()
    return store.read(tables.ERROR_ALARMS)


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return send, click and check counts per campaign and hour."""
    store = create_scratch_store(spark, folder)
    metrics.start_hourly_activity(
        store, *_read_streams(spark, folder, SENDS, CLICKS, CHECKS)
    ).awaitTermination()
    return store.read(tables.HOURLY_ACTIVITY)


def stream_address_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IP addresses with at least three clicks in a ten-minute sliding window."""
    store = create_scratch_store(spark, folder)
    metrics.start_address_bursts(
        store, *_read_streams(spark, folder, CLICKS)
    ).awaitTermination()
    return store.read(tables.ADDRESS_BURSTS)


def stream_click_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's click sessions, split at inactivity gaps longer than 30 minutes."""
    store = create_scratch_store(spark, folder)
    sessions.start_click_sessions(
        store, *_read_streams(spark, folder, CLICKS)
    ).awaitTermination()
    return sessions.click_sessions(store.read(tables.CLICK_SESSIONS))


def stream_unanswered_sends(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the overdue sends with no matching battery check in their response window."""
    store = create_scratch_store(spark, folder)
    follow_ups.start_follow_ups(
        store, *_read_streams(spark, folder, SENDS, CHECKS)
    ).awaitTermination()
    return follow_ups.find_overdue_sends(store.read(tables.OPEN_SENDS), as_of)


def stream_stale_locks(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Return the locks that are stale after applying the document change stream."""
    store = create_scratch_store(spark, folder, tables.LOCKS)
    (export_stream,) = _read_streams(spark, folder, tables.LOCK_EXPORT)
    stale_locks.start_stale_locks(
        store, export_stream, as_of, threshold_days
    ).awaitTermination()
    return store.read(tables.STALE_LOCKS)
