"""Named queries for campaign targeting. Each takes a Spark session and the folder containing the input tables.

Queries that persist a table write it to the store at `output`, or to scratch space if none is given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from latchwork.defaults import AS_OF, BASE_URL, BATCH_SIZE, CAMPAIGN_ID, THRESHOLD_DAYS
from latchwork.plans.campaign import Campaign, fill_outbox
from latchwork.sources.store import (
    read_table,
    read_tables,
    save_table,
    create_scratch_store,
)
from latchwork.sources.tables import (
    HOLDOUT,
    LOCKS,
    MAPPINGS,
    OUTBOX,
    RECENT_FILTER,
    SENDS,
)
from latchwork.targeting import messages, selection, suppression


def stale_locks(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Return locks whose battery check is overdue, each with its earliest check timestamp string."""
    return selection.stale_locks(
        read_table(spark, folder, LOCKS), as_of, threshold_days
    )


def reachable_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lock-user mappings that have a push token."""
    return selection.reachable_mappings(read_table(spark, folder, MAPPINGS))


def audience(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Return the lock, user and token of each message that a campaign would send."""
    return selection.audience(
        *read_tables(spark, folder, LOCKS, MAPPINGS), as_of, threshold_days
    )


def campaign_audience(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Preview the audience with message counts per user and per lock."""
    return selection.with_message_counts(audience(spark, folder, as_of, threshold_days))


def unreachable_stale_locks(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Return stale locks for which no reminder can be delivered, with the cause."""
    locks, mappings = read_tables(spark, folder, LOCKS, MAPPINGS)
    return selection.find_unreachable_locks(
        selection.stale_locks(locks, as_of, threshold_days), mappings
    )


def threshold_sweep(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the next campaign's locks, messages, users and batches at six staleness thresholds."""
    return selection.threshold_sweep(
        *read_tables(spark, folder, LOCKS, MAPPINGS), as_of
    )


def assign_batches(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Split the audience into numbered batches, each with a scheduled send time."""
    batches = messages.assign_batches(
        audience(spark, folder, as_of).drop("fcm_id"), batch_size
    )
    return messages.schedule_batches(batches, as_of)


def build_messages(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    campaign_id: str = CAMPAIGN_ID,
    threshold_days: int = THRESHOLD_DAYS,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Write a campaign's outbox and return the stored payloads flattened into columns."""
    store = create_scratch_store(spark, folder, LOCKS, MAPPINGS)
    store.apply(fill_outbox, Campaign(campaign_id, as_of, base_url, threshold_days))
    return messages.flatten_payload(store.read(OUTBOX))


def user_digest_messages(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Build one digest per user and device instead of one reminder per lock."""
    locks, mappings = read_tables(spark, folder, LOCKS, MAPPINGS)
    return messages.build_digests(
        selection.stale_locks(locks, as_of, threshold_days), mappings
    )


def frequency_capped_audience(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the audience, flagging user-lock pairs reminded by four or more campaigns in the last four weeks."""
    locks, mappings, sends = read_tables(spark, folder, LOCKS, MAPPINGS, SENDS)
    capped = suppression.frequency_cap(
        selection.audience(locks, mappings, as_of), sends, as_of
    )
    return capped.select(
        "lock_id", "user_id", "recent_campaigns", "last_sent_at", "suppressed"
    )


def holdout_sample(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Sample and save a holdout group of 10% of the audience's users, stratified by message count."""
    return save_table(
        HOLDOUT, suppression.assign_holdout(audience(spark, folder, as_of)), output
    )


def recent_reminder_filter(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the last week's reminders and probe it with every reachable mapping."""
    sends, mappings = read_tables(spark, folder, SENDS, MAPPINGS)
    bloom_filter = save_table(
        RECENT_FILTER, suppression.build_recent_filter(sends, as_of), output
    )
    return suppression.probe_recent_filter(
        bloom_filter, selection.reachable_mappings(mappings).drop("fcm_id")
    )
