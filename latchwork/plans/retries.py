"""Retry messages in running campaigns that failed with a transient error."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from latchwork.defaults import BATCH_SIZE
from latchwork.delivery.campaigns import get_running_campaigns
from latchwork.delivery.dispatch import Clock, DispatchJob, Pace, run_dispatch_job
from latchwork.delivery.receipts import settle_receipts
from latchwork.delivery.senders import TRANSIENT_ERRORS, Sender
from latchwork.functions.instants import format_iso_timestamp
from latchwork.operators.joins import anti_join, lookup_join, union_by_name
from latchwork.plans.campaign import Campaign, with_stored_settings
from latchwork.sources.store import Snapshot, Store, Transaction, read_history
from latchwork.sources.tables import (
    USER_LOCK_KEY,
    MAPPINGS,
    MESSAGE_KEY,
    RECEIPTS,
    RETRY_OUTBOX,
    SENDS,
)
from latchwork.targeting.messages import assign_batches, build_messages


def find_retryable_messages(
    receipts_df: DataFrame, sends_df: DataFrame, mappings_df: DataFrame
) -> DataFrame:
    """Return undelivered messages whose last failure was transient, with their current token. Skip those without one."""
    failed_df = (
        settle_receipts(receipts_df)
        .where(col("error_code").isin(*TRANSIENT_ERRORS))
        .select(*MESSAGE_KEY)
    )
    tokens_df = mappings_df.groupBy(*USER_LOCK_KEY).agg(
        max_by("fcm_id", "mapping_id").alias("fcm_id")
    )
    return lookup_join(
        anti_join(failed_df, sends_df, MESSAGE_KEY, hot=False),
        tokens_df.where("fcm_id IS NOT NULL"),
        USER_LOCK_KEY,
        "inner",
    )


def retry_failed_messages(
    store: Store,
    as_of: datetime,
    base_url: str,
    sender: Sender,
    rate_limit: Pace = Pace(),
    batch_size: int = BATCH_SIZE,
) -> None:
    """Resend the retryable messages of all running campaigns once, and store their receipts and send log entries.

    `as_of` identifies the retry run: the same timestamp resumes it, and a different one starts a new run.
    `base_url` applies to campaigns that were opened externally and have no stored settings.
    """
    retry_id = format_iso_timestamp(as_of)

    def read_outbox(state: Snapshot) -> DataFrame:
        return state.read(RETRY_OUTBOX).where(col("retry_id") == retry_id)

    store.apply(_enqueue_retries, retry_id, as_of, base_url, batch_size)
    run_dispatch_job(
        store,
        DispatchJob(f"retry-{retry_id}", read_outbox),
        sender,
        rate_limit,
        Clock.starting_at(as_of),
    )


def _enqueue_retries(
    change: Transaction, retry_id: str, as_of: datetime, base_url: str, batch_size: int
) -> None:
    checkpoint_key = f"outbox:{retry_id}"
    if change.marks.get(checkpoint_key):
        return
    change.marks[checkpoint_key] = True
    thresholds = dict(
        get_running_campaigns(change).select("campaign_id", "threshold_days").collect()
    )
    if not (running_ids := list(thresholds)):
        return
    retryable_df = find_retryable_messages(
        change.read(RECEIPTS, running_ids),
        read_history(change, SENDS, running_ids),
        change.read(MAPPINGS),
    )
    batched_df = assign_batches(
        retryable_df, batch_size, ["campaign_id", "lock_id", "user_id"]
    )

    def build_campaign_messages(campaign_id: str) -> DataFrame:
        campaign = with_stored_settings(
            change, Campaign(campaign_id, as_of, base_url, thresholds[campaign_id])
        )
        campaign_batches_df = batched_df.where(col("campaign_id") == campaign_id)
        return build_messages(
            campaign_batches_df,
            campaign_id,
            campaign.threshold_days,
            campaign.base_url,
            campaign.style,
        )

    change.append(
        RETRY_OUTBOX,
        union_by_name(map(build_campaign_messages, running_ids)).withColumn(
            "retry_id", lit(retry_id)
        ),
    )
