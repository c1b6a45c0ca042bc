"""Named queries for message delivery and its records. Queries that modify tables run against a scratch store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latchwork.defaults import AS_OF, BASE_URL, CAMPAIGN_ID
from latchwork.delivery import campaigns, receipts, throughput, tokens
from latchwork.delivery.dispatch import Clock, Pace, send_outbox
from latchwork.delivery.senders import rehearsal_sender
from latchwork.plans.campaign import Campaign, fill_outbox, prepare_campaign
from latchwork.sources.ids import last_id
from latchwork.sources.store import (
    read_table,
    read_tables,
    save_table,
    create_scratch_store,
)
from latchwork.sources.tables import (
    CAMPAIGNS,
    LOCKS,
    MAPPINGS,
    MESSAGE_KEY,
    OUTBOX,
    PRUNED_TOKENS,
    RECEIPTS,
    SENDS,
    TOKEN_HISTORY,
)


def open_campaign(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Open a campaign and populate its outbox without sending, and return its stored row with the outbox size."""
    store = create_scratch_store(spark, folder, LOCKS, MAPPINGS, CAMPAIGNS)
    store.apply(prepare_campaign, Campaign(CAMPAIGN_ID, as_of, BASE_URL))
    return campaigns.with_outbox_size(store.snapshot(), CAMPAIGN_ID)


def dispatch_messages(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Simulate sending an outbox with every third batch failing, and return the stored receipt of each message."""
    store = create_scratch_store(spark, folder, LOCKS, MAPPINGS)
    store.apply(fill_outbox, Campaign(CAMPAIGN_ID, as_of, BASE_URL))
    send_outbox(
        store,
        CAMPAIGN_ID,
        rehearsal_sender(fail_every=3),
        Pace(pause_seconds=0),
        Clock.starting_at(as_of),
    )
    messages_with_receipts = store.read(OUTBOX).join(store.read(RECEIPTS), MESSAGE_KEY)
    return messages_with_receipts.select(
        "lock_id", "user_id", "batch_no", "success", "error_code"
    )


def settle_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the receipts of each message into its final outcome."""
    return receipts.settle_receipts(read_table(spark, folder, RECEIPTS))


def match_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every logged send, flagged by whether a push service receipt confirms it."""
    sends, delivery_receipts = read_tables(spark, folder, SENDS, RECEIPTS)
    return receipts.match_receipts(
        sends.select(col("id").alias("log_id"), *MESSAGE_KEY), delivery_receipts
    )


def delivery_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sent and failed messages of each campaign that has receipts."""
    return receipts.aggregate_delivery_totals(
        receipts.get_message_outcomes(read_table(spark, folder, RECEIPTS))
    )


def log_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the send log from the receipts, and return the inserted rows."""
    store = create_scratch_store(spark, folder, RECEIPTS, SENDS)
    with store.transaction() as change:
        previous_last_id = last_id(change, SENDS)
        receipts.log_deliveries(change)
    return store.read(SENDS).where(col("id") > previous_last_id)


def complete_campaigns(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Close the campaigns that were left running, and return the updated campaign table."""
    store = create_scratch_store(spark, folder, CAMPAIGNS, RECEIPTS)
    store.apply(campaigns.complete_running_campaigns, as_of)
    return store.read(CAMPAIGNS)


def prune_dead_tokens(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Clear dead push tokens from the mappings, and return the affected mappings."""
    store = create_scratch_store(spark, folder, MAPPINGS, RECEIPTS)
    store.apply(tokens.prune_dead_tokens, as_of)
    return store.read(PRUNED_TOKENS)


def token_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute token validity periods per user and lock, and save them to the store at `output` or to scratch space."""
    return save_table(
        TOKEN_HISTORY, tokens.token_history(read_table(spark, folder, SENDS)), output
    )


def send_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign's peak send rate, longest stall and sends past the job's time limit."""
    return throughput.send_throughput(read_table(spark, folder, SENDS))
