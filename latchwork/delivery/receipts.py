"""Derive message and token status from push service receipts, which can be duplicated, conflicting or late."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from latchwork.delivery.senders import INVALID_TOKEN, UNREGISTERED_TOKEN
from latchwork.operators.joins import lookup_join, union_by_name
from latchwork.sources.ids import assign_ids
from latchwork.sources.store import Transaction, collect_campaign_ids, read_history
from latchwork.sources.tables import MESSAGE_KEY, RECEIPTS, SENDS


def _latest_receipt(*columns: str) -> Column:
    """Build an aggregate for the latest receipt by `sent_at` (null is earliest), breaking ties by highest id."""
    return F.max(struct("sent_at", "receipt_id", *columns))


def settle_receipts(receipts: DataFrame) -> DataFrame:
    """Return one outcome per message: success if any receipt succeeded, otherwise the latest receipt's error."""
    any_success = bool_or("success")
    return receipts.groupBy(*MESSAGE_KEY).agg(
        count_distinct("receipt_id").alias("attempts"),
        any_success.alias("success"),
        F.min(when(col("success"), col("sent_at"))).alias("delivered_at"),
        when(~any_success, _latest_receipt("error_code")["error_code"]).alias(
            "error_code"
        ),
    )


def match_receipts(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add `has_receipt` and `success` flags to `messages` based on their matching receipts."""
    return lookup_join(messages, get_message_outcomes(receipts), MESSAGE_KEY).select(
        *messages.columns,
        col("success").isNotNull().alias("has_receipt"),
        coalesce("success", lit(False)).alias("success"),
    )


def get_message_outcomes(
    receipts: DataFrame, sends: DataFrame | None = None
) -> DataFrame:
    """Return one row per attempted message, with `success` true if it has a successful receipt or a row in `sends`."""
    outcome_dfs = [receipts.select(*MESSAGE_KEY, "success")]
    if sends is not None:
        outcome_dfs.append(sends.select(*MESSAGE_KEY, lit(True).alias("success")))
    return (
        union_by_name(outcome_dfs)
        .groupBy(*MESSAGE_KEY)
        .agg(bool_or("success").alias("success"))
    )


def aggregate_delivery_totals(outcomes: DataFrame) -> DataFrame:
    """Count sent and failed messages per campaign."""
    return outcomes.groupBy("campaign_id").agg(
        count_if("success").alias("total_sent"),
        count_if(~col("success")).alias("total_failed"),
    )


def find_unlogged_deliveries(receipts: DataFrame, sends: DataFrame) -> DataFrame:
    """Return the first successful receipt of each message that has no row in the send log."""
    first_receipt = F.min(struct("receipt_id", "fcm_id", "sent_at")).alias("first")
    delivered = receipts.where("success").groupBy(*MESSAGE_KEY).agg(first_receipt)
    log_counts = sends.groupBy(*MESSAGE_KEY).agg(count("*").alias("log_rows"))
    return (
        delivered.join(log_counts, MESSAGE_KEY, "left")
        .where(col("log_rows").isNull())
        .select(*MESSAGE_KEY, "first.*")
    )


def log_deliveries(change: Transaction, campaigns: Sequence[str] | None = None) -> None:
    """Backfill missing send log rows for delivered messages, assigning ids in receipt order."""
    receipts = change.read(RECEIPTS, campaigns)
    unlogged = find_unlogged_deliveries(
        receipts,
        read_history(change, SENDS, campaigns or collect_campaign_ids(receipts)),
    )
    new_sends = assign_ids(change, SENDS, unlogged, ["receipt_id"])
    if new_sends is not None:
        change.append(SENDS, new_sends.withColumn("status", lit("sent")))


def find_dead_tokens(receipts: DataFrame) -> DataFrame:
    """Return tokens with a permanent failure and no later success, each with the receipt id of its latest such failure."""
    terminal_receipts = receipts.where(
        col("success") | col("error_code").isin(UNREGISTERED_TOKEN, INVALID_TOKEN)
    )
    latest_by_token = terminal_receipts.groupBy("fcm_id").agg(
        _latest_receipt("success").alias("last")
    )
    return latest_by_token.where(~col("last.success")).select(
        "fcm_id", "last.receipt_id"
    )
