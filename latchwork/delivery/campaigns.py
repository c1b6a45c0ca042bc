"""The campaign table: one row per run, opened before sending and closed with its totals."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, when

from latchwork.delivery.receipts import aggregate_delivery_totals, get_message_outcomes
from latchwork.functions.instants import instant
from latchwork.sources.store import Snapshot, Transaction
from latchwork.sources.tables import CAMPAIGNS, OUTBOX, RECEIPTS

RUNNING = "running"
COMPLETED = "completed"
FAILED = "failed"

_REVIEW_PREFIX = "in_review:"


def _collect_first_row(campaigns: DataFrame) -> Row | None:
    """Collect the first row, if any, via Arrow to keep timestamps in UTC; `first` would convert them to local time."""
    rows = campaigns.limit(1).toArrow().to_pylist()
    return Row(**rows[0]) if rows else None


def collect_campaign_ids(campaigns: DataFrame) -> list[str]:
    """Collect the ids of `campaigns` to the driver, so that event scans can prune all other campaigns.

    This is safe because the campaign table has one row per run, regardless of fleet size.
    """
    return [row.campaign_id for row in campaigns.select("campaign_id").collect()]


def find_campaign(snapshot: Snapshot, campaign_id: str) -> Row | None:
    """Return the campaign's stored row, or None if it does not exist."""
    return _collect_first_row(snapshot.read(CAMPAIGNS, [campaign_id]))


def hold_for_review(change: Transaction, campaign_id: str, is_held: bool) -> None:
    """Set or clear the flag that marks an open campaign as pending review and not yet run."""
    change.marks[_REVIEW_PREFIX + campaign_id] = is_held


def get_running_campaigns(snapshot: Snapshot) -> DataFrame:
    """Return the campaigns that were started and not closed, excluding those pending review."""
    in_review_ids = [
        key.removeprefix(_REVIEW_PREFIX)
        for key, is_set in snapshot.marks.items()
        if is_set and _REVIEW_PREFIX in key
    ]
    return snapshot.read(CAMPAIGNS).where(
        (col("status") == RUNNING) & ~col("campaign_id").isin(in_review_ids)
    )


def get_latest_running_campaign(snapshot: Snapshot) -> Row | None:
    """Return the most recently created running campaign, if any, ignoring those with a null `created_at`."""
    running_campaigns = get_running_campaigns(snapshot).where(
        col("created_at").isNotNull()
    )
    return _collect_first_row(
        running_campaigns.orderBy(desc("created_at"), desc("campaign_id"))
    )


def open_campaign(
    change: Transaction,
    campaign_id: str,
    campaign_type: str,
    threshold_days: int,
    created_at: datetime,
) -> None:
    """Upsert the campaign's row with running status and zero totals."""
    values = {
        "campaign_id": campaign_id,
        "campaign_type": campaign_type,
        "created_at": instant(created_at),
        "completed_at": None,
        "threshold_days": threshold_days,
        "total_sent": 0,
        "total_failed": 0,
        "status": RUNNING,
    }
    new_campaign = change.spark.range(1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )
    other_campaigns = change.read(CAMPAIGNS).where(col("campaign_id") != campaign_id)
    change.replace(
        CAMPAIGNS, other_campaigns.unionByName(new_campaign).hint("rebalance")
    )


def with_outbox_size(snapshot: Snapshot, campaign_id: str) -> DataFrame:
    """Return the campaign's stored row with the `queued_messages` and `queued_batches` counts of its outbox."""
    aggregations = {"queued_messages": count("*"), "queued_batches": F.max("batch_no")}
    grouped_outbox = snapshot.read(OUTBOX, [campaign_id]).groupBy("campaign_id")
    outbox_counts = grouped_outbox.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return (
        snapshot.read(CAMPAIGNS, [campaign_id])
        .join(outbox_counts, "campaign_id", "left")
        .fillna(0, list(aggregations))
    )


def close_campaigns(
    change: Transaction,
    campaign_ids: Sequence[str],
    outcomes: DataFrame,
    closed_at: datetime,
    status: str = COMPLETED,
) -> None:
    """Update only the given campaigns with their totals from message `outcomes`, a completion time and `status`."""
    totals = aggregate_delivery_totals(outcomes).toDF("campaign_id", "sent", "failed")
    final_values = {
        "total_sent": coalesce("sent", lit(0)),
        "total_failed": coalesce("failed", lit(0)),
        "completed_at": instant(closed_at),
        "status": lit(status),
    }
    should_close = col("campaign_id").isin(list(campaign_ids))
    updates = {
        name: when(should_close, value).otherwise(col(name))
        for name, value in final_values.items()
    }
    change.replace(
        CAMPAIGNS,
        change.read(CAMPAIGNS).join(totals, "campaign_id", "left").withColumns(updates),
    )


def complete_running_campaigns(change: Transaction, as_of: datetime) -> None:
    """Close every campaign that was left running, computing its totals from the receipts."""
    if running_ids := collect_campaign_ids(get_running_campaigns(change)):
        close_campaigns(
            change,
            running_ids,
            get_message_outcomes(change.read(RECEIPTS, running_ids)),
            as_of,
        )
