"""End-to-end reminder campaign pipeline: open the campaign, fill its outbox, send, log deliveries and close.

Each step commits before the next starts and skips completed work. Rerunning a campaign therefore resumes it and never
resends a message that has a receipt or a send log entry.
"""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row

from latchwork.defaults import BATCH_SIZE, THRESHOLD_DAYS
from latchwork.delivery import campaigns
from latchwork.delivery.dispatch import Clock, Pace, send_outbox
from latchwork.delivery.receipts import log_deliveries, get_message_outcomes
from latchwork.delivery.senders import Sender
from latchwork.functions.identifiers import campaign_key
from latchwork.operators.joins import anti_join
from latchwork.sources.store import Snapshot, Store, Transaction, read_history
from latchwork.sources.tables import (
    USER_LOCK_KEY,
    HOLDOUT,
    LOCKS,
    MAPPINGS,
    OUTBOX,
    RECEIPTS,
    SENDS,
)
from latchwork.targeting.messages import (
    MESSAGE_TYPE,
    MessageStyle,
    assign_batches,
    build_messages,
)
from latchwork.targeting.selection import audience
from latchwork.targeting.suppression import frequency_cap

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Campaign:
    """Configuration for a reminder campaign.

    Attributes:
        campaign_id: A UUID. Rerunning with the same ID resumes that campaign.
        run_time: The reference time for the staleness threshold.
        base_url: The base URL for tracking links.
        threshold_days: The age in days at which a battery check is stale.
        batch_size: The number of messages per sender call.
        campaign_type: The label used to group campaigns in reports.
        style: The message text and appearance.
        frequency_cap: If set, exclude users already reminded about the lock by this many campaigns within four weeks.
        spare_holdout: Whether to exclude the stored holdout group.
    """

    campaign_id: str
    run_time: datetime
    base_url: str
    threshold_days: int = THRESHOLD_DAYS
    batch_size: int = BATCH_SIZE
    campaign_type: str = MESSAGE_TYPE
    style: MessageStyle = MessageStyle()
    frequency_cap: int | None = None
    spare_holdout: bool = False

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(f"batch_size must be positive, got {self.batch_size}")


def with_stored_settings(state: Snapshot, campaign: Campaign) -> Campaign:
    """Return `campaign` with the settings stored when it was opened, if any. These apply until it completes."""
    stored_settings = state.marks.get(f"settings:{campaign.campaign_id}")
    if not stored_settings:
        return campaign
    parsed_fields = {
        "run_time": datetime.fromisoformat(stored_settings["run_time"]),
        "style": MessageStyle(**stored_settings["style"]),
    }
    return Campaign(**stored_settings | parsed_fields)


def get_campaign_outcomes(state: Snapshot, campaign_ids: list[str]) -> DataFrame:
    """Return the campaigns' messages that have a receipt or a send log entry, each with its `success` flag."""
    return get_message_outcomes(
        state.read(RECEIPTS, campaign_ids), read_history(state, SENDS, campaign_ids)
    )


def _get_members(state: Snapshot, campaign: Campaign) -> DataFrame:
    audience_df = audience(
        state.read(LOCKS),
        state.read(MAPPINGS),
        campaign.run_time,
        campaign.threshold_days,
    )
    if campaign.spare_holdout:
        audience_df = anti_join(
            audience_df, state.read(HOLDOUT).where("held_out"), ["user_id"]
        )
    if campaign.frequency_cap is not None:
        capped_df = frequency_cap(
            audience_df,
            read_history(state, SENDS),
            campaign.run_time,
            cap=campaign.frequency_cap,
        )
        audience_df = capped_df.where("NOT suppressed").select(*audience_df.columns)
    return audience_df


def fill_outbox(change: Transaction, campaign: Campaign) -> None:
    """Write batched messages for all pending recipients to the outbox, unless the campaign already has one.

    The outbox snapshots the audience, since locks and mappings may change while the campaign is being sent.
    """
    checkpoint_key = f"outbox:{campaign.campaign_id}"
    if change.marks.get(checkpoint_key):
        return
    pending_df = anti_join(
        _get_members(change, campaign),
        get_campaign_outcomes(change, [campaign.campaign_id]),
        USER_LOCK_KEY,
    )
    batched_df = assign_batches(pending_df, campaign.batch_size)
    messages_df = build_messages(
        batched_df,
        campaign.campaign_id,
        campaign.threshold_days,
        campaign.base_url,
        campaign.style,
    )
    change.append(OUTBOX, messages_df)
    change.marks[checkpoint_key] = True


def _validate_campaign(campaign: Campaign) -> Campaign:
    """Validate a caller-supplied campaign and return it with a normalized ID."""
    if campaign.threshold_days < 0:
        raise ValueError(
            f"threshold_days must not be negative, got {campaign.threshold_days}"
        )
    return replace(campaign, campaign_id=campaign_key(campaign.campaign_id))


def _open_campaign(
    change: Transaction, campaign: Campaign, for_review: bool = False
) -> None:
    change.marks[f"settings:{campaign.campaign_id}"] = asdict(campaign) | {
        "run_time": campaign.run_time.isoformat()
    }
    campaigns.hold_for_review(change, campaign.campaign_id, for_review)
    campaigns.open_campaign(
        change,
        campaign.campaign_id,
        campaign.campaign_type,
        campaign.threshold_days,
        campaign.run_time,
    )


def prepare_campaign(change: Transaction, campaign: Campaign) -> None:
    """Open a new `campaign` and fill its outbox for review. Call `run_campaign` to send the messages."""
    campaign = _validate_campaign(campaign)
    if campaigns.find_campaign(change, campaign.campaign_id):
        raise ValueError(f"campaign {campaign.campaign_id} exists already")
    _open_campaign(change, campaign, for_review=True)
    fill_outbox(change, campaign)


def run_campaign(
    store: Store, campaign: Campaign, sender: Sender, rate_limit: Pace = Pace()
) -> Row:
    """Run `campaign`, or resume it with its original settings if already opened, and return its stored row.

    A completed campaign is returned unchanged. If a step raises, the campaign is closed as failed with its partial
    totals and the exception is re-raised.
    """
    campaign = _validate_campaign(campaign)
    clock = Clock.starting_at(campaign.run_time)
    campaign_row = campaigns.find_campaign(store.snapshot(), campaign.campaign_id)
    if campaign_row and campaign_row.status == campaigns.COMPLETED:
        return campaign_row

    if (
        campaign_row
        and campaign_row.status in (campaigns.RUNNING, campaigns.FAILED)
        and campaign_row.created_at
    ):
        campaign = replace(
            campaign,
            run_time=campaign_row.created_at,
            threshold_days=campaign_row.threshold_days,
        )
    campaign = with_stored_settings(store.snapshot(), campaign)
    store.apply(_open_campaign, campaign)
    return _execute_campaign(
        store, campaign, sender, rate_limit, clock, repair_log=campaign_row is not None
    )


def resume_campaign(
    store: Store,
    as_of: datetime,
    base_url: str,
    sender: Sender,
    rate_limit: Pace = Pace(),
    campaign_id: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> Row | None:
    """Resume a running campaign, by default the latest, using its original cutoff.

    `base_url` and `batch_size` only apply to campaigns that were opened externally and have no stored settings.
    Returns the campaign's stored row, or None if not found. A campaign that is not running is returned unchanged.
    """
    state = store.snapshot()
    if campaign_id:
        campaign_row = campaigns.find_campaign(state, campaign_key(campaign_id))
    else:
        campaign_row = campaigns.get_latest_running_campaign(state)
    if campaign_row is None or campaign_row.status != campaigns.RUNNING:
        return campaign_row
    if campaign_row.created_at is None:
        raise ValueError(
            f"campaign {campaign_row.campaign_id} has no creation time, so its audience is unknown"
        )
    campaign = Campaign(
        campaign_row.campaign_id,
        campaign_row.created_at,
        base_url,
        campaign_row.threshold_days,
        batch_size,
    )
    store.apply(campaigns.hold_for_review, campaign_row.campaign_id, False)
    return _execute_campaign(
        store,
        with_stored_settings(state, campaign),
        sender,
        rate_limit,
        Clock.starting_at(as_of),
        repair_log=True,
    )


def _execute_campaign(
    store: Store,
    campaign: Campaign,
    sender: Sender,
    rate_limit: Pace,
    clock: Clock,
    repair_log: bool,
) -> Row:
    campaign_id = campaign.campaign_id

    def close_campaign(change: Transaction, status: str) -> None:
        campaigns.close_campaigns(
            change,
            [campaign_id],
            get_campaign_outcomes(change, [campaign_id]),
            clock.now(),
            status,
        )

    try:
        if repair_log:
            store.apply(log_deliveries, [campaign_id])
        store.apply(fill_outbox, campaign)
        send_outbox(store, campaign_id, sender, rate_limit, clock)
        store.apply(close_campaign, campaigns.COMPLETED)
    except Exception:
        log.error("campaign %s broke off and is closed as failed", campaign_id)
        store.apply(close_campaign, campaigns.FAILED)
        raise
    return campaigns.find_campaign(store.snapshot(), campaign_id)
