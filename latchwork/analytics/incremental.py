"""Incrementally update stored aggregates without reprocessing history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit

from latchwork.analytics.funnel import (
    FUNNEL_COUNT_COLUMNS,
    count_user_responses,
    responses,
    with_funnel_metrics,
)
from latchwork.analytics.sketches import merge_weekly_sketches, weekly_reach
from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import instant
from latchwork.operators.joins import semi_join, union_by_name
from latchwork.sources.ids import last_id
from latchwork.sources.scratch import materialize
from latchwork.sources.store import (
    Snapshot,
    Transaction,
    collect_campaign_ids,
    read_history,
)
from latchwork.sources.tables import (
    CAMPAIGNS,
    FUNNEL,
    FUNNEL_MEMBERS,
    RECIPIENT_KEY,
    SENDS,
    WEEKLY_REACH,
)


def refresh_funnel(
    change: Transaction, load_name: str, clicks: DataFrame, checks: DataFrame
) -> None:
    """Merge a batch of clicks and checks into the stored funnel, unless `load_name` was already processed.

    Totals are additive but distinct counts are not, so the users already counted in each campaign are also stored.
    """
    load_key = f"funnel_load:{load_name}"
    if change.marks.get(load_key):
        return
    batch_counts = count_user_responses(clicks, checks).where(
        all_not_null("campaign_id")
    )
    events = responses(clicks, checks)
    affected_campaign_ids = (
        collect_campaign_ids(events) if FUNNEL_MEMBERS in change.tables() else None
    )
    members = semi_join(
        change.read(FUNNEL_MEMBERS, affected_campaign_ids), events, RECIPIENT_KEY
    )
    existing_flags = members.groupBy(*RECIPIENT_KEY).agg(
        *(bool_or(flag).alias(flag) for flag in ("clicked", "checked"))
    )

    def is_first_response(count_col: str, flag_col: str) -> Column:
        return (
            all_not_null("user_id")
            & (col(count_col) > 0)
            & ~coalesce(flag_col, lit(False))
        )

    new_flags = {
        "clicked": is_first_response("clicks", "clicked"),
        "checked": is_first_response("checks", "checked"),
    }
    updates = materialize(
        batch_counts.join(existing_flags, RECIPIENT_KEY, "left").withColumns(new_flags)
    )
    deltas = updates.selectExpr(
        "campaign_id", "clicks", "BIGINT(clicked)", "checks", "BIGINT(checked)"
    )
    funnel = (
        union_by_name(
            [change.read(FUNNEL), deltas.toDF("campaign_id", *FUNNEL_COUNT_COLUMNS)]
        )
        .groupBy("campaign_id")
        .agg(*(F.sum(column).alias(column) for column in FUNNEL_COUNT_COLUMNS))
    )
    change.write(
        append={FUNNEL_MEMBERS: updates.where("clicked OR checked")},
        replace={FUNNEL: funnel},
    )
    change.marks[load_key] = True


def read_stored_funnel(snapshot: Snapshot) -> DataFrame:
    """Return cumulative funnel counts and rates for every campaign in the campaigns table."""
    return with_funnel_metrics(snapshot.read(CAMPAIGNS), snapshot.read(FUNNEL))


def refresh_weekly_reach(change: Transaction) -> None:
    """Merge sends logged since the last refresh into the stored weekly sketches, including late-arriving sends."""
    watermark_key = f"summarised:{WEEKLY_REACH.name}"
    sends = read_history(change, SENDS)
    if (watermark := change.marks.get(watermark_key)) is not None:
        sends = sends.where(col("id") > watermark)
    change.replace(
        WEEKLY_REACH,
        merge_weekly_sketches(
            union_by_name([change.read(WEEKLY_REACH), weekly_reach(sends)])
        ),
    )
    change.marks[watermark_key] = last_id(change, SENDS)


def split_by_time(
    events: DataFrame, time_col: str, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split `events` at N ascending `boundaries` into N + 1 batches. Null timestamps go in the first batch."""
    batches = []
    for boundary in boundaries:
        batches.append(
            events.where(col(time_col).isNull() | (col(time_col) < instant(boundary)))
        )
        events = events.where(col(time_col) >= instant(boundary))
    return [*batches, events]
