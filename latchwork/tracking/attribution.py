"""Attribute clicks and battery checks to the reminders that preceded them."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import DAY, SECOND, elapsed_units, period_index
from latchwork.operators.asof import asof_join
from latchwork.operators.joins import (
    order_keys_for_sort,
    flag_matches,
    lookup_join,
    semi_join,
    union_by_name,
)
from latchwork.operators.ordered import build_ordered_groups, remaining_min, running_max
from latchwork.sources.scratch import materialize
from latchwork.sources.tables import USER_LOCK_KEY, MESSAGE_KEY, RECIPIENT_KEY


def latest_notification(sends: DataFrame) -> DataFrame:
    """Return each message's latest timestamped send, to which a check arriving now would be attributed."""
    latest = F.max(struct("sent_at", "id", "fcm_id"))
    return (
        sends.where(all_not_null("campaign_id", "sent_at"))
        .groupBy(*order_keys_for_sort(MESSAGE_KEY))
        .agg(latest.alias("latest"), count("*").alias("send_count"))
        .select(
            *MESSAGE_KEY,
            col("latest.id").alias("log_id"),
            "latest.sent_at",
            "latest.fcm_id",
            "send_count"
        )
    )


def attribute_checks(
    checks: DataFrame, sends: DataFrame, time_col: str = "received_at"
) -> DataFrame:
    """Set `days_after_notification`: whole days since the message's latest send at or before `time`, else null."""
    joined = asof_join(checks, sends, MESSAGE_KEY, time_col, ["sent_at"], "send")
    return joined.withColumn(
        "days_after_notification",
        elapsed_units("send.sent_at", time_col, DAY).cast("int"),
    ).drop("send")


def unmatched_checks(checks: DataFrame, sends: DataFrame) -> DataFrame:
    """Return the well-formed `checks` that have no prior send of their message, with the likely `cause`."""
    recipient_sends = semi_join(sends, checks, RECIPIENT_KEY)
    messages = materialize(
        recipient_sends.groupBy(*MESSAGE_KEY).agg(
            F.min("sent_at").alias("first_sent_at")
        )
    )
    joined = lookup_join(checks, messages.withColumn("logged", lit(True)), MESSAGE_KEY)
    unmatched = joined.where(
        col("first_sent_at").isNull() | (col("first_sent_at") > col("received_at"))
    )
    cause = (
        when(col("logged"), "no_earlier_send")
        .when(col("notified"), "other_lock")
        .otherwise("not_notified")
    )
    return flag_matches(unmatched, messages, RECIPIENT_KEY, "notified").select(
        *checks.columns, cause.alias("cause")
    )


def attribute_clicks(clicks: DataFrame, sends: DataFrame) -> DataFrame:
    """Return each click with its latest prior send and the delay, or the reason it is unattributed.

    Clicks have no lock ID, so any send to the same user in the same campaign can match.
    """
    click_events = clicks.select("id", *RECIPIENT_KEY, "clicked_at")
    joined = asof_join(
        click_events,
        sends,
        RECIPIENT_KEY,
        "clicked_at",
        ["sent_at", "id"],
        "send",
        count_as="sends",
    )
    attribution = when(col("send").isNotNull(), "attributed").when(
        col("sends") > 0, "no_earlier_send"
    )
    return joined.select(
        col("id").alias("click_id"),
        attribution.otherwise("not_notified").alias("attribution"),
        col("send.id").alias("log_id"),
        elapsed_units("send.sent_at", "clicked_at", SECOND).alias("delay_seconds"),
    )


def multi_touch_credit(
    checks: DataFrame, sends: DataFrame, lookback: timedelta = timedelta(days=28)
) -> DataFrame:
    """Compute each campaign's first-touch, last-touch and linear credit for checks within `lookback` after its sends.

    Checks are never joined to all of their sends: first and last touch are the sends nearest to either end of the
    lookback window, and linear attribution needs only two sends per campaign and period.
    """
    valid_checks = checks.where(all_not_null("checked_at")).select(
        col("id").alias("check_id"),
        *USER_LOCK_KEY,
        "checked_at",
        (col("checked_at") - lit(lookback)).alias("opens_at")
    )
    valid_sends = sends.where(all_not_null("campaign_id", "sent_at")).select(
        *USER_LOCK_KEY, "sent_at", "id", "campaign_id"
    )
    touches = materialize(semi_join(valid_sends, valid_checks, USER_LOCK_KEY))
    return (
        union_by_name(
            [
                _find_first_and_last_touches(valid_checks, touches, lookback),
                _compute_linear_attribution(valid_checks, touches, lookback),
            ]
        )
        .groupBy("campaign_id")
        .agg(
            count("share").alias("assisted_checks"),
            count_if("is_first").alias("first_touch"),
            count_if(~col("is_first")).alias("last_touch"),
            F.sum("share").alias("even_credit"),
        )
    )


def _find_first_and_last_touches(
    checks: DataFrame, touches: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return the first-touch and last-touch campaign of each attributable check, distinguished by `is_first`.

    Window boundaries and sends are merged into one timeline. On timestamp ties, window starts sort first and ends last.
    """
    touch_expr = "struct(sent_at, id, campaign_id) AS touch"
    timeline = union_by_name(
        [
            checks.selectExpr(
                *USER_LOCK_KEY, "opens_at AS time", "-1 AS edge", "check_id AS id"
            ),
            touches.selectExpr(
                *USER_LOCK_KEY, "sent_at AS time", "0 AS edge", "id", touch_expr
            ),
            checks.selectExpr(
                *USER_LOCK_KEY, "checked_at AS time", "1 AS edge", "check_id AS id"
            ),
        ]
    )
    filled_timeline = build_ordered_groups(
        timeline, USER_LOCK_KEY, ["time", "edge", "id"]
    ).scan(ahead=remaining_min(col("touch")), behind=running_max(col("touch")))
    is_window_start = col("edge") < 0
    nearest = when(is_window_start, col("ahead")).otherwise(col("behind"))
    in_window = (col("edge") != 0) & (
        F.abs(nearest["sent_at"] - col("time")) <= lit(lookback)
    )
    boundaries = filled_timeline.rows.where(in_window)
    return boundaries.select(
        nearest["campaign_id"].alias("campaign_id"), is_window_start.alias("is_first")
    )


def _compute_linear_attribution(
    checks: DataFrame, touches: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return one row per check and contributing campaign, with that campaign's equal `share` of the credit.

    Time is bucketed into periods of length `lookback`, so each window spans two consecutive periods. A campaign
    therefore has a send in the window if and only if its first or last send in one of those periods is in the window.
    """
    send_bounds = touches.groupBy(
        *USER_LOCK_KEY, "campaign_id", period_index("sent_at", lookback).alias("period")
    ).agg(F.min("sent_at").alias("earliest"), F.max("sent_at").alias("latest"))
    check_period = period_index("checked_at", lookback)
    checks_by_period = checks.withColumn(
        "period", explode(array(check_period - 1, check_period))
    )
    window_bounds = col("opens_at"), col("checked_at")
    check_campaigns = (
        lookup_join(checks_by_period, send_bounds, [*USER_LOCK_KEY, "period"], "inner")
        .where(
            col("earliest").between(*window_bounds)
            | col("latest").between(*window_bounds)
        )
        .select("check_id", "campaign_id")
        .distinct()
    )
    return check_campaigns.select(
        "campaign_id",
        (1 / count("*").over(Window.partitionBy("check_id"))).alias("share"),
    )
