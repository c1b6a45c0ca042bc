"""User engagement metrics for reminder campaigns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)

from latchwork.functions.evaluation import all_not_null
from latchwork.functions.rates import percent, safe_divide
from latchwork.operators.joins import flag_matches, lookup_join, union_by_name
from latchwork.sources.tables import RECIPIENT_KEY

# User-agent pattern for each platform. Order matters: the first match wins.
PLATFORM_PATTERNS = {"robot": "bot", "android": "android", "ios": "ios"}


def recipients(sends: DataFrame, clicks: DataFrame, checks: DataFrame) -> DataFrame:
    """Return one row per campaign and user in the send log, with send times, response flags and response times.

    Sends with a null campaign id are grouped into a separate row per user and never match a click or check.
    """
    has_campaign = col("campaign_id").isNotNull()
    true_lit = lit(True)
    events = union_by_name(
        [
            sends.select(*RECIPIENT_KEY, "sent_at", true_lit.alias("is_send")),
            clicks.where(has_campaign).select(
                *RECIPIENT_KEY, "clicked_at", true_lit.alias("is_click")
            ),
            checks.where(has_campaign).select(
                *RECIPIENT_KEY, "checked_at", true_lit.alias("is_check")
            ),
        ]
    )
    per_recipient = events.groupBy(*RECIPIENT_KEY).agg(
        count("is_send").alias("sends"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        (count("is_click") > 0).alias("clicked"),
        F.max("clicked_at").alias("last_clicked_at"),
        (count("is_check") > 0).alias("checked"),
        F.max("checked_at").alias("last_checked_at"),
    )
    return per_recipient.where(col("sends") > 0)


def user_engagement(
    sends: DataFrame, clicks: DataFrame, checks: DataFrame
) -> DataFrame:
    """Count the campaigns each notified user received, clicked and acted on, with the latest timestamp of each."""
    return (
        recipients(sends, clicks, checks)
        .groupBy("user_id")
        .agg(
            count("campaign_id").alias("campaigns_received"),
            count_if("clicked").alias("campaigns_clicked"),
            count_if("checked").alias("campaigns_acted_upon"),
            F.max("last_sent_at").alias("last_notification_received"),
            F.max("last_clicked_at").alias("last_click"),
            F.max("last_checked_at").alias("last_battery_check"),
        )
    )


def summarize_engagement(engagement: DataFrame) -> DataFrame:
    """Aggregate `user_engagement` to one row. Averages count campaigns, not events, and are null for empty input."""
    totals = engagement.agg(
        count("*").alias("total_users"),
        F.sum("campaigns_received").alias("received"),
        F.sum("campaigns_clicked").alias("clicked"),
        F.sum("campaigns_acted_upon").alias("acted"),
        count_if(col("campaigns_clicked") > 0).alias("users_who_clicked"),
        count_if(col("campaigns_acted_upon") > 0).alias("users_who_acted"),
    )
    return totals.select(
        "total_users",
        safe_divide("received", "total_users").alias("avg_campaigns_per_user"),
        safe_divide("clicked", "total_users").alias("avg_clicks_per_user"),
        safe_divide("acted", "total_users").alias("avg_actions_per_user"),
        "users_who_clicked",
        "users_who_acted",
        percent("users_who_clicked", "total_users").alias("user_click_rate"),
        percent("users_who_acted", "total_users").alias("user_action_rate"),
    )


def ordered_funnel(sends: DataFrame, clicks: DataFrame, checks: DataFrame) -> DataFrame:
    """Count users per campaign at each ordered step (send, click, check), plus those who converted without a click."""
    # Apply the join's inferred filter up front so both branches reuse one scan and one shuffle.
    notified = recipients(sends, clicks.limit(0), checks).where(
        all_not_null(*RECIPIENT_KEY, "first_sent_at")
    )
    clickers = (
        lookup_join(
            clicks.select(*RECIPIENT_KEY, "clicked_at"),
            notified,
            RECIPIENT_KEY,
            "inner",
        )
        .where(col("clicked_at") >= col("first_sent_at"))
        .groupBy(*RECIPIENT_KEY)
        .agg(
            (count_if(col("last_checked_at") >= col("clicked_at")) > 0).alias(
                "converted"
            )
        )
    )
    responder_count = count_if(col("last_checked_at") >= col("first_sent_at"))
    return (
        union_by_name([notified, clickers])
        .groupBy("campaign_id")
        .agg(
            count("first_sent_at").alias("notified_users"),
            count("converted").alias("clicked_users"),
            count_if("converted").alias("converted_users"),
            (responder_count - count_if("converted")).alias("direct_users"),
        )
    )


def platform(user_agent: Column) -> Column:
    """Classify a user agent by platform."""
    platform_expr = when(user_agent.isNull() | (user_agent == ""), "unknown")
    for name, pattern in PLATFORM_PATTERNS.items():
        platform_expr = platform_expr.when(user_agent.rlike(f"(?i){pattern}"), name)
    return platform_expr.otherwise("other")


def clicks_by_platform(clicks: DataFrame, checks: DataFrame) -> DataFrame:
    """Count clicks and distinct clickers per campaign and platform, plus clickers who also checked in that campaign."""
    clickers = (
        clicks.where(all_not_null("campaign_id"))
        .groupBy(*RECIPIENT_KEY, platform(col("user_agent")).alias("platform"))
        .count()
    )
    return (
        flag_matches(clickers, checks, RECIPIENT_KEY, "checked", hot=False)
        .groupBy("campaign_id", "platform")
        .agg(
            F.sum("count").alias("total_clicks"),
            count("user_id").alias("unique_clickers"),
            count_if("checked").alias("checking_clickers"),
        )
    )


def signup_cohort_activity(
    users: DataFrame, sends: DataFrame, clicks: DataFrame, checks: DataFrame
) -> DataFrame:
    """Return cohort size and reminded, clicking and checking user counts by sign-up month and activity month."""
    metric_sources = {
        "reminded_users": (sends, "sent_at"),
        "clicking_users": (clicks, "clicked_at"),
        "checking_users": (checks, "checked_at"),
    }
    events = union_by_name(
        df.select(
            "user_id",
            trunc(time_col, "month").alias("activity_month"),
            lit(1).alias(metric),
        )
        for metric, (df, time_col) in metric_sources.items()
    ).where(all_not_null("activity_month"))
    user_months = events.groupBy("user_id", "activity_month").agg(
        *(F.max(metric).alias(metric) for metric in metric_sources)
    )
    cohorts = users.where(all_not_null("created_at")).withColumn(
        "cohort_month", trunc("created_at", "month")
    )
    activity = (
        user_months.join(cohorts, "user_id")
        .groupBy("cohort_month", "activity_month")
        .agg(*(count(metric).alias(metric) for metric in metric_sources))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "activity_month", "cohort_size", *metric_sources
    )


def rolling_active_responders(
    clicks: DataFrame, checks: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct responders over each trailing window in `window_days`, for every date with a response.

    Each active date is forward-filled until the user's next one, which avoids double counting without a distinct count.
    """
    event_days = union_by_name(
        events.select("user_id", to_date(time_col).alias("day"))
        for events, time_col in ((clicks, "clicked_at"), (checks, "checked_at"))
    )
    days_to_next = datediff(
        lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    active_days = event_days.where(all_not_null("user_id", "day")).distinct()
    intervals = active_days.select(
        "day", least(days_to_next, lit(max(window_days))).alias("length")
    )
    user_counts = (
        F.sum(when(col("age") < days, col("count"))).alias(f"users_{days}d")
        for days in window_days
    )
    return (
        intervals.groupBy("day", "length")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .groupBy(date_add("day", "age").alias("activity_date"))
        .agg(*user_counts, F.min("age").alias("youngest"))
        .where(col("youngest") == 0)
        .drop("youngest")
    )
