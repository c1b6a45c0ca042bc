"""Metrics for repeat reminders about the same lock.

A reminder is one message in one campaign, deduplicated across send log entries. Windows cover the reminders of one
user and lock, or the campaigns of one lock, so partition size is bounded by the number of campaigns.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lag,
    lit,
    map_from_entries,
    max_by,
    row_number,
    struct,
    try_element_at,
    when,
)

from latchwork.functions.evaluation import all_not_null
from latchwork.functions.rates import percent
from latchwork.operators.joins import flag_matches, lookup_join, union_by_name
from latchwork.session import estimate_partition_count
from latchwork.sources.tables import USER_LOCK_KEY, MESSAGE_KEY, RECIPIENT_KEY

_REMINDER_KEY = ["campaign_id", "lock_id"]


def _reminder_window() -> WindowSpec:
    return Window.partitionBy(*USER_LOCK_KEY).orderBy("reminded_at", "campaign_id")


def reminders(sends: DataFrame) -> DataFrame:
    """Deduplicate timestamped sends to one row per reminder, with the earliest send time as `reminded_at`."""
    valid_sends = sends.where(all_not_null("campaign_id", "sent_at"))
    return valid_sends.groupBy(*MESSAGE_KEY).agg(F.min("sent_at").alias("reminded_at"))


def get_reminder_check_status(sends: DataFrame, checks: DataFrame) -> DataFrame:
    """Return `reminders` with a `checked` flag and a nullable `first_checked_at`.

    Any matching check sets the flag, even if its timestamp is null or precedes the reminder.
    """
    events = union_by_name([sends, checks.withColumn("is_check", lit(True))])
    return (
        events.where(all_not_null("campaign_id"))
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.min("sent_at").alias("reminded_at"),
            (count("is_check") > 0).alias("checked"),
            F.min("checked_at").alias("first_checked_at"),
        )
        .where(all_not_null("reminded_at"))
    )


def reminder_fatigue(
    sends: DataFrame, clicks: DataFrame, checks: DataFrame
) -> DataFrame:
    """Aggregate responses by the reminder's sequence number for its user and lock."""
    return (
        flag_matches(
            get_reminder_check_status(sends, checks), clicks, RECIPIENT_KEY, "clicked"
        )
        .withColumn("reminder_no", row_number().over(_reminder_window()).cast("long"))
        .groupBy("reminder_no")
        .agg(
            count("*").alias("reminders"),
            *(count_if(flag).alias(flag) for flag in ("clicked", "checked"))
        )
        .withColumn("check_rate", percent("checked", "reminders"))
    )


def ignored_reminder_streaks(sends: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the longest and current streaks of reminders without a check, per user and lock."""
    cumulative_window = _reminder_window().rowsBetween(Window.unboundedPreceding, 0)
    last_answered_no = F.max(when(col("checked"), col("number")).otherwise(0)).over(
        cumulative_window
    )
    current_streak = max_by("streak", "number")
    latest_streak_start = F.max(when(col("streak") == 1, col("reminded_at")))
    return (
        get_reminder_check_status(sends, checks)
        .withColumn("number", row_number().over(_reminder_window()).cast("long"))
        .withColumn("streak", col("number") - last_answered_no)
        .groupBy(*USER_LOCK_KEY)
        .agg(
            count("*").alias("reminders"),
            F.max("streak").alias("longest_streak"),
            current_streak.alias("current_streak"),
            when(current_streak > 0, latest_streak_start).alias("ignored_since"),
        )
    )


def audience_churn(campaigns: DataFrame, sends: DataFrame) -> DataFrame:
    """Count each campaign's retained, returning, new and dropped locks relative to the previous campaign."""
    dated_campaigns = campaigns.select("campaign_id", "created_at").where(
        all_not_null("created_at")
    )
    order_cols = ["created_at", "campaign_id"]
    transitions = (
        lookup_join(
            sends.select(*_REMINDER_KEY).distinct(),
            dated_campaigns,
            ["campaign_id"],
            "inner",
        )
        .withColumn(
            "came_from",
            lag("campaign_id").over(Window.partitionBy("lock_id").orderBy(*order_cols)),
        )
        .groupBy(*order_cols, "came_from")
        .count()
    )
    origin_entry = when(col("came_from").isNotNull(), struct("came_from", "count"))
    per_campaign = transitions.groupBy(*order_cols).agg(
        F.sum("count").alias("reminded_locks"),
        F.sum(when(col("came_from").isNull(), col("count")).otherwise(0)).alias(
            "first_time"
        ),
        map_from_entries(collect_list(origin_entry)).alias("origins"),
    )
    campaign_window = Window.orderBy(*order_cols)
    carried_over = coalesce(try_element_at("origins", "previous_campaign_id"), lit(0))
    return per_campaign.withColumn(
        "previous_campaign_id", lag("campaign_id").over(campaign_window)
    ).select(
        "campaign_id",
        "previous_campaign_id",
        "reminded_locks",
        carried_over.alias("carried_over"),
        (col("reminded_locks") - col("first_time") - carried_over).alias("relapsed"),
        "first_time",
        (lag("reminded_locks", default=0).over(campaign_window) - carried_over).alias(
            "dropped"
        ),
    )


def shared_lock_response(sends: DataFrame, checks: DataFrame) -> DataFrame:
    """Measure how often a reminded lock is checked by at least one user, and by at least two, per recipient count.

    Grouping keys are nearly unique, so map-side aggregation would save little and hold a whole input split in memory.
    Repartition by key first, based on input size. Each task then holds one entry per message or campaign-lock pair,
    regardless of duplicates.
    """
    true_lit = lit(True)
    events = union_by_name(
        [
            sends.select(*MESSAGE_KEY, true_lit.alias("reminded")),
            checks.select(*MESSAGE_KEY, true_lit.alias("checked")),
        ]
    )
    num_partitions = estimate_partition_count(events)
    per_campaign_lock = (
        events.where(all_not_null("campaign_id"))
        .repartition(num_partitions, *MESSAGE_KEY)
        .groupBy(*MESSAGE_KEY)
        .agg(F.max("reminded").alias("reminded"), F.max("checked").alias("checked"))
        .repartition(num_partitions, *_REMINDER_KEY)
        .groupBy(*_REMINDER_KEY)
        .agg(count("reminded").alias("recipients"), count("checked").alias("checkers"))
    )
    return (
        per_campaign_lock.where(col("recipients") > 0)
        .groupBy("recipients")
        .agg(
            count("*").alias("lock_cases"),
            count_if(col("checkers") >= 1).alias("checked_cases"),
            count_if(col("checkers") >= 2).alias("double_checked_cases"),
        )
        .withColumn("check_rate", percent("checked_cases", "lock_cases"))
    )


def top_unresponsive_users(
    sends: DataFrame, checks: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` users per campaign, ranked by how many of their reminded locks no user checked."""
    messages = sends.where(all_not_null("campaign_id")).select(*MESSAGE_KEY).distinct()
    # Spark pushes the rank limit below the shuffle, so no task receives all rows of a campaign.
    rank = row_number().over(
        Window.partitionBy("campaign_id").orderBy(desc("unchecked_locks"), "user_id")
    )
    return (
        flag_matches(messages, checks, _REMINDER_KEY, "checked")
        .groupBy(*RECIPIENT_KEY)
        .agg(
            count("*").alias("reminded_locks"),
            count_if(~col("checked")).alias("unchecked_locks"),
        )
        .where(col("unchecked_locks") > 0)
        .select(
            "campaign_id",
            rank.alias("user_rank"),
            "user_id",
            "reminded_locks",
            "unchecked_locks",
        )
        .where(col("user_rank") <= top_n)
    )
