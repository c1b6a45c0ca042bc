"""Streaming metrics: funnels, delivery progress, hourly activity, error alarms and click bursts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from latchwork.analytics.funnel import responses, with_funnel_metrics
from latchwork.functions.evaluation import all_not_null
from latchwork.operators.joins import union_by_name
from latchwork.sources import tables
from latchwork.sources.store import Snapshot, Store, Transaction
from latchwork.sources.tables import USER_LOCK_KEY
from latchwork.streaming.runner import start_stream, start_upserts

ALARM_WINDOW = "5 minutes"
BURST_WINDOW = "10 minutes"
BURST_SLIDE = "5 minutes"
BURST_CLICK_THRESHOLD = 3

# The first deduplication pass spreads the duplicates of a row across up to this many tasks.
SALT_BUCKETS = 256


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting the first occurrence of each row.

    Spark deduplicates streams only after the shuffle, so all duplicates of a hot key would go to a single task. A
    salted first pass limits this skew by leaving at most `SALT_BUCKETS` copies of each row.
    """
    return (
        df.withColumn("_salt", spark_partition_id() % SALT_BUCKETS)
        .dropDuplicates()
        .drop("_salt")
        .dropDuplicates()
    )


def aggregate_with_distinct_counts(
    events: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    distinct: Mapping[str, Column],
) -> DataFrame:
    """Aggregate a stream with exact distinct counts, which Structured Streaming does not support natively.

    Each value has its own state row, so even the largest group is distributed across all tasks. Only the first
    occurrence of a value reaches the aggregation, where a plain count is enough.

    Args:
        events: The streaming DataFrame.
        keys: The grouping columns.
        totals: Regular aggregates by output name. They must ignore rows with null columns, unlike `count("*")`.
        distinct: Expressions to count distinct values of, by output name. They must share a type; nulls are ignored.
    """
    values = events.select(
        *keys, posexplode(array(*distinct.values())).alias("_counter", "_value")
    )
    distinct_values = deduplicate_stream(values.where(all_not_null("_value")))
    return (
        union_by_name([events, distinct_values])
        .groupBy(*keys)
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in totals.items()),
            *(
                count_if(col("_counter") == index).alias(name)
                for index, name in enumerate(distinct)
            ),
        )
    )


def start_live_funnel(
    store: Store, clicks: DataFrame, checks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of clicks, checks and their distinct users per campaign. Read them with `live_funnel`."""
    is_click = col("is_click")
    user_id = col("user_id")
    counts = aggregate_with_distinct_counts(
        responses(clicks, checks).where(all_not_null("campaign_id")),
        ["campaign_id"],
        totals={
            "total_clicks": count_if(is_click),
            "total_battery_checks": count_if(~is_click),
        },
        distinct={
            "unique_clickers": when(is_click, user_id),
            "unique_battery_checkers": when(~is_click, user_id),
        },
    )
    return start_upserts(store, tables.LIVE_FUNNEL, counts, every)


def live_funnel(state: Snapshot) -> DataFrame:
    """Return every campaign with its live counts. Rates are computed on read, since closing a campaign changes them."""
    return with_funnel_metrics(
        state.read(tables.CAMPAIGNS), state.read(tables.LIVE_FUNNEL)
    )


def start_delivery_progress(
    store: Store, receipts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain attempt, sent and failed counts per campaign. A successful retry moves a message from failed to sent."""
    message_key = array(*USER_LOCK_KEY)
    counts = aggregate_with_distinct_counts(
        receipts,
        ["campaign_id"],
        totals={"last_attempt_at": F.max("sent_at")},
        distinct={
            "attempts": array("receipt_id"),
            "tried": message_key,
            "total_sent": when(col("success"), message_key),
        },
    )
    progress = counts.withColumn("total_failed", col("tried") - col("total_sent"))
    return start_upserts(store, tables.DELIVERY_PROGRESS, progress, every)


def start_hourly_activity(
    store: Store,
    sends: DataFrame,
    clicks: DataFrame,
    checks: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain send, click and check counts per campaign and hour."""
    sources = {
        "send_count": (sends, "sent_at"),
        "click_count": (clicks, "clicked_at"),
        "check_count": (checks, "checked_at"),
    }
    events = union_by_name(
        df.select(
            "campaign_id",
            date_trunc("hour", time_col).alias("hour_start"),
            lit(1).alias(metric),
        )
        for metric, (df, time_col) in sources.items()
    )
    hourly_groups = events.where(all_not_null("hour_start")).groupBy(
        "campaign_id", "hour_start"
    )
    counts = hourly_groups.agg(*(count(metric).alias(metric) for metric in sources))
    return start_upserts(store, tables.HOURLY_ACTIVITY, counts, every)


def start_address_bursts(
    store: Store, clicks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Flag each IP address and sliding window with at least `BURST_CLICK_THRESHOLD` clicks.

    Counts only increase, so flags never need to be retracted.
    """
    window_start = window("clicked_at", BURST_WINDOW, BURST_SLIDE)["start"].alias(
        "period_start"
    )
    counts = aggregate_with_distinct_counts(
        clicks.where(all_not_null("ip_address", "clicked_at")).select(
            "id", "user_id", "ip_address", window_start
        ),
        ["ip_address", "period_start"],
        totals={"click_count": count("id")},
        distinct={"user_count": col("user_id")},
    )
    return start_upserts(
        store,
        tables.ADDRESS_BURSTS,
        counts.where(col("click_count") >= BURST_CLICK_THRESHOLD),
        every,
    )


def start_error_alarms(
    store: Store, receipts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one alarm per tumbling window with a failed push attempt, including its most frequent error."""
    error = when(~col("success"), coalesce("error_code", lit("unknown")))
    window_start = window("sent_at", ALARM_WINDOW)["start"].alias("period_start")
    attempts = deduplicate_stream(
        receipts.where(all_not_null("sent_at")).select(
            "receipt_id", window_start, error.alias("error")
        )
    )
    counts = attempts.groupBy("period_start", "error").agg(count("*").alias("attempts"))
    return start_stream(store, tables.ERROR_ALARMS.name, counts, _update_alarms, every)


def _update_alarms(change: Transaction, changed_counts: DataFrame) -> None:
    change.append(tables.ATTEMPT_COUNTS, changed_counts)
    failures = when(col("error").isNotNull(), col("attempts"))
    top_error = F.min(
        when(col("error").isNotNull(), struct(-col("attempts"), "error"))
    )["error"]
    alarms = (
        change.read(tables.ATTEMPT_COUNTS)
        .join(changed_counts, "period_start", "left_semi")
        .groupBy("period_start")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum(failures).alias("failures"),
            top_error.alias("top_error"),
        )
    )
    change.append(tables.ERROR_ALARMS, alarms.where(col("failures") > 0))
