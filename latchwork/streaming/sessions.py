"""Click sessionization: group each user's clicks into sessions separated by an inactivity gap.

Spark's session windows need a watermark, which would drop late clicks. Instead, the sessions table holds the state, and
each micro-batch merges its clicks with only the stored sessions that they could affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import period_index
from latchwork.operators.joins import semi_join, union_by_name
from latchwork.sources.layout import TOMBSTONE_COLUMN
from latchwork.sources.store import Store, Transaction
from latchwork.sources.tables import CLICK_SESSIONS
from latchwork.streaming.runner import start_stream, get_time_range

SESSION_GAP = timedelta(minutes=30)


def start_click_sessions(
    store: Store, clicks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream that maintains the click sessions table. Read the result with `click_sessions`."""
    valid_clicks = clicks.select("user_id", "campaign_id", "clicked_at").where(
        all_not_null("user_id", "clicked_at")
    )
    return start_stream(
        store, CLICK_SESSIONS.name, valid_clicks, _update_sessions, every
    )


def click_sessions(sessions: DataFrame) -> DataFrame:
    """Return the stored sessions with the number of distinct campaigns in each."""
    return sessions.withColumn("campaign_count", size("campaigns").cast("long")).drop(
        "campaigns"
    )


def _update_sessions(change: Transaction, clicks: DataFrame) -> None:
    # Clicks in the same gap-sized time bucket share a session, so even a bot reduces to two intervals per hour.
    intervals = clicks.groupBy(
        "user_id", period_index("clicked_at", SESSION_GAP).alias("period")
    ).agg(
        F.min("clicked_at").alias("session_start"),
        F.max("clicked_at").alias("last_click_at"),
        count("*").alias("click_count"),
        collect_set("campaign_id").alias("campaigns"),
    )
    start, end = get_time_range(clicks, "clicked_at", margin=SESSION_GAP)
    in_range = change.read(CLICK_SESSIONS).where(
        (col("last_click_at") >= start) & (col("session_start") <= end)
    )
    existing = semi_join(in_range, clicks, ["user_id"])
    merged = _merge_intervals(union_by_name([intervals, existing]))
    superseded = existing.join(merged, list(CLICK_SESSIONS.upsert_key), "left_anti")
    change.append(
        CLICK_SESSIONS,
        union_by_name([merged, superseded.withColumn(TOMBSTONE_COLUMN, lit(True))]),
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each user's intervals that overlap or are at most `SESSION_GAP` apart."""
    window = Window.partitionBy("user_id").orderBy("session_start")
    expires_at = F.max("last_click_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(SESSION_GAP)
    return (
        intervals.withColumn("is_break", col("session_start") > expires_at)
        .withColumn("session_no", count_if("is_break").over(window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_click_at").alias("last_click_at"),
            F.sum("click_count").alias("click_count"),
            array_distinct(flatten(collect_set("campaigns"))).alias("campaigns"),
        )
    )
