"""Track sends with no matching battery check, regardless of arrival order across the two streams."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from latchwork.analytics.response import WEEK_LAG
from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import instant
from latchwork.operators.joins import semi_join, union_by_name
from latchwork.operators.spans import flag_events_within
from latchwork.sources.layout import TOMBSTONE_COLUMN
from latchwork.sources.store import Store, Transaction
from latchwork.sources.tables import MESSAGE_KEY, OPEN_SENDS, SEEN_CHECKS
from latchwork.streaming.runner import start_stream, get_time_range

RESPONSE_WINDOW = timedelta(days=WEEK_LAG + 1)


def start_follow_ups(
    store: Store, sends: DataFrame, checks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the open sends table. Use `find_overdue_sends` to get the overdue ones."""
    events = union_by_name(
        [
            sends.select(
                *MESSAGE_KEY, col("sent_at").alias("time"), col("id").alias("log_id")
            ),
            checks.select(*MESSAGE_KEY, col("checked_at").alias("time")),
        ]
    )
    return start_stream(
        store,
        OPEN_SENDS.name,
        events.where(all_not_null("campaign_id", "time")),
        _update_open_sends,
        every,
    )


def find_overdue_sends(open_sends: DataFrame, as_of: datetime) -> DataFrame:
    """Return the open sends whose response window has expired by `as_of`."""
    overdue = open_sends.where(col("sent_at") <= instant(as_of - RESPONSE_WINDOW))
    return overdue.select(
        "log_id", *MESSAGE_KEY, (col("sent_at") + lit(RESPONSE_WINDOW)).alias("due_at")
    )


def _update_open_sends(change: Transaction, events: DataFrame) -> None:
    """Insert new sends with no matching check yet, and tombstone open sends matched by a new check."""
    new_sends = events.where(all_not_null("log_id")).withColumnRenamed(
        "time", "sent_at"
    )
    new_checks = events.where(col("log_id").isNull()).select(
        *MESSAGE_KEY, col("time").alias("checked_at")
    )

    time_range = get_time_range(events, "time", margin=RESPONSE_WINDOW)
    open_sends = semi_join(
        change.read(OPEN_SENDS).where(col("sent_at").between(*time_range)),
        new_checks,
        MESSAGE_KEY,
    )
    sends = union_by_name(
        [
            new_sends.withColumn("is_open", lit(False)),
            open_sends.withColumn("is_open", lit(True)),
        ]
    )
    seen_checks = semi_join(
        change.read(SEEN_CHECKS).where(col("checked_at").between(*time_range)),
        new_sends,
        MESSAGE_KEY,
    )
    checks = union_by_name([new_checks, seen_checks])

    flagged_sends = flag_events_within(
        sends,
        checks,
        MESSAGE_KEY,
        col("sent_at"),
        RESPONSE_WINDOW,
        "checked_at",
        TOMBSTONE_COLUMN,
    )
    change.write(
        append={
            OPEN_SENDS: flagged_sends.where(col(TOMBSTONE_COLUMN) == col("is_open")),
            SEEN_CHECKS: new_checks,
        }
    )
