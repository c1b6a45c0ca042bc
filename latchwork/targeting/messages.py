"""Push payloads, send batches and digests for an audience."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    from_json,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
)

from latchwork.defaults import BATCH_SIZE, PAUSE_SECONDS
from latchwork.functions.instants import instant
from latchwork.operators.joins import lookup_join
from latchwork.operators.numbering import assign_row_numbers
from latchwork.targeting.selection import reachable_mappings

# The message type and the tracking route that the mobile apps and the web tier expect.
MESSAGE_TYPE = "battery_reminder"
CLICK_ROUTE = "/track-click"

PAYLOAD_SCHEMA = """token string, notification struct<title: string, body: string>,
    data struct<type: string, lock_id: string, campaign_id: string, click_tracking_url: string>,
    android struct<priority: string, notification: struct<icon: string, color: string>>,
    apns struct<payload: struct<aps: struct<badge: int, sound: string>>>"""


@dataclass(frozen=True)
class MessageStyle:
    """Text and display options for a reminder. `body` may contain a `{threshold_days}` placeholder."""

    title: str = "Battery Check Reminder"
    body: str = (
        "Your lock hasn't been checked in {threshold_days} days. Please check your battery level."
    )
    priority: str = "high"
    icon: str = "battery_alert"
    color: str = "#FF6B35"
    badge: int = 1
    sound: str = "default"


def _build_struct(**fields: Column | str | int) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def build_messages(
    audience: DataFrame,
    campaign_id: str,
    threshold_days: int,
    base_url: str,
    style: MessageStyle = MessageStyle(),
) -> DataFrame:
    """Add `campaign_id` and the JSON `payload` to each audience row. The tracking URL is per user, not per lock."""
    url_prefix = f"{base_url.rstrip('/')}{CLICK_ROUTE}/{campaign_id}/"
    url = concat(lit(url_prefix), col("user_id").cast("string"))
    lock_id = col("lock_id").cast("string")
    payload = _build_struct(
        token=col("fcm_id"),
        notification=_build_struct(
            title=style.title, body=style.body.format(threshold_days=threshold_days)
        ),
        data=_build_struct(
            type=MESSAGE_TYPE,
            lock_id=lock_id,
            campaign_id=campaign_id,
            click_tracking_url=url,
        ),
        android=_build_struct(
            priority=style.priority,
            notification=_build_struct(icon=style.icon, color=style.color),
        ),
        apns=_build_struct(
            payload=_build_struct(
                aps=_build_struct(badge=style.badge, sound=style.sound)
            )
        ),
    )
    return audience.withColumns(
        {"campaign_id": lit(campaign_id), "payload": to_json(payload)}
    )


def flatten_payload(outbox: DataFrame) -> DataFrame:
    """Flatten each stored message's JSON payload into columns for inspection."""
    return outbox.withColumn(
        "payload", from_json("payload", PAYLOAD_SCHEMA)
    ).selectExpr(
        "lock_id",
        "user_id",
        "payload.token",
        "payload.notification.*",
        "payload.data.type AS data_type",
        "payload.data.lock_id AS data_lock_id",
        "payload.data.campaign_id",
        "payload.data.click_tracking_url",
        "payload.android.priority",
        "payload.android.notification.*",
        "payload.apns.payload.aps.*",
    )


def assign_batches(
    audience: DataFrame,
    batch_size: int = BATCH_SIZE,
    order_by: Sequence[str] = ("lock_id", "user_id"),
) -> DataFrame:
    """Add `message_no`, `batch_no` (1-based, in `order_by` order) and `batch_size`. Only the last batch can be partial."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, got {batch_size}")
    numbered, total = assign_row_numbers(audience, order_by, "message_no")
    batch_index = expr(f"(message_no - 1) DIV {batch_size}")
    size = least(lit(batch_size), total - batch_index * batch_size).cast("int")
    return numbered.withColumns({"batch_no": batch_index + 1, "batch_size": size})


def schedule_batches(
    batches: DataFrame, start: datetime, pause_seconds: float = PAUSE_SECONDS
) -> DataFrame:
    """Add `planned_at`, each batch's scheduled send time, at intervals of `pause_seconds` from `start`."""
    offset_micros = (col("batch_no") - 1) * round(pause_seconds * 1_000_000)
    return batches.withColumn(
        "planned_at", timestamp_micros(unix_micros(instant(start)) + offset_micros)
    )


def build_digests(
    stale_locks: DataFrame, mappings: DataFrame, top_n: int = 5
) -> DataFrame:
    """Aggregate reminders into one row per user and token, with the lock count and the `top_n` most overdue locks."""
    device_key = ["user_id", "fcm_id"]
    reminders = lookup_join(
        reachable_mappings(mappings), stale_locks, ["lock_id"], "inner"
    )
    # Spark applies the rank limit in every task before the shuffle, so a user with many locks shuffles only a few rows.
    rank = row_number().over(
        Window.partitionBy(*device_key).orderBy("battery_check_timestamp", "lock_id")
    )
    sorted_locks = sort_array(
        collect_list(struct("rank", col("lock_id").cast("string").alias("lock")))
    )
    most_overdue = (
        reminders.withColumn("rank", rank)
        .where(col("rank") <= top_n)
        .groupBy(*device_key)
        .agg(
            array_join(sorted_locks["lock"], ",").alias("named_locks"),
            F.min("battery_check_timestamp").alias("oldest_check"),
        )
    )
    return (
        reminders.groupBy(*device_key)
        .agg(count("*").alias("lock_count"))
        .join(most_overdue, device_key)
    )
