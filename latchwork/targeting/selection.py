"""Select stale locks and the users who can be reminded about them."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from latchwork.defaults import BATCH_SIZE, THRESHOLD_DAYS
from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import format_iso_timestamp, to_utc
from latchwork.operators.joins import lookup_join, semi_join, union_by_name
from latchwork.sources.scratch import materialize

SWEEP_THRESHOLDS = (7, 14, 30, 45, 60, 90)


def stale_cutoff(as_of: datetime, threshold_days: int) -> datetime:
    """Return the UTC time before which a battery check is stale."""
    return to_utc(as_of) - timedelta(days=threshold_days)


def is_stale(as_of: datetime, threshold_days: int = THRESHOLD_DAYS) -> Column:
    """Return whether `battery_check_timestamp` sorts before the cutoff, or null if the lock was never checked.

    The device's timestamp string is compared bytewise, matching the document store and allowing predicate pushdown. UTC
    offsets and nonstandard formats can give the wrong result; the lock timestamp audit lists those cases.
    """
    return col("battery_check_timestamp") < format_iso_timestamp(
        stale_cutoff(as_of, threshold_days)
    )


def has_usable_token() -> Column:
    """Return whether `fcm_id` is non-null and non-empty. Empty tokens are targeted, but the push service rejects them."""
    return col("fcm_id").isNotNull() & (col("fcm_id") != "")


def stale_locks(
    locks: DataFrame, as_of: datetime, threshold_days: int = THRESHOLD_DAYS
) -> DataFrame:
    """Return each lock that has a stale row, with its earliest check timestamp string."""
    oldest = F.min("battery_check_timestamp").alias("battery_check_timestamp")
    return locks.where(is_stale(as_of, threshold_days)).groupBy("lock_id").agg(oldest)


def reachable_mappings(mappings: DataFrame) -> DataFrame:
    """Return the lock, user and token of each mapping with a non-null token, including empty strings."""
    return mappings.where(all_not_null("fcm_id")).select("lock_id", "user_id", "fcm_id")


def audience(
    locks: DataFrame,
    mappings: DataFrame,
    as_of: datetime,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Return the reachable mappings of stale locks, one row per message, without deduplicating by user or token."""
    return semi_join(
        reachable_mappings(mappings),
        locks.where(is_stale(as_of, threshold_days)),
        ["lock_id"],
    )


def with_message_counts(audience_df: DataFrame) -> DataFrame:
    """Add per-user and per-lock message counts to each audience row."""
    audience_df = materialize(audience_df)
    per_user = audience_df.groupBy("user_id").agg(count("*").alias("user_messages"))
    per_lock = audience_df.groupBy("lock_id").agg(count("*").alias("lock_recipients"))
    return lookup_join(
        lookup_join(audience_df, per_user, ["user_id"]), per_lock, ["lock_id"]
    )


def find_unreachable_locks(stale_df: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the stale locks that have no usable token, with their user count and the cause."""
    mapping_counts = mappings.groupBy("lock_id").agg(
        count("*").alias("mapped_users"),
        count("fcm_id").alias("tokens"),
        count_if(has_usable_token()).alias("usable_tokens"),
    )
    cause = when(col("mapped_users") == 0, "no_user").when(
        col("tokens") == 0, "no_token"
    )
    return (
        stale_df.join(mapping_counts, "lock_id", "left")
        .fillna(0, ["mapped_users", "usable_tokens"])
        .where(col("usable_tokens") == 0)
        .select(
            "lock_id", "mapped_users", cause.otherwise("empty_token").alias("cause")
        )
    )


def threshold_sweep(
    locks: DataFrame,
    mappings: DataFrame,
    as_of: datetime,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compute the campaign size for each of `thresholds`.

    A lock that is stale at one threshold is stale at every smaller one. Each lock and user is therefore counted once,
    at the largest threshold it meets, and only those few totals are rolled up into the smaller thresholds.
    """
    thresholds_desc = sorted(set(thresholds), reverse=True)
    max_threshold = coalesce(
        *(when(is_stale(as_of, days), days) for days in thresholds_desc)
    )
    stale_df = (
        locks.where(is_stale(as_of, thresholds_desc[-1]))
        .groupBy("lock_id")
        .agg(F.max(max_threshold).alias("reach"))
    )
    messages = lookup_join(reachable_mappings(mappings), stale_df, ["lock_id"], "inner")

    one = lit(1)
    partial_counts = union_by_name(
        [
            locks.sparkSession.range(1).select(lit(thresholds_desc[0]).alias("reach")),
            stale_df.select("reach", one.alias("stale_locks")),
            messages.groupBy("lock_id", "reach").agg(
                count("*").alias("messages"), one.alias("reached_locks")
            ),
            messages.groupBy("user_id").agg(
                F.max("reach").alias("reach"), one.alias("reached_users")
            ),
        ]
    )
    count_columns = ["stale_locks", "messages", "reached_users", "reached_locks"]
    sums = [coalesce(F.sum(column), lit(0)).alias(column) for column in count_columns]
    threshold_structs = [
        struct(
            lit(days).alias("threshold_days"),
            lit(format_iso_timestamp(stale_cutoff(as_of, days))).alias("cutoff"),
        )
        for days in thresholds_desc
    ]
    return (
        partial_counts.groupBy("reach")
        .agg(*sums)
        .select("*", inline(array(*threshold_structs)))
        .where(col("threshold_days") <= col("reach"))
        .groupBy("threshold_days", "cutoff")
        .agg(*sums)
        .withColumn("batches", expr(f"(messages + {batch_size - 1}) DIV {batch_size}"))
    )
