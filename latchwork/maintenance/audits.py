"""Audit key constraints that Parquet does not enforce, and reconcile stored values with their source rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from latchwork.defaults import THRESHOLD_DAYS
from latchwork.functions.evaluation import with_pushdown_barrier, all_not_null
from latchwork.functions.instants import instant, parse_instant
from latchwork.functions.json_fields import JsonField, with_json_fields
from latchwork.maintenance.changes import filter_queued_writes
from latchwork.operators.joins import lookup_join, union_by_name
from latchwork.sources.store import TableSource, read_history
from latchwork.sources.tables import (
    CAMPAIGNS,
    EVENT_TABLES,
    LOCKS,
    MAPPINGS,
    MESSAGE_KEY,
    SENDS,
    USERS,
    Table,
)
from latchwork.targeting.selection import is_stale, stale_cutoff
from latchwork.tracking.attribution import attribute_checks

# Maps each foreign key column to its parent table and child tables.
FOREIGN_KEYS = {
    "user_id": (USERS, (MAPPINGS, *EVENT_TABLES)),
    "campaign_id": (CAMPAIGNS, EVENT_TABLES),
}


def find_orphans(
    children: Mapping[Table, DataFrame], parent: DataFrame, key: str
) -> DataFrame:
    """Find the rows in `children` whose non-null `key` has no match in `parent`."""
    references = union_by_name(
        df.select(
            lit(table.name).alias("child_table"),
            col(table.id_column).alias("row_id"),
            key,
        )
        for table, df in children.items()
    )
    return lookup_join(
        references.where(all_not_null(key)), parent.select(key), [key], "left_anti"
    ).select(
        "child_table",
        "row_id",
        lit(key).alias("key_column"),
        col(key).cast("string").alias("missing_value"),
    )


def foreign_key_violations(source: TableSource) -> DataFrame:
    """Return one row per stored row and foreign key that references a missing user or campaign."""
    return union_by_name(
        find_orphans(
            {child: read_history(source, child) for child in children},
            source.read(parent),
            key,
        )
        for key, (parent, children) in FOREIGN_KEYS.items()
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate `key` values as strings, with their row counts. Keys containing a null are ignored."""
    counts = (
        df.where(all_not_null(*key)).groupBy(*key).agg(count("*").alias("row_count"))
    )
    return counts.where(col("row_count") > 1).select(
        concat_ws(":", *key).alias("key_value"), "row_count"
    )


def with_signup_email(signups: DataFrame) -> DataFrame:
    """Add the `email` string from each queued sign-up's payload, without validating it."""
    email = JsonField("email")
    return with_json_fields(signups, "payload", email).select(
        *signups.columns, email.string.alias("email")
    )


def unique_violations(source: TableSource, writes: DataFrame) -> DataFrame:
    """Return keys that are duplicated in the tables, or would be if the queued `writes` were appended as is."""
    signups = (
        with_signup_email(filter_queued_writes(writes, USERS, "insert"))
        .select("write_id", "email")
        .distinct()
    )
    upserts = (
        filter_queued_writes(writes, MAPPINGS, "upsert")
        .select("write_id", "lock_id", "user_id")
        .distinct()
    )
    duplicates = {
        "lock": find_duplicate_keys(source.read(LOCKS), ["lock_id"]),
        "email": find_duplicate_keys(
            union_by_name([source.read(USERS), signups]), ["email"]
        ),
        "lock_user": find_duplicate_keys(
            union_by_name([source.read(MAPPINGS), upserts]), ["lock_id", "user_id"]
        ),
        "message": find_duplicate_keys(read_history(source, SENDS), MESSAGE_KEY),
    }
    return union_by_name(
        df.select(lit(name).alias("key_name"), "*") for name, df in duplicates.items()
    )


def reconcile_campaign_totals(campaigns: DataFrame, sends: DataFrame) -> DataFrame:
    """Compare each campaign's stored `total_sent`, which all rates depend on, with its send log message count."""
    log_counts = (
        sends.where(all_not_null("campaign_id"))
        .groupBy("campaign_id")
        .agg(
            count("*").alias("log_rows"),
            count_distinct("user_id", "lock_id").alias("logged_messages"),
        )
    )
    stored_totals = campaigns.select(
        "campaign_id", "total_sent", lit(True).alias("listed")
    )
    gap = coalesce("total_sent", lit(0)) - col("logged_messages")
    finding = (
        when(isnull("listed"), "unlisted")
        .when(gap > 0, "logs_missing")
        .when(gap < 0, "total_too_low")
    )
    return (
        stored_totals.join(log_counts, "campaign_id", "full")
        .fillna(0, ["log_rows", "logged_messages"])
        .withColumns({"gap": gap, "finding": finding.otherwise("ok")})
        .drop("listed")
    )


def audit_response_lags(checks: DataFrame, sends: DataFrame) -> DataFrame:
    """Find checks with no matching send, or whose stored lag is missing or inconsistent with the send log."""
    stored_checks = checks.withColumnsRenamed(
        {"id": "action_id", "days_after_notification": "stored_days"}
    )
    expected_days = col("days_after_notification")
    finding = (
        when(expected_days.isNull(), "no_send")
        .when(isnull("stored_days"), "lag_missing")
        .when(col("stored_days") != expected_days, "lag_differs")
    )
    return (
        attribute_checks(stored_checks, sends, "checked_at")
        .select(
            "action_id",
            "stored_days",
            expected_days.alias("expected_days"),
            finding.alias("finding"),
        )
        .where(all_not_null("finding"))
    )


def audit_lock_timestamps(
    locks: DataFrame, as_of: datetime, threshold_days: int = THRESHOLD_DAYS
) -> DataFrame:
    """Find battery check timestamps that are missing, unparseable, in the future or misclassified by string comparison."""
    is_overdue = col("checked_at") < instant(stale_cutoff(as_of, threshold_days))
    finding = (
        when(isnull("battery_check_timestamp"), "never_checked")
        .when(isnull("checked_at"), "unreadable")
        .when(col("stale_as_text") & ~is_overdue, "wrongly_stale")
        .when(~col("stale_as_text") & is_overdue, "wrongly_fresh")
        .when(col("checked_at") > instant(as_of), "in_future")
    )
    parsed = with_pushdown_barrier(
        locks.select("lock_id", "battery_check_timestamp"),
        coalesce(is_stale(as_of, threshold_days), lit(False)).alias("stale_as_text"),
        parse_instant(col("battery_check_timestamp")).alias("checked_at"),
    )
    return (
        parsed.withColumn("finding", finding).where(all_not_null("finding")).distinct()
    )
