"""User erasure and campaign archiving. Both jobs verify their output before it becomes visible to readers."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
)

from latchwork.delivery.campaigns import COMPLETED, FAILED, collect_campaign_ids
from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import instant
from latchwork.maintenance.audits import with_signup_email
from latchwork.maintenance.changes import filter_queued_writes
from latchwork.operators.joins import flag_matches, anti_join, semi_join, union_by_name
from latchwork.session import run_concurrently
from latchwork.sources import tables
from latchwork.sources.erasures import is_subject_to_erasure, with_referenced_user
from latchwork.sources.ids import last_id
from latchwork.sources.scratch import materialize
from latchwork.sources.store import Snapshot, Transaction, read_history
from latchwork.sources.tables import (
    ARCHIVES,
    CAMPAIGNS,
    ERASED_USERS,
    EVENT_TABLES,
    OUTBOX,
    Table,
)


class VerificationError(RuntimeError):
    """Raised when a job's output fails verification and is therefore not published."""


def record_erased_users(change: Transaction, users: DataFrame) -> None:
    """Record a tombstone holding only the `user_id` for each of `users`, so the store rejects their future rows."""
    requested_ids = (
        users.select(col("user_id").alias("erased_id"))
        .where(all_not_null("erased_id"))
        .distinct()
    )
    change.append(
        ERASED_USERS,
        anti_join(requested_ids, change.read(ERASED_USERS), ["erased_id"], hot=False),
    )


def erase_users(change: Transaction, users: DataFrame) -> None:
    """Permanently remove each `user_id` in `users` from every table, including archive and quarantine tables.

    The old files remain on disk until the folders listed by `Store.superseded` are deleted.
    """
    erased_users = materialize(
        users.select("user_id").where(all_not_null("user_id")).distinct()
    )
    if erased_users.isEmpty():
        return
    run_concurrently(
        change.spark,
        [partial(last_id, change, table) for table in tables.TABLES_WITH_ID],
    )
    contents = {
        table: change.read(table)
        for table in change.tables()
        if is_subject_to_erasure(table)
    }
    if tables.REJECTED_SIGNUPS in contents:
        erased_accounts = semi_join(
            change.read(tables.USERS), erased_users, ["user_id"], hot=False
        )
        signups = flag_matches(
            with_signup_email(contents[tables.REJECTED_SIGNUPS]),
            erased_accounts,
            ["email"],
            "is_erased",
        )
        contents[tables.REJECTED_SIGNUPS] = signups.withColumn(
            "payload", expr("IF(is_erased, NULL, payload)")
        )
    record_erased_users(change, erased_users)
    change.write(replace=contents)

    erased_users = erased_users.toDF("named_user")
    user_references = [
        with_referenced_user(table, change.read(table)).select("named_user")
        for table in contents
    ]
    if remaining_count := semi_join(
        union_by_name([erased_users.limit(0), *user_references]),
        erased_users,
        ["named_user"],
    ).count():
        raise VerificationError(f"{remaining_count} rows still name an erased user")


def erase_queued_users(change: Transaction, writes: DataFrame) -> None:
    """Run `erase_users` for every user with a delete request in the queued `writes`."""
    erase_users(change, filter_queued_writes(writes, tables.USERS, "delete"))


def summarise_personal_data(
    snapshot: Snapshot, personal_data_tables: Sequence[Table]
) -> DataFrame:
    """Count rows, distinct users, anonymous rows and rows with device data per table and campaign."""
    df = union_by_name(
        snapshot.read(table).withColumn("table_name", lit(table.name))
        for table in personal_data_tables
    )
    return df.groupBy("table_name", "campaign_id").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("user_count"),
        count_if(isnull("user_id")).alias("anonymous_rows"),
        count(coalesce("ip_address", "user_agent")).alias("device_rows"),
    )


def _count_events(snapshot: Snapshot) -> list[int]:
    return run_concurrently(
        snapshot.spark, [read_history(snapshot, table).count for table in EVENT_TABLES]
    )


def archive_campaigns(change: Transaction, created_before: datetime) -> None:
    """Move the events of campaigns that are closed and older than `created_before` to the archive tables.

    The remaining live rows are rewritten too, which compacts the small files left by loads and streams. Outbox rows of
    the completed campaigns are no longer needed and are dropped. Failed campaigns keep theirs so they can be resumed.
    """
    is_closed = col("status").isin(COMPLETED, FAILED)
    old_campaigns = change.read(CAMPAIGNS).where(
        is_closed & (col("created_at") < instant(created_before))
    )
    archived_ids = collect_campaign_ids(old_campaigns)
    is_live = isnull("campaign_id") | ~col("campaign_id").isin(archived_ids)
    expected_counts = _count_events(change)
    live_tables = {
        table: change.read(table).where(is_live)
        for table in EVENT_TABLES
        if table in change.tables()
    }
    if OUTBOX in change.tables():
        completed_ids = collect_campaign_ids(
            old_campaigns.where(col("status") == COMPLETED)
        )
        live_tables[OUTBOX] = change.read(OUTBOX).where(
            ~col("campaign_id").isin(completed_ids)
        )
    change.write(
        append={
            ARCHIVES[table]: change.read(table, archived_ids) for table in EVENT_TABLES
        },
        replace=live_tables,
    )
    if (actual_counts := _count_events(change)) != expected_counts:
        raise VerificationError(
            f"the event tables had {expected_counts} rows before archiving and would have {actual_counts} after"
        )


def compact_tables(change: Transaction, keep: int = 8) -> None:
    """Compact all but the `keep` largest folders of every table. Streaming jobs compact their own tables as they run."""
    run_concurrently(
        change.spark,
        [partial(change.compact, table, keep) for table in change.tables()],
    )


def summarise_storage_tiers(snapshot: Snapshot) -> DataFrame:
    """Return the row count, distinct user count and ID range per event table, campaign and storage `tier`."""
    df = union_by_name(
        snapshot.read(tier_table).withColumns(
            {"table_name": lit(table.name), "tier": lit(tier)}
        )
        for table in EVENT_TABLES
        for tier, tier_table in (("live", table), ("archive", ARCHIVES[table]))
    )
    return df.groupBy("table_name", "campaign_id", "tier").agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("user_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
