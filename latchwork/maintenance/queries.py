"""Named maintenance and data quality queries. Queries that modify tables run against a scratch store."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact

from latchwork.analytics.funnel import get_report_start
from latchwork.defaults import AS_OF, THRESHOLD_DAYS
from latchwork.maintenance import (
    activity,
    audits,
    changes,
    constraints,
    retention,
    scrubbing,
    user_history,
)
from latchwork.maintenance.conform import USER_RULES, conform_writes
from latchwork.operators.joins import union_by_name
from latchwork.sources.exports import export_json, read_export
from latchwork.sources.scratch import new_scratch_path
from latchwork.sources.store import (
    open_tables,
    read_table,
    read_tables,
    create_scratch_store,
)
from latchwork.sources.tables import (
    CAMPAIGNS,
    CHECKS,
    CONFORMED_SENDS,
    EVENT_TABLES,
    LOCK_EXPORT,
    LOCKS,
    MAPPINGS,
    RECEIPTS,
    REJECTED_SENDS,
    RELATIONAL_TABLES,
    SCRUBBED_ROWS,
    SENDS,
    USERS,
    PENDING_WRITES,
)


def merge_lock_export(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the changed lock documents and return every lock with its merge action."""
    store = create_scratch_store(spark, folder, LOCKS)
    locks_before = store.read(LOCKS)
    store.apply(changes.merge_lock_export, read_table(spark, folder, LOCK_EXPORT))
    return changes.with_merge_action(locks_before, store.read(LOCKS))


def upsert_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the queued access and token changes and return the updated mapping table."""
    store = create_scratch_store(spark, folder, MAPPINGS, USERS)
    store.apply(changes.upsert_mappings, read_table(spark, folder, PENDING_WRITES))
    return store.read(MAPPINGS).select(
        "lock_id", "user_id", "mapping_id", "fcm_id", "created_at", "updated_at"
    )


def import_users(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the queued sign-ups and return the outcome of each."""
    store = create_scratch_store(spark, folder, USERS)
    store.apply(changes.import_users, read_table(spark, folder, PENDING_WRITES))
    return changes.SIGNUP_INTAKE.outcomes(store.snapshot(), "inserted")


def conform_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each queued sign-up with types and defaults applied, and the first column rule it violates."""
    signups = changes.filter_queued_writes(
        read_table(spark, folder, PENDING_WRITES), USERS, "insert"
    )
    return (
        conform_writes(signups, USER_RULES)
        .select("write_id", "reject_reason", "name", "email", "created_at")
        .distinct()
    )


def conform_send_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the queued send-log rows and return each with its typed columns or the rule it violates."""
    store = create_scratch_store(spark, folder)
    store.apply(changes.conform_send_logs, read_table(spark, folder, PENDING_WRITES))
    return union_by_name(
        [
            store.read(REJECTED_SENDS).select("write_id", "reject_reason"),
            store.read(CONFORMED_SENDS),
        ]
    )


def append_send_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Append the queued send-log rows that satisfy all rules and foreign keys, and return every row's outcome."""
    store = create_scratch_store(spark, folder, USERS, CAMPAIGNS, SENDS)
    store.apply(changes.append_send_logs, read_table(spark, folder, PENDING_WRITES))
    return changes.SEND_INTAKE.outcomes(store.snapshot(), "appended").withColumnRenamed(
        "id", "log_id"
    )


def enforce_store_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six relational tables with constraints enforced, and return 'loaded' or a reject reason per row."""
    contents = dict(
        zip(RELATIONAL_TABLES, read_tables(spark, folder, *RELATIONAL_TABLES))
    )
    validated = constraints.validate_tables(contents)
    create_scratch_store(spark, folder).apply(
        constraints.load_judged, contents, validated
    )
    return constraints.outcomes(validated)


def lookup_activity(
    spark: SparkSession,
    folder: str,
    user_ids: Sequence[int] = (),
    lock_ids: Sequence[int] = (),
) -> DataFrame:
    """Return the grants, sends, clicks and checks for the given IDs (default: the min and max IDs with a check)."""
    store = create_scratch_store(spark, folder, *activity.ACTIVITY_TIME_COLUMNS)
    store.apply(activity.index_activity)
    if not user_ids and not lock_ids:
        id_bounds = [
            array_compact(array(F.min(name), F.max(name)))
            for name in ("user_id", "lock_id")
        ]
        user_ids, lock_ids = store.read(CHECKS).agg(*id_bounds).first()
    return activity.look_up(store.snapshot(), user_ids, lock_ids)


def scrub_raw_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Remove users who requested erasure from the request logs and write queue, and report what was removed."""
    store = create_scratch_store(spark, folder, USERS)
    store.apply(scrubbing.scrub_raw_inputs, open_tables(spark, folder))
    return store.read(SCRUBBED_ROWS).withColumnRenamed("erased_id", "user_id")


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Process the queued erasure requests and summarise the remaining personal data."""
    personal_data_tables = (USERS, MAPPINGS, *EVENT_TABLES, RECEIPTS)
    store = create_scratch_store(spark, folder, *personal_data_tables)
    store.apply(retention.erase_queued_users, read_table(spark, folder, PENDING_WRITES))
    return retention.summarise_personal_data(store.snapshot(), personal_data_tables)


def archive_old_campaigns(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Archive the closed campaigns that the weekly reports no longer cover, and summarise both storage tiers."""
    store = create_scratch_store(spark, folder, CAMPAIGNS, *EVENT_TABLES)
    store.apply(retention.archive_campaigns, get_report_start(as_of))
    return retention.summarise_storage_tiers(store.snapshot())


def export_user_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export every user's account and history as gzipped JSON under `output`, and summarise each exported history."""
    path = f"{output or new_scratch_path(spark, 'export')}/user_history"
    export_json(
        user_history.build_history_pages(open_tables(spark, folder)), path, gzip=True
    )
    return user_history.summarise_histories(
        read_export(spark, path, user_history.OUTLINE_SCHEMA)
    )


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that reference a nonexistent user or campaign."""
    return audits.foreign_key_violations(open_tables(spark, folder))


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate locks, emails, access pairs and messages, taking queued writes into account."""
    source = open_tables(spark, folder)
    return audits.unique_violations(source, source.read(PENDING_WRITES))


def reconcile_campaign_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each campaign's stored total against its send log."""
    return audits.reconcile_campaign_totals(
        *read_tables(spark, folder, CAMPAIGNS, SENDS)
    )


def audit_response_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Return recorded checks whose stored lag is inconsistent with the send log."""
    return audits.audit_response_lags(*read_tables(spark, folder, CHECKS, SENDS))


def audit_lock_timestamps(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Return locks that campaigns misclassify or can never target because of their check timestamp's format."""
    return audits.audit_lock_timestamps(
        read_table(spark, folder, LOCKS), as_of, threshold_days
    )
