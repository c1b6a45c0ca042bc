"""Apply changed lock documents and queued writes. Every job is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct, when

from latchwork.functions.evaluation import all_not_null
from latchwork.maintenance.conform import (
    MAPPING_RULES,
    NULL_VALUE,
    SEND_RULES,
    USER_RULES,
    conform_writes,
)
from latchwork.operators.joins import (
    flag_existing_keys,
    anti_join,
    lookup_join,
    semi_join,
    union_by_name,
)
from latchwork.sources import tables
from latchwork.sources.ids import assign_ids, skip_erased_ids
from latchwork.sources.intake import IngestTables, unseen
from latchwork.sources.lock_documents import parse_lock_documents
from latchwork.sources.scratch import materialize
from latchwork.sources.store import Transaction
from latchwork.sources.tables import USER_LOCK_KEY, Table
from latchwork.tracking.requests import UNKNOWN_REFERENCE, reject_unknown_references

SIGNUP_INTAKE = IngestTables(
    tables.USERS, tables.IMPORTED_SIGNUPS, tables.REJECTED_SIGNUPS
)
SEND_INTAKE = IngestTables(tables.SENDS, tables.APPENDED_SENDS, tables.REJECTED_SENDS)

_ACCEPTED_FILTER = "reject_reason IS NULL"
_REJECTED_FILTER = "reject_reason IS NOT NULL"


def filter_queued_writes(
    writes: DataFrame, target: Table, operation: str | None = None
) -> DataFrame:
    """Filter queued writes by target table and, optionally, by operation."""
    table_writes = writes.where(col("target_table") == target.name)
    return (
        table_writes.where(col("operation") == operation) if operation else table_writes
    )


def get_latest_lock_rows(df: DataFrame) -> DataFrame:
    """Return the latest row per lock. Scanned rows rank below exported documents and tie-break on the max timestamp string."""
    latest = F.max(struct("exported_at", "line_id", "battery_check_timestamp"))
    return (
        df.groupBy("lock_id").agg(latest.alias("newest")).select("lock_id", "newest.*")
    )


def merge_lock_export(change: Transaction, export: DataFrame) -> None:
    """Upsert changed lock documents and quarantine invalid ones. Late-arriving documents never overwrite newer ones."""
    documents = materialize(parse_lock_documents(export))
    merged = get_latest_lock_rows(
        union_by_name([change.read(tables.LOCKS), documents.where(_ACCEPTED_FILTER)])
    )
    invalid = unseen(
        change, documents.where(_REJECTED_FILTER), "line_id", tables.REJECTED_DOCUMENTS
    )
    change.write(
        replace={tables.LOCKS: merged}, append={tables.REJECTED_DOCUMENTS: invalid}
    )


def with_merge_action(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each lock in `after` with its `merge_action` relative to `before`: inserted, updated or unchanged."""
    previous = get_latest_lock_rows(before).select(
        "lock_id", struct("battery_check_timestamp").alias("old")
    )
    is_unchanged = col("battery_check_timestamp").eqNullSafe(
        col("old.battery_check_timestamp")
    )
    action = (
        when(col("old").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, "lock_id", "left").select(
        "lock_id", "battery_check_timestamp", action.alias("merge_action")
    )


def _validate_mapping_writes(writes: DataFrame, users: DataFrame) -> DataFrame:
    reason = (
        when(isnull("user_id") | isnull("lock_id"), NULL_VALUE)
        .when(col("operation") == "delete", None)
        .when(col("operation") != "upsert", "unknown_operation")
        .when(expr(_REJECTED_FILTER), col("reject_reason"))
        .when(~col("has_user"), UNKNOWN_REFERENCE)
    )
    conformed = conform_writes(
        flag_existing_keys(writes, users, ["user_id"], "has_user"), MAPPING_RULES
    )
    return conformed.withColumn("reject_reason", reason)


def upsert_mappings(change: Transaction, writes: DataFrame) -> None:
    """Apply queued grants, token refreshes and revocations, and quarantine invalid ones.

    Only the latest valid write per user and lock takes effect, so an older write that arrives late is a no-op.
    """
    applied_table = tables.APPLIED_MAPPING_WRITES
    quarantine_table = tables.REJECTED_MAPPING_WRITES
    new_writes = unseen(
        change,
        filter_queued_writes(writes, tables.MAPPINGS),
        "write_id",
        applied_table,
        quarantine_table,
    )
    validated = materialize(
        _validate_mapping_writes(new_writes, change.read(tables.USERS))
    )
    if validated.isEmpty():
        return
    accepted = validated.where(_ACCEPTED_FILTER)

    operation = col("write.operation")
    queued_at = col("write.queued_at")
    latest = (
        union_by_name(
            [accepted, semi_join(change.read(applied_table), accepted, USER_LOCK_KEY)]
        )
        .groupBy(*USER_LOCK_KEY)
        .agg(
            F.max(struct("queued_at", "write_id", "operation", "fcm_id")).alias("write")
        )
        .where(operation.isNotNull())
    )
    existing = change.read(tables.MAPPINGS)
    merged = lookup_join(existing, latest, USER_LOCK_KEY, hot=False).where(
        ~operation.eqNullSafe("delete")
    )
    inserts = anti_join(
        latest.where(operation == "upsert"),
        semi_join(existing, accepted, USER_LOCK_KEY),
        USER_LOCK_KEY,
        hot=False,
    )
    if (
        new_mappings := assign_ids(change, tables.MAPPINGS, inserts, ["write.write_id"])
    ) is not None:
        merged = union_by_name(
            [merged, new_mappings.withColumn("created_at", queued_at)]
        )

    updates = {
        "fcm_id": when(operation.isNull(), col("fcm_id")).otherwise(
            col("write.fcm_id")
        ),
        "updated_at": coalesce(queued_at, "updated_at"),
    }
    change.write(
        replace={tables.MAPPINGS: merged.withColumns(updates)},
        append={
            applied_table: accepted,
            quarantine_table: validated.where(_REJECTED_FILTER),
        },
    )


def import_users(change: Transaction, writes: DataFrame) -> None:
    """Insert queued sign-ups in queue order; quarantine those that are invalid or have a duplicate email."""
    signups = materialize(
        conform_writes(
            SIGNUP_INTAKE.unseen(
                change, filter_queued_writes(writes, tables.USERS, "insert")
            ),
            USER_RULES,
        )
    )
    skip_erased_ids(change, signups)
    existing_emails = semi_join(
        change.read(tables.USERS).select("email"), signups, ["email"]
    )
    all_emails = union_by_name(
        [signups.where(_ACCEPTED_FILTER).select("email", "write_id"), existing_emails]
    )
    # Accept only the first valid sign-up per email, or none if an existing user already has that email.
    accepted_write_id = when(count("*") == count("write_id"), F.min("write_id"))
    email_owners = (
        all_emails.where(all_not_null("email"))
        .groupBy("email")
        .agg(accepted_write_id.alias("owner"))
    )
    is_duplicate = col("email").isNotNull() & ~col("owner").eqNullSafe(col("write_id"))
    reason = when(expr(_REJECTED_FILTER), "invalid").when(
        is_duplicate, "duplicate_email"
    )
    SIGNUP_INTAKE.settle(
        change,
        lookup_join(signups, email_owners, ["email"]).withColumn(
            "reject_reason", reason
        ),
    )


def conform_send_logs(change: Transaction, writes: DataFrame) -> None:
    """Stage queued send log rows with typed columns and quarantine invalid ones. Foreign keys are not checked."""
    staging_table = tables.CONFORMED_SENDS
    quarantine_table = tables.REJECTED_SENDS
    new_writes = unseen(
        change,
        filter_queued_writes(writes, tables.SENDS, "insert"),
        "write_id",
        staging_table,
        quarantine_table,
    )
    conformed = materialize(
        conform_writes(new_writes, SEND_RULES, required_ids=USER_LOCK_KEY)
    )
    change.write(
        append={
            staging_table: conformed.where(_ACCEPTED_FILTER),
            quarantine_table: conformed.where(_REJECTED_FILTER),
        }
    )


def append_send_logs(change: Transaction, writes: DataFrame) -> None:
    """Append queued rows to the send log in queue order; quarantine those that violate a column rule or foreign key."""
    new_writes = SEND_INTAKE.unseen(
        change, filter_queued_writes(writes, tables.SENDS, "insert")
    )
    conformed = materialize(
        conform_writes(new_writes, SEND_RULES, required_ids=USER_LOCK_KEY)
    )
    SEND_INTAKE.settle(
        change,
        reject_unknown_references(
            conformed, change.read(tables.CAMPAIGNS), change.read(tables.USERS)
        ),
    )
