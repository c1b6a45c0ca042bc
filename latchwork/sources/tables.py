"""Schemas and storage layouts for every table that the library reads or writes."""

from dataclasses import dataclass, replace

# Composite keys for a message, a user within a campaign, and a user's access to a lock.
MESSAGE_KEY = ["campaign_id", "user_id", "lock_id"]
RECIPIENT_KEY = ["campaign_id", "user_id"]
USER_LOCK_KEY = ["user_id", "lock_id"]

CATALOG: dict[str, "Table"] = {}


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        name: The table name, also used as its directory name.
        schema: The schema as a Spark DDL string.
        id_column: A monotonically increasing surrogate key.
        by_campaign: Whether the table is partitioned by campaign, which enables partition pruning.
        sort_by: The sort order within files, which enables data skipping.
        presorted: Whether input is already sorted and evenly partitioned, so it is written without another shuffle.
        upsert_key: If set, an appended row supersedes earlier rows with the same values in these columns.
    """

    name: str
    schema: str
    id_column: str | None = None
    by_campaign: bool = False
    sort_by: tuple[str, ...] = ()
    presorted: bool = False
    upsert_key: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to data type, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


def _define_table(name: str, schema: str, **options) -> Table:
    CATALOG[name] = Table(name, schema, **options)
    return CATALOG[name]


def _define_quarantine_table(name: str, source_table: Table) -> Table:
    return _define_table(name, f"{source_table.schema}, reject_reason string")


def _define_archive_table(source_table: Table) -> Table:
    archive = replace(source_table, name=f"archived_{source_table.name}")
    CATALOG[archive.name] = archive
    return archive


# The service's operational tables.

USERS = _define_table(
    "app_users",
    "user_id bigint, name string, email string, created_at timestamp",
    id_column="user_id",
)
MAPPINGS = _define_table(
    "lock_user_mapping",
    "mapping_id bigint, lock_id bigint, user_id bigint, fcm_id string, created_at timestamp, updated_at timestamp",
    id_column="mapping_id",
)
CAMPAIGNS = _define_table(
    "notification_campaigns",
    """campaign_id string, campaign_type string, created_at timestamp, completed_at timestamp, threshold_days int,
    total_sent bigint, total_failed bigint, status string""",
)
SENDS = _define_table(
    "notification_logs",
    "id bigint, campaign_id string, user_id bigint, lock_id bigint, fcm_id string, sent_at timestamp, status string",
    id_column="id",
    by_campaign=True,
    sort_by=("user_id",),
)
CLICKS = _define_table(
    "notification_clicks",
    "id bigint, campaign_id string, user_id bigint, clicked_at timestamp, ip_address string, user_agent string",
    id_column="id",
    by_campaign=True,
    sort_by=("user_id",),
)
CHECKS = _define_table(
    "battery_check_actions",
    "id bigint, campaign_id string, user_id bigint, lock_id bigint, checked_at timestamp, days_after_notification int",
    id_column="id",
    by_campaign=True,
    sort_by=("user_id",),
)
# `error_text` describes a batch-level failure. It is absent from receipts returned by the push service itself.
RECEIPTS = _define_table(
    "push_receipts",
    """receipt_id bigint, campaign_id string, user_id bigint, lock_id bigint, fcm_id string, success boolean,
    error_code string, sent_at timestamp, error_text string""",
    id_column="receipt_id",
    by_campaign=True,
)
# `exported_at` and `line_id` identify the document that last updated the lock. A plain fleet scan has neither.
LOCKS = _define_table(
    "smart_locks",
    "lock_id bigint, battery_check_timestamp string, exported_at timestamp, line_id bigint",
)

EVENT_TABLES = (SENDS, CLICKS, CHECKS)
RELATIONAL_TABLES = (USERS, MAPPINGS, CAMPAIGNS, *EVENT_TABLES)
TABLES_WITH_ID = (USERS, MAPPINGS, *EVENT_TABLES, RECEIPTS)
ARCHIVES = {table: _define_archive_table(table) for table in EVENT_TABLES}
# Rows rejected during a load for violating a relational table's constraints.
QUARANTINE_TABLES = {
    table: _define_quarantine_table(f"refused_{table.name}", table)
    for table in RELATIONAL_TABLES
}
# Suppression list of all erased users. Later writes cannot reinsert their rows.
ERASED_USERS = _define_table("erased_users", "erased_id bigint")

# Randomised trial: each case (a stale lock in one wave) is assigned to treatment (its contact is reminded) or control.

TRIAL_CASES = _define_table(
    "reminder_trial",
    """case_id bigint, lock_id bigint, user_id bigint, assigned_at timestamp, reminded boolean, check_age_days int,
    lock_users int, platform string""",
)
TRIAL_CHECKS = _define_table(
    "trial_checks", "report_id bigint, lock_id bigint, checked_at timestamp"
)
# Manual labels for a subset of clicks: 'human', 'automated' or 'unsure'. Later reviews have higher ids.
CLICK_REVIEWS = _define_table(
    "click_reviews",
    "review_id bigint, click_id bigint, verdict string, reviewed_at timestamp",
)

# Raw input. The first column of each table is its deduplication key.

LOCK_EXPORT = _define_table(
    "lock_export", "line_id bigint, exported_at timestamp, item_json string"
)
CLICK_REQUESTS = _define_table(
    "click_requests",
    """request_id bigint, path string, forwarded_for string, remote_addr string, user_agent string,
    received_at timestamp""",
)
CHECK_REQUESTS = _define_table(
    "check_bodies", "request_id bigint, body string, received_at timestamp"
)
PENDING_WRITES = _define_table(
    "pending_writes",
    """write_id bigint, target_table string, operation string, user_id bigint, lock_id bigint, payload string,
    queued_at timestamp""",
)
RAW_INPUTS = (CLICK_REQUESTS, CHECK_REQUESTS, PENDING_WRITES)

# Ingestion outcomes: accepted rows are tracked in a ledger, and rejected rows are quarantined in full.

RECORDED_CLICKS = _define_table(
    "recorded_click_requests", "request_id bigint, id bigint"
)
REJECTED_CLICKS = _define_quarantine_table("rejected_click_requests", CLICK_REQUESTS)
RECORDED_CHECKS = _define_table(
    "recorded_check_requests", "request_id bigint, id bigint"
)
REJECTED_CHECKS = _define_quarantine_table("rejected_check_requests", CHECK_REQUESTS)
IMPORTED_SIGNUPS = _define_table("imported_signups", "write_id bigint, user_id bigint")
REJECTED_SIGNUPS = _define_quarantine_table("rejected_signups", PENDING_WRITES)
APPLIED_MAPPING_WRITES = _define_table(
    "applied_mapping_writes",
    "write_id bigint, user_id bigint, lock_id bigint, queued_at timestamp",
)
REJECTED_MAPPING_WRITES = _define_quarantine_table(
    "rejected_mapping_writes", PENDING_WRITES
)
CONFORMED_SENDS = _define_table(
    "conformed_send_logs",
    """write_id bigint, campaign_id string, user_id bigint, lock_id bigint, fcm_id string, sent_at timestamp,
    status string""",
)
APPENDED_SENDS = _define_table("appended_send_logs", "write_id bigint, id bigint")
REJECTED_SENDS = _define_quarantine_table("rejected_send_logs", PENDING_WRITES)
REJECTED_DOCUMENTS = _define_quarantine_table("rejected_lock_documents", LOCK_EXPORT)
SCRUBBED_ROWS = _define_table(
    "scrubbed_rows",
    "table_name string, row_id bigint, erased_id bigint, removed_rows bigint",
)
REJECTED_LINES = _define_table(
    "rejected_lock_lines", "item_json string, reject_reason string"
)

# Job outputs persisted for downstream jobs.

OUTBOX = _define_table(
    "outbox",
    """campaign_id string, lock_id bigint, user_id bigint, fcm_id string, message_no bigint, batch_no bigint,
    payload string""",
    by_campaign=True,
    sort_by=("message_no",),
    presorted=True,
)
RETRY_OUTBOX = _define_table(
    "retry_outbox",
    f"retry_id string, {OUTBOX.schema}",
    sort_by=("message_no",),
    presorted=True,
)
_ACTIVITY_SCHEMA = """table_name string, row_id bigint, user_id bigint, lock_id bigint, campaign_id string,
    happened_at timestamp"""
ACTIVITY_BY_USER = _define_table(
    "activity_by_user", _ACTIVITY_SCHEMA, sort_by=("user_id", "row_id")
)
ACTIVITY_BY_LOCK = _define_table(
    "activity_by_lock", _ACTIVITY_SCHEMA, sort_by=("lock_id", "row_id")
)
PRUNED_TOKENS = _define_table(
    "pruned_tokens",
    "mapping_id bigint, lock_id bigint, user_id bigint, dead_token string, receipt_id bigint",
)
HOLDOUT = _define_table(
    "holdout_users",
    "user_id bigint, message_count bigint, stratum int, held_out boolean",
)
RECENT_FILTER = _define_table(
    "recent_reminder_filter", "word_count bigint, word_no bigint, bits bigint"
)
TOKEN_HISTORY = _define_table(
    "token_history",
    """user_id bigint, lock_id bigint, version_no int, fcm_id string, valid_from timestamp, valid_to timestamp,
    send_count bigint""",
)
WEEKLY_REACH = _define_table(
    "weekly_reach", "week_start timestamp, send_count bigint, users binary"
)
SEND_HOURS = _define_table(
    "send_hours", "user_id bigint, training_clicks bigint, send_hour int"
)
CLICK_SCORES = _define_table(
    "click_scores",
    "click_id bigint, campaign_id string, user_id bigint, automation_score double, is_automated boolean",
)
USER_UPLIFT = _define_table(
    "user_uplift",
    "user_id bigint, reminded_locks bigint, checked_locks bigint, caused_checks double, uplift double",
)
SEGMENTS = _define_table(
    "engagement_segments",
    "segment int, centre_click double, centre_check double, users bigint",
)

_FUNNEL_COUNTS_SCHEMA = """campaign_id string, total_clicks bigint, unique_clickers bigint, total_battery_checks bigint,
    unique_battery_checkers bigint"""
FUNNEL = _define_table("funnel_counts", _FUNNEL_COUNTS_SCHEMA)
FUNNEL_MEMBERS = _define_table(
    "funnel_members",
    "campaign_id string, user_id bigint, clicked boolean, checked boolean",
)

# Tables maintained by streaming queries.

LIVE_FUNNEL = _define_table(
    "live_funnel_counts", _FUNNEL_COUNTS_SCHEMA, upsert_key=("campaign_id",)
)
DELIVERY_PROGRESS = _define_table(
    "delivery_progress",
    "campaign_id string, attempts bigint, total_sent bigint, total_failed bigint, last_attempt_at timestamp",
    upsert_key=("campaign_id",),
)
ATTEMPT_COUNTS = _define_table(
    "attempt_counts",
    "period_start timestamp, error string, attempts bigint",
    upsert_key=("period_start", "error"),
)
ERROR_ALARMS = _define_table(
    "error_alarms",
    "period_start timestamp, attempts bigint, failures bigint, top_error string",
    upsert_key=("period_start",),
)
HOURLY_ACTIVITY = _define_table(
    "hourly_activity",
    "campaign_id string, hour_start timestamp, send_count bigint, click_count bigint, check_count bigint",
    upsert_key=("campaign_id", "hour_start"),
)
ADDRESS_BURSTS = _define_table(
    "address_bursts",
    "ip_address string, period_start timestamp, click_count bigint, user_count bigint",
    upsert_key=("ip_address", "period_start"),
)
CLICK_SESSIONS = _define_table(
    "click_sessions",
    "user_id bigint, session_start timestamp, last_click_at timestamp, click_count bigint, campaigns array<string>",
    upsert_key=("user_id", "session_start", "last_click_at"),
)
OPEN_SENDS = _define_table(
    "open_sends",
    "log_id bigint, campaign_id string, user_id bigint, lock_id bigint, sent_at timestamp",
    upsert_key=("log_id", *MESSAGE_KEY, "sent_at"),
)
SEEN_CHECKS = _define_table(
    "seen_checks",
    "campaign_id string, user_id bigint, lock_id bigint, checked_at timestamp",
)
STALE_LOCKS = _define_table(
    "stale_locks",
    "lock_id bigint, battery_check_timestamp string, line_id bigint",
    upsert_key=("lock_id",),
)
