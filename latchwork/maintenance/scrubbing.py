"""Apply erasure requests to the raw inputs, so that reloading them cannot restore erased users."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from latchwork.functions.evaluation import all_not_null
from latchwork.functions.json_fields import JsonField, with_json_fields
from latchwork.maintenance.changes import filter_queued_writes
from latchwork.maintenance.retention import VerificationError, record_erased_users
from latchwork.operators.joins import (
    flag_unique_key_matches,
    lookup_join,
    semi_join,
    union_by_name,
)
from latchwork.session import run_concurrently
from latchwork.sources.erasures import with_referenced_user
from latchwork.sources.scratch import materialize
from latchwork.sources.store import TableSource, Transaction
from latchwork.sources.tables import (
    ERASED_USERS,
    RAW_INPUTS,
    SCRUBBED_ROWS,
    USERS,
    PENDING_WRITES,
    Table,
)

_EMAIL_FIELD = JsonField("email")


def scrub_raw_inputs(change: Transaction, inbox: TableSource) -> None:
    """Store the request logs and write queue from `inbox`, dropping rows that reference an erased user.

    This covers users with a queued delete request and all previously erased users. The delete requests themselves are
    kept. Writes are also matched to users by email, so run this before the accounts are erased. Removed rows are
    logged in `SCRUBBED_ROWS`.
    """
    record_erased_users(
        change, filter_queued_writes(inbox.read(PENDING_WRITES), USERS, "delete")
    )
    erased_users = change.read(ERASED_USERS).toDF("named_user")
    erased_accounts = semi_join(
        change.read(USERS).where(all_not_null("email")),
        erased_users.toDF("user_id"),
        ["user_id"],
    )
    erased_emails = materialize(
        erased_accounts.groupBy("email").agg(F.min("user_id").alias("owner"))
    )

    def flag_erased_rows(table: Table, source: TableSource) -> DataFrame:
        return _with_erased_user(table, source.read(table), erased_users, erased_emails)

    def summarise_removals(table: Table, df: DataFrame) -> DataFrame:
        group_keys = lit(table.name).alias("table_name"), col(table.columns[0]).alias(
            "row_id"
        )
        grouped = df.where(all_not_null("erased_id")).groupBy(*group_keys)
        return grouped.agg(
            F.min("erased_id").alias("erased_id"), count("*").alias("removed_rows")
        )

    flagged = run_concurrently(
        change.spark,
        [partial(materialize, flag_erased_rows(table, inbox)) for table in RAW_INPUTS],
    )
    scrubbed = {
        table: df.where("erased_id IS NULL") for table, df in zip(RAW_INPUTS, flagged)
    }
    change.write(
        replace={
            **scrubbed,
            SCRUBBED_ROWS: union_by_name(map(summarise_removals, RAW_INPUTS, flagged)),
        }
    )
    if remaining_count := union_by_name(
        summarise_removals(table, flag_erased_rows(table, change))
        for table in RAW_INPUTS
    ).count():
        raise VerificationError(f"{remaining_count} raw rows still name an erased user")


def _with_erased_user(
    table: Table, df: DataFrame, erased_users: DataFrame, erased_emails: DataFrame
) -> DataFrame:
    """Add `erased_id`, the smallest erased user ID that each row references. It is null for erasure requests."""
    flagged = flag_unique_key_matches(
        with_referenced_user(table, df), erased_users, ["named_user"], "is_erased"
    )
    erased_id = when(col("is_erased"), col("named_user"))
    if table == PENDING_WRITES:
        flagged = lookup_join(
            with_json_fields(flagged, "payload", _EMAIL_FIELD).withColumn(
                "email", _EMAIL_FIELD.string
            ),
            erased_emails,
            ["email"],
        )
        is_erasure_request = (col("target_table") == USERS.name) & (
            col("operation") == "delete"
        )
        erased_id = when(~is_erasure_request, least(erased_id, "owner"))
    return flagged.select(*df.columns, erased_id.alias("erased_id"))
