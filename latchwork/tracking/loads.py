"""Load request logs into the click and check tables. Batch and streaming loads share the same steps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from latchwork.functions.evaluation import all_not_null
from latchwork.operators.joins import union_by_name
from latchwork.sources import tables
from latchwork.sources.ids import assign_ids
from latchwork.sources.intake import IngestTables
from latchwork.sources.scratch import materialize
from latchwork.sources.store import Transaction, read_pruned_history
from latchwork.tracking.attribution import attribute_checks
from latchwork.tracking.requests import (
    NOTIFICATION_NOT_FOUND,
    parse_clicks,
    reject_unknown_references,
    validate_checks,
)

CLICK_INTAKE = IngestTables(
    tables.CLICKS, tables.RECORDED_CLICKS, tables.REJECTED_CLICKS
)
CHECK_INTAKE = IngestTables(
    tables.CHECKS, tables.RECORDED_CHECKS, tables.REJECTED_CHECKS
)


def record_clicks(change: Transaction, requests: DataFrame) -> None:
    """Ingest unprocessed click `requests`, appending valid ones to the click table and quarantining the rest.

    A click needs an existing campaign and user, but no matching send. A repeat click is a new request and counts again.
    """
    parsed = materialize(parse_clicks(CLICK_INTAKE.unseen(change, requests)))
    validated = reject_unknown_references(
        parsed, change.read(tables.CAMPAIGNS), change.read(tables.USERS)
    )
    CLICK_INTAKE.settle(change, validated.withColumn("clicked_at", col("received_at")))


def record_checks(change: Transaction, requests: DataFrame) -> None:
    """Ingest unprocessed check `requests`, appending valid ones with a prior send and quarantining the rest."""
    validated = materialize(validate_checks(CHECK_INTAKE.unseen(change, requests)))
    checks = validated.where("reject_reason IS NULL").select(
        "request_id", *tables.MESSAGE_KEY, "received_at"
    )
    lags = attribute_checks(checks, read_pruned_history(change, tables.SENDS, checks))
    attributed = validated.join(
        lags.select("request_id", "days_after_notification"), "request_id", "left"
    )
    not_found = when(col("days_after_notification").isNull(), NOTIFICATION_NOT_FOUND)
    result_columns = {
        "reject_reason": coalesce("reject_reason", not_found),
        "checked_at": col("received_at"),
    }
    CHECK_INTAKE.settle(change, attributed.withColumns(result_columns))


def reparse_unmatched_checks(quarantine: DataFrame) -> DataFrame:
    """Reparse the quarantined checks that were well-formed but had no matching send."""
    raw = quarantine.where(col("reject_reason") == NOTIFICATION_NOT_FOUND).drop(
        "reject_reason"
    )
    return validate_checks(raw).select("request_id", *tables.MESSAGE_KEY, "received_at")


def replay_rejected_checks(change: Transaction) -> None:
    """Recover quarantined checks that now match a successful receipt or a late-arriving send record."""
    quarantine = change.read(tables.REJECTED_CHECKS)
    checks = materialize(reparse_unmatched_checks(quarantine))
    receipts, sends = (
        read_pruned_history(change, table, checks)
        for table in (tables.RECEIPTS, tables.SENDS)
    )
    confirmed_sends = union_by_name(
        df.select(*tables.MESSAGE_KEY, "sent_at")
        for df in (receipts.where("success"), sends)
    )
    attributed = attribute_checks(checks, confirmed_sends)
    matched = attributed.where(
        all_not_null("days_after_notification")
    ).withColumnRenamed("received_at", "checked_at")
    recovered = assign_ids(change, tables.CHECKS, matched, ["request_id"])
    if recovered is not None:
        change.write(
            append={tables.CHECKS: recovered, tables.RECORDED_CHECKS: recovered},
            replace={
                tables.REJECTED_CHECKS: quarantine.join(
                    recovered, "request_id", "left_anti"
                )
            },
        )
