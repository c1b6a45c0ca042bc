"""Named queries for clicks and battery checks. Queries that modify tables use a scratch store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from latchwork.functions.evaluation import all_not_null
from latchwork.sources.scratch import materialize
from latchwork.sources.store import Store, read_table, read_tables, create_scratch_store
from latchwork.sources.tables import (
    CAMPAIGNS,
    CHECK_REQUESTS,
    CHECKS,
    CLICK_REQUESTS,
    CLICKS,
    MESSAGE_KEY,
    RECEIPTS,
    REJECTED_CHECKS,
    SENDS,
    USERS,
)
from latchwork.tracking import attribution, loads, requests


def _null_out_rejected_values(parsed: DataFrame, *columns: str) -> DataFrame:
    values = (
        when(col("reject_reason").isNull(), col(column)).alias(column)
        for column in columns
    )
    return parsed.select(
        "request_id", "reject_reason", *values, "received_at"
    ).distinct()


def _create_store_with_clicks(spark: SparkSession, folder: str) -> Store:
    store = create_scratch_store(spark, folder, CAMPAIGNS, USERS, CLICKS)
    store.apply(loads.record_clicks, read_table(spark, folder, CLICK_REQUESTS))
    return store


def _create_store_with_checks(spark: SparkSession, folder: str) -> Store:
    store = create_scratch_store(spark, folder, SENDS, CHECKS)
    store.apply(loads.record_checks, read_table(spark, folder, CHECK_REQUESTS))
    return store


def parse_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each click request with its campaign, user and IP address, or its reject reason if malformed."""
    parsed = requests.parse_clicks(read_table(spark, folder, CLICK_REQUESTS))
    return _null_out_rejected_values(
        parsed, "campaign_id", "user_id", "ip_address", "user_agent"
    )


def validate_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each battery-check request with its campaign, user and lock, or its reject reason if malformed."""
    return _null_out_rejected_values(
        requests.validate_checks(read_table(spark, folder, CHECK_REQUESTS)),
        *MESSAGE_KEY
    )


def track_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the click requests and return the outcome of each."""
    outcomes = loads.CLICK_INTAKE.outcomes(
        _create_store_with_clicks(spark, folder).snapshot(), "recorded"
    )
    return outcomes.withColumnRenamed("id", "click_id")


def record_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the click requests and return the full updated click table."""
    return _create_store_with_clicks(spark, folder).read(CLICKS)


def track_battery_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the battery-check requests and return the outcome of each."""
    outcomes = loads.CHECK_INTAKE.outcomes(
        _create_store_with_checks(spark, folder).snapshot(), "recorded"
    )
    return outcomes.withColumnRenamed("id", "action_id")


def record_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the battery-check requests and return the full updated check table."""
    return _create_store_with_checks(spark, folder).read(CHECKS)


def replay_rejected_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the battery-check requests, replay those with no matching send, and flag those recovered using receipts."""
    store = create_scratch_store(spark, folder, SENDS, RECEIPTS)
    store.apply(loads.record_checks, read_table(spark, folder, CHECK_REQUESTS))
    rejected = loads.reparse_unmatched_checks(store.read(REJECTED_CHECKS))
    store.apply(loads.replay_rejected_checks)
    recorded = loads.CHECK_INTAKE.accepted(store.snapshot()).select(
        "request_id", "id", "days_after_notification"
    )
    return rejected.join(recorded, "request_id", "left").select(
        "request_id",
        *MESSAGE_KEY,
        col("id").isNotNull().alias("recovered"),
        "days_after_notification"
    )


def attribute_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return well-formed battery-check requests that have a prior send, with whole days since the latest one."""
    check_requests, sends = read_tables(spark, folder, CHECK_REQUESTS, SENDS)
    attributed = attribution.attribute_checks(
        materialize(requests.get_valid_checks(check_requests)), sends
    )
    return attributed.where(all_not_null("days_after_notification"))


def unmatched_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Return well-formed battery-check requests that have no prior send, with the likely cause."""
    check_requests, sends = read_tables(spark, folder, CHECK_REQUESTS, SENDS)
    return attribution.unmatched_checks(
        materialize(requests.get_valid_checks(check_requests)), sends
    )


def latest_notification(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest send and the send count for each message."""
    return attribution.latest_notification(read_table(spark, folder, SENDS))


def attribute_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each recorded click with its attributed send, or the reason it is unattributed."""
    return attribution.attribute_clicks(*read_tables(spark, folder, CLICKS, SENDS))


def multi_touch_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each campaign's credit for battery checks under first-touch, last-touch and linear attribution."""
    return attribution.multi_touch_credit(*read_tables(spark, folder, CHECKS, SENDS))
