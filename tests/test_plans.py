"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from latchwork.named_queries import named_queries
from tests.support import executed_plans, get_executed_plan, get_physical_plan, settings

QUERIES = named_queries()
FULL_PLAN_SETTINGS = {
    "spark.sql.maxMetadataStringLength": "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def plan_of(spark, odd_folder):
    with settings(spark, FULL_PLAN_SETTINGS):
        yield lambda name: get_physical_plan(QUERIES[name](spark, odd_folder))


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]
    return scan


@pytest.mark.parametrize(
    ("name", "table", "pushed"),
    [
        (
            "stale_locks",
            "smart_locks",
            "LessThan(battery_check_timestamp,2024-02-05T00:00:00.000Z)",
        ),
        ("audience", "lock_user_mapping", "IsNotNull(fcm_id)"),
        ("latest_notification", "notification_logs", "IsNotNull(sent_at)"),
        ("campaign_stats", "notification_clicks", "In(campaign_id"),
        ("trailing_weeks", "battery_check_actions", "In(campaign_id"),
        (
            "frequency_capped_audience",
            "notification_logs",
            "GreaterThanOrEqual(sent_at,2024-02-07",
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, table, pushed):
    assert pushed in find_table_scan(plan_of(name), table).split("PushedFilters")[1]


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("campaign_effectiveness", "notification_clicks", "campaign_id user_id"),
        ("user_engagement", "notification_logs", "campaign_id user_id sent_at"),
        (
            "response_times",
            "battery_check_actions",
            "campaign_id days_after_notification",
        ),
        (
            "reminder_fatigue",
            "notification_logs",
            "campaign_id user_id lock_id sent_at",
        ),
        ("approx_campaign_uniques", "notification_logs", "campaign_id user_id"),
    ],
)
def test_large_table_is_scanned_once_with_column_pruning(plan_of, name, table, columns):
    read_schema = find_table_scan(plan_of(name), table).split("ReadSchema: struct")[1]
    assert re.findall(r"(\w+):", read_schema) == columns.split()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("reachable_mappings", 0),
        ("stale_locks", 1),
        ("latest_notification", 1),
        ("user_engagement", 2),
    ],
)
def test_shuffles_match_expected_count_and_follow_partial_aggregation(
    plan_of, name, shuffles
):
    plan_lines = plan_of(name).splitlines()
    shuffle_inputs = [
        child
        for parent, child in zip(plan_lines, plan_lines[1:])
        if "Exchange" in parent
    ]
    assert len(shuffle_inputs) == shuffles
    assert all("partial_" in child for child in shuffle_inputs)


@pytest.mark.parametrize("name", ["ordered_funnel", "response_survival_curve"])
def test_send_log_is_scanned_once_when_rows_are_reused(spark, odd_folder, name):
    with settings(spark, FULL_PLAN_SETTINGS):
        assert find_table_scan(
            get_executed_plan(QUERIES[name](spark, odd_folder)), "notification_logs"
        )


def test_audience_preview_scans_each_table_once(spark, odd_folder):
    with settings(spark, FULL_PLAN_SETTINGS), executed_plans(spark) as plans:
        QUERIES["campaign_audience"](spark, odd_folder).toArrow()
    assert all(
        find_table_scan("".join(plans), table)
        for table in ("smart_locks", "lock_user_mapping")
    )
