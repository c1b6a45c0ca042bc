"""Test named queries against hand-computed expected rows on a small synthetic dataset."""

import json
from collections import Counter
from datetime import date

import pytest

from latchwork.named_queries import named_queries
from latchwork.sources import tables
from tests.support import A, B, C, at, collect_multiset, write_tables

OLDEST = "2023-12-01T00:00:00Z"
OFFSET = "2024-02-04T23:00:00-05:00"
FUTURE = "2024-04-01T00:00:00Z"
START, HALF_PAST, ONE_PAST, LATE = (
    at(f"01-28 09:{time}") for time in ("00:00", "00:30", "01:00", "20:00")
)
NEXT_WEEK, ASKED = at("02-04 09:00"), at("02-01")
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

FLEET = {
    tables.USERS: [
        (1, None, "a", at("01-05")),
        (2, None, "a", at("01-20")),
        (3, None, None, at("02-02")),
    ],
    tables.LOCKS: [
        *[
            (1, "2024-01-01T00:00:00Z"),
            (1, "2024-03-01T00:00:00Z"),
            (2, OLDEST),
            (3, OFFSET),
            (4, None),
            (5, "soon"),
        ],
        *[(6, "2024-01-25T00:00:00Z"), (7, "2024-01-25T00:00:00Z"), (8, FUTURE)],
    ],
    tables.MAPPINGS: [
        (1, 1, 1, "t1"),
        (2, 2, 1, "t1"),
        (3, 2, 2, "t2"),
        (4, 3, 2, ""),
        (5, 6, 9, None),
    ],
    tables.CAMPAIGNS: [
        (A, "x", START, None, 30, 3, 0, "running"),
        (B, "x", NEXT_WEEK, None, 30, 5),
    ],
    tables.SENDS: [
        *[
            (1, A, 1, 1, "t0", START),
            (2, A, 1, 2, "t1", HALF_PAST),
            (3, A, 2, 2, "t2", ONE_PAST),
        ],
        *[
            (4, A, 1, 1, "t1", LATE),
            (5, B, 1, 1, "t1", NEXT_WEEK),
            (6, B, 2, 3, "t2", NEXT_WEEK),
            (7, C, 9, 6, "t9"),
        ],
    ],
    tables.CLICKS: [
        (1, A, 1, at("01-28 09:10"), None, "App (Android)"),
        (2, A, 1, at("01-28 10:00"), None, "iOS bot"),
        (3, A, 2, at("01-28 08:00"), None, None),
        (4, B, 3, at("02-04 10:00"), None, "App (iOS)"),
        (5, B, 1, at("02-04 11:00"), "10.0.0.256", "desk"),
    ],
    tables.CHECKS: [
        (1, A, 1, 1, at("02-05 09:10"), 7),
        (2, A, 2, 2, at("01-29 10:00"), 3),
        (3, A, 1, 2, at("01-28 12:00"), None),
        (4, B, 3, 3, at("02-06"), 1),
    ],
    tables.RECEIPTS: [
        *[(1, A, 1, 1, "t0", False, "unavailable", at("01-28 08:59"))] * 2,
        (2, A, 1, 1, "t0", True, None, START),
        (3, A, 2, 2, "old", False, "rate_exceeded", ONE_PAST),
        (4, A, 2, 2, "old", False, "invalid_token", None),
        (5, A, 2, 3, "old", False, "unavailable", ONE_PAST),
    ],
    tables.CHECK_REQUESTS: [
        (
            request_id,
            json.dumps({"campaignId": campaign_id, "userId": user_id, "lockId": 1}),
            ASKED,
        )
        for request_id, campaign_id, user_id in [
            (1, A, 1),
            (2, B, 1),
            (3, A, 2),
            (4, A, 3),
        ]
    ],
    tables.PENDING_WRITES: [
        *[(1, "lock_user_mapping", "upsert", 1, 1, "{}", ASKED)] * 2,
        (
            2,
            "notification_logs",
            "insert",
            3,
            7,
            json.dumps({"campaign_id": B.upper(), "fcm_id": "t"}),
            ASKED,
        ),
        (
            3,
            "notification_logs",
            "insert",
            3,
            7,
            json.dumps({"campaign_id": C, "fcm_id": "t"}),
            ASKED,
        ),
        (4, "notification_logs", "insert", 9, 7, json.dumps({"campaign_id": C}), ASKED),
        (
            5,
            "notification_logs",
            "insert",
            3,
            7,
            json.dumps({"fcm_id": "t", "status": None}),
            ASKED,
        ),
        (6, "app_users", "delete", 1, None, None, ASKED),
    ],
}


def make_outcome_rows(table: tables.Table, *outcomes: str) -> list[tuple]:
    return [
        (table.name, str(key), outcome) for key, outcome in enumerate(outcomes, start=1)
    ]


IN, ORPHAN = "loaded", "unknown_reference"
EXPECTED = {
    "campaign_audience": [
        (1, 1, "t1", 2, 1),
        (2, 1, "t1", 2, 2),
        (2, 2, "t2", 2, 2),
        (3, 2, "", 2, 1),
    ],
    "unreachable_stale_locks": [
        (3, 1, "empty_token"),
        (6, 1, "no_token"),
        (7, 0, "no_user"),
    ],
    "threshold_sweep": [
        (7, "2024-02-28T00:00:00.000Z", 5, 4, 2, 3, 1),
        (14, "2024-02-21T00:00:00.000Z", 5, 4, 2, 3, 1),
        (30, "2024-02-05T00:00:00.000Z", 5, 4, 2, 3, 1),
        (45, "2024-01-21T00:00:00.000Z", 2, 3, 2, 2, 1),
        (60, "2024-01-06T00:00:00.000Z", 2, 3, 2, 2, 1),
        (90, "2023-12-07T00:00:00.000Z", 1, 2, 2, 1, 1),
    ],
    "user_digest_messages": [
        (1, "t1", 2, "2,1", OLDEST),
        (2, "t2", 1, "2", OLDEST),
        (2, "", 1, "3", OFFSET),
    ],
    "settle_receipts": [
        (A, 1, 1, 2, True, START, None),
        (A, 2, 2, 2, False, None, "rate_exceeded"),
        (A, 2, 3, 1, False, None, "unavailable"),
    ],
    "match_receipts": [
        (*row[:4], row[0] in (1, 3, 4), row[0] in (1, 4)) for row in FLEET[tables.SENDS]
    ],
    "retry_failed_messages": [(A, 2, 3, "", 1, False, "invalid_token", None)],
    "token_history": [
        (1, 1, 1, "t0", START, LATE, 1),
        (1, 1, 2, "t1", LATE, None, 2),
        (1, 2, 1, "t1", HALF_PAST, None, 1),
        (2, 2, 1, "t2", ONE_PAST, None, 1),
        (2, 3, 1, "t2", NEXT_WEEK, None, 1),
    ],
    "send_throughput": [
        (A, 4, START, LATE, 2, 1_140_000, 1),
        (B, 2, NEXT_WEEK, NEXT_WEEK, 2, 0, 0),
    ],
    "latest_notification": [
        (A, 1, 1, 4, LATE, "t1", 2),
        (A, 1, 2, 2, HALF_PAST, "t1", 1),
        (A, 2, 2, 3, ONE_PAST, "t2", 1),
        (B, 1, 1, 5, NEXT_WEEK, "t1", 1),
        (B, 2, 3, 6, NEXT_WEEK, "t2", 1),
    ],
    "unmatched_checks": [
        (2, B, 1, 1, ASKED, "no_earlier_send"),
        (3, A, 2, 1, ASKED, "other_lock"),
        (4, A, 3, 1, ASKED, "not_notified"),
    ],
    "attribute_clicks": [
        (1, "attributed", 2, 570),
        (2, "attributed", 4, 2400),
        (3, "no_earlier_send", None, None),
        (4, "not_notified", None, None),
        (5, "attributed", 5, 7200),
    ],
    "multi_touch_credit": [(A, 3, 3, 2, 2.5), (B, 1, 0, 1, 0.5)],
    "click_stats": [(A, 3, 2), (B, 2, 2)],
    "action_stats": [(A, 3, 2), (B, 1, 1)],
    "funnel_rollup": [
        (3, "x", 30, JANUARY, 1, 3, 3, 2, 3, 2),
        (3, "x", 30, FEBRUARY, 1, 5, 2, 2, 1, 1),
        (2, "x", 30, None, 2, 8, 5, 3, 4, 3),
        (1, "x", None, None, 2, 8, 5, 3, 4, 3),
        (0, None, None, None, 2, 8, 5, 3, 4, 3),
    ],
    "ordered_funnel": [(A, 2, 1, 1, 1), (B, 2, 1, 0, 0)],
    "clicks_by_platform": [
        *[(A, platform, 1, 1, 1) for platform in ("android", "robot", "unknown")],
        *[(B, "ios", 1, 1, 1), (B, "other", 1, 1, 0)],
    ],
    "signup_cohort_activity": [
        (JANUARY, JANUARY, 2, 2, 2, 2),
        (JANUARY, FEBRUARY, 2, 2, 1, 1),
        (FEBRUARY, FEBRUARY, 1, 0, 1, 1),
    ],
    "rolling_active_responders": [
        (date(2024, 1, 28), 2, 2, 2),
        (date(2024, 1, 29), 1, 2, 2),
        (date(2024, 2, 4), 2, 3, 3),
        (date(2024, 2, 5), 1, 2, 3),
        (date(2024, 2, 6), 1, 2, 3),
    ],
    "response_survival_curve": [
        (0, 5, 1, 0, 0.2),
        (1, 4, 1, 0, 0.4),
        (8, 3, 1, 0, 0.6),
        (30, 2, 0, 2, 0.6),
    ],
    "reminder_fatigue": [(1, 4, 3, 3, 75), (2, 1, 1, 0, 0)],
    "ignored_reminder_streaks": [
        (1, 1, 2, 1, 1, NEXT_WEEK),
        (1, 2, 1, 0, 0, None),
        (2, 2, 1, 0, 0, None),
        (2, 3, 1, 1, 1, NEXT_WEEK),
    ],
    "audience_churn": [(A, None, 2, 0, 0, 2, 0), (B, A, 2, 1, 0, 1, 1)],
    "shared_lock_response": [(1, 4, 2, 0, 50), (2, 1, 1, 1, 100)],
    "top_unresponsive_users": [(B, 1, 1, 1, 1), (C, 1, 9, 1, 1)],
    "foreign_key_violations": [
        ("lock_user_mapping", 5, "user_id", "9"),
        ("notification_logs", 7, "user_id", "9"),
        ("notification_logs", 7, "campaign_id", C),
    ],
    "unique_violations": [
        ("lock", "1", 2),
        ("email", "a", 2),
        ("lock_user", "1:1", 2),
        ("message", f"{A}:1:1", 2),
    ],
    "reconcile_campaign_totals": [
        (A, 3, 4, 3, 0, "ok"),
        (B, 5, 2, 2, 3, "logs_missing"),
        (C, None, 1, 1, -1, "unlisted"),
    ],
    "audit_response_lags": [
        (2, 3, 1, "lag_differs"),
        (3, None, 0, "lag_missing"),
        (4, 1, None, "no_send"),
    ],
    "audit_lock_timestamps": [
        (3, OFFSET, True, at("02-05 04:00"), "wrongly_stale"),
        (4, None, False, None, "never_checked"),
        (5, "soon", False, None, "unreadable"),
        (8, FUTURE, False, at("04-01"), "in_future"),
    ],
    "append_send_logs": [
        (2, "appended", 8, B, 3, 7, "t", ASKED, "sent"),
        (3, ORPHAN, *[None] * 7),
        (4, "null_value", *[None] * 7),
        (5, "appended", 9, None, 3, 7, "t", ASKED, None),
    ],
    "scrub_raw_inputs": [
        ("check_bodies", 1, 1, 1),
        ("check_bodies", 2, 1, 1),
        ("pending_writes", 1, 1, 2),
    ],
    "enforce_store_constraints": [
        *[(tables.CAMPAIGNS.name, campaign_id, IN) for campaign_id in (A, B)],
        *make_outcome_rows(tables.USERS, IN, "duplicate", IN),
        *make_outcome_rows(tables.MAPPINGS, IN, IN, ORPHAN, ORPHAN, ORPHAN),
        *make_outcome_rows(tables.SENDS, IN, IN, ORPHAN, IN, IN, ORPHAN, ORPHAN),
        *make_outcome_rows(tables.CLICKS, IN, IN, ORPHAN, IN, "bad_type"),
        *make_outcome_rows(tables.CHECKS, IN, ORPHAN, IN, IN),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), FLEET)


@pytest.mark.parametrize("name", EXPECTED)
def test_named_query_returns_expected_rows(spark, folder, name):
    assert collect_multiset(named_queries()[name](spark, folder)) == Counter(
        EXPECTED[name]
    )
