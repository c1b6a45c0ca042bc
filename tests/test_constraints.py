"""Tests for table-level referential integrity checks. All rows are synthetic."""

import pytest

from latchwork.maintenance.constraints import validate_tables, load_checked, outcomes
from latchwork.maintenance.retention import VerificationError
from latchwork.sources.store import read_tables
from latchwork.sources.tables import (
    CAMPAIGNS,
    CLICKS,
    MAPPINGS,
    RELATIONAL_TABLES,
    SENDS,
    USERS,
)
from tests.support import A, B, collect_multiset, executed_plans, settings, write_tables

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
CAMPAIGN_ROW = (A, "battery", None, None, 30)


def given(spark, tmp_path, rows_by_table):
    return dict(
        zip(
            RELATIONAL_TABLES,
            read_tables(
                spark,
                write_tables(tmp_path / "given", rows_by_table),
                *RELATIONAL_TABLES,
            ),
        )
    )


def test_events_are_validated_without_shuffle_when_users_exceed_broadcast_threshold(
    spark, tmp_path
):
    sends = [(user_id, A, user_id, 1, "token") for user_id in range(20_003)]
    rows_by_table = {
        USERS: [(user_id,) for user_id in range(20_000)],
        CAMPAIGNS: [CAMPAIGN_ROW],
        SENDS: sends,
    }
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "8k"}), executed_plans(
        spark
    ) as plans:
        validated_tables = validate_tables(given(spark, tmp_path, rows_by_table))
    assert collect_multiset(validated_tables[SENDS], "reject_reason") == {
        (None,): 20_000,
        ("unknown_reference",): 3,
    }

    (plan,) = [plan for plan in plans if "sent_at" in plan]
    assert "Sort" not in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_reports_first_reject_reason_for_null_duplicate_and_rejected_references(
    spark, tmp_path, limit
):
    rows_by_table = {
        USERS: [(1, "a", "a@example.com"), (2, "b", "a@example.com"), (None, "c")],
        CAMPAIGNS: [CAMPAIGN_ROW],
        MAPPINGS: [(1, 7, 1), (2, 7, 1), (3, 7, 9), (4, 7, 9)],
        CLICKS: [
            (1, A.upper(), 1),
            (1, A, 1),
            (2, None, 1),
            (3, B, 1),
            (4, A, 2),
            (4, A, 2),
            (5, A),
            (6, "x", 9),
        ],
    }
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: limit}):
        validated_tables = validate_tables(given(spark, tmp_path, rows_by_table))
    actual = collect_multiset(outcomes(validated_tables))
    assert {
        row[1:]: count for row, count in actual.items() if row[0] == CLICKS.name
    } == {
        ("1", "loaded"): 2,
        ("2", "loaded"): 1,
        ("3", "unknown_reference"): 1,
        ("4", "unknown_reference"): 2,
        ("5", "null_value"): 1,
        ("6", "bad_type"): 1,
    }
    mapping_outcomes = [
        outcome
        for table, _, outcome in sorted(actual.elements(), key=str)
        if table == MAPPINGS.name
    ]
    assert mapping_outcomes == [
        "loaded",
        "duplicate",
        "unknown_reference",
        "unknown_reference",
    ]
    assert not [row for row in actual if row[0] == SENDS.name]


def test_load_fails_when_rows_reference_duplicate_user_id(spark, store, tmp_path):
    with pytest.raises(VerificationError, match=CLICKS.name):
        store.apply(
            load_checked,
            given(spark, tmp_path, {USERS: [(1,), (1,)], CLICKS: [(1, None, 1)]}),
        )
    assert not store.snapshot().tables()
