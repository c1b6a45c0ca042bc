"""Tests for ingesting requests, lock documents and queued writes. All requests, tokens and emails are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from latchwork.maintenance import activity, changes
from latchwork.sources import tables
from latchwork.sources.store import read_table, create_scratch_store
from latchwork.sources.tables import (
    CHECK_REQUESTS,
    CHECKS,
    CLICK_REQUESTS,
    CLICKS,
    LOCK_EXPORT,
    MAPPINGS,
    SENDS,
    PENDING_WRITES,
)
from latchwork.tracking import loads
from tests.support import (
    A,
    B,
    at,
    collect_multiset,
    populate_store,
    make_df,
    get_physical_plan,
    settings,
    collect_tuples,
)


def make_check_request(request_id, campaign_id, user_id, lock_id, received_at):
    return (
        request_id,
        json.dumps({"campaignId": campaign_id, "userId": user_id, "lockId": lock_id}),
        at(received_at),
    )


def collect_store_contents(store) -> dict:
    snapshot = store.snapshot()
    return {
        table.name: collect_multiset(snapshot.read(table))
        for table in snapshot.tables()
    }


@pytest.mark.parametrize(
    ("job", "raw", "quarantine"),
    [
        (loads.record_clicks, CLICK_REQUESTS, tables.REJECTED_CLICKS),
        (loads.record_checks, CHECK_REQUESTS, tables.REJECTED_CHECKS),
        (changes.merge_lock_export, LOCK_EXPORT, tables.REJECTED_DOCUMENTS),
        (changes.upsert_mappings, PENDING_WRITES, tables.REJECTED_MAPPING_WRITES),
        (changes.import_users, PENDING_WRITES, tables.REJECTED_SIGNUPS),
        (changes.conform_send_logs, PENDING_WRITES, tables.REJECTED_SENDS),
        (changes.append_send_logs, PENDING_WRITES, tables.REJECTED_SENDS),
    ],
)
def test_load_quarantines_raw_rows_once_and_is_idempotent(
    spark, odd_folder, odd_rows, job, raw, quarantine
):
    store = create_scratch_store(
        spark, odd_folder, tables.LOCKS, *tables.RELATIONAL_TABLES
    )
    store.apply(job, read_table(spark, odd_folder, raw))
    after_first_run = collect_store_contents(store)
    assert set(after_first_run[quarantine.name].values()) == {1}
    assert all(
        row[:-1] in odd_rows[raw] and row[-1]
        for row in after_first_run[quarantine.name]
    )

    store.apply(job, read_table(spark, odd_folder, raw))
    assert collect_store_contents(store) == after_first_run


def test_clicks_are_appended_after_existing_ids(spark, store):
    populate_store(
        store, {tables.CAMPAIGNS: [(A,)], tables.USERS: [(12,)], CLICKS: [(40, A, 12)]}
    )
    requests = [
        (
            1,
            f"/Track-Click/{A.upper()}/12abc/?next=/x",
            "",
            "::ffff:10.0.0.1",
            "app",
            at("03-01"),
        ),
        (2, f"/track-click/{A}/12", None, "", None, at("03-01")),
        (
            3,
            f"/track-click/{A}/12",
            "10.0.0.1, 10.0.0.2",
            "10.0.0.3",
            None,
            at("03-01"),
        ),
        (4, f"/track-click/{A}/abc", None, None, None, at("03-01")),
        (5, f"/track-click/{A}/13", None, None, None, at("03-01")),
        (6, f"/track-click/{B}/12", None, None, None, at("03-01")),
    ]
    store.apply(loads.record_clicks, make_df(spark, CLICK_REQUESTS, requests * 2))
    assert sorted(collect_tuples(store.read(CLICKS))) == [
        (40, A, 12, None, None, None),
        (41, A, 12, at("03-01"), "::ffff:10.0.0.1", "app"),
        (42, A, 12, at("03-01"), None, None),
    ]
    reasons = dict(
        collect_tuples(
            store.read(tables.REJECTED_CLICKS), "request_id", "reject_reason"
        )
    )
    assert reasons == {
        3: "invalid_value",
        4: "invalid_value",
        5: "unknown_reference",
        6: "unknown_reference",
    }


def test_check_delay_is_whole_days_since_latest_prior_send(spark, store):
    sends = [
        (1, A, 5, 2, "t", at("02-26 09:00")),
        (2, A, 5, 2, "t", at("02-28 09:00")),
        (3, A, 5, 3, "t"),
    ]
    populate_store(store, {SENDS: sends})
    requests = [
        make_check_request(1, A, 5, 2, "02-26 09:00"),
        make_check_request(2, A, "5", 2, "02-27 08:59:59"),
        make_check_request(3, A, 5, 2, "02-28 08:59:59"),
        make_check_request(4, A.upper(), 5, 2, "03-07 09:00"),
        make_check_request(5, A, 5, 2, "02-26 08:59:59"),
        make_check_request(6, A, 5, 3, "03-01"),
        make_check_request(7, A, 0, 2, "03-01"),
        make_check_request(8, A, "0", 2, "03-01"),
        make_check_request(9, A, 5.5, 2, "03-01"),
    ]
    store.apply(loads.record_checks, make_df(spark, CHECK_REQUESTS, requests))
    outcomes_df = loads.CHECK_INTAKE.outcomes(store.snapshot(), "recorded").orderBy(
        "request_id"
    )
    assert collect_tuples(outcomes_df, "outcome", "days_after_notification") == [
        ("recorded", 0),
        ("recorded", 0),
        ("recorded", 1),
        ("recorded", 8),
        ("notification_not_found", None),
        ("notification_not_found", None),
        ("missing_parameter", None),
        ("notification_not_found", None),
        ("invalid_value", None),
    ]


def test_replay_recovers_check_once_and_keeps_others_quarantined(spark, store):
    receipts = [
        (1, A, 5, 2, "t", True, None, at("02-26")),
        (2, A, 6, 2, "t", False, None, at("02-26")),
    ]
    populate_store(store, {tables.RECEIPTS: receipts})
    requests = [
        make_check_request(1, A, 5, 2, "02-28"),
        make_check_request(2, A, 6, 2, "02-28"),
        (3, "{", at("02-28")),
    ]
    for _ in range(2):
        store.apply(loads.record_checks, make_df(spark, CHECK_REQUESTS, requests))
        store.apply(loads.replay_rejected_checks)
        assert collect_tuples(store.read(CHECKS)) == [(1, A, 5, 2, at("02-28"), 2)]
        assert collect_multiset(store.read(tables.REJECTED_CHECKS), "request_id") == {
            (2,): 1,
            (3,): 1,
        }


def test_late_arriving_export_does_not_overwrite_newer_document(spark, store):
    for line_number, exported_at, value in [
        (2, "03-02", "newer"),
        (9, "03-01", "older"),
    ]:
        document = json.dumps({"lock_id": 1, "battery_check_timestamp": value})
        store.apply(
            changes.merge_lock_export,
            make_df(spark, LOCK_EXPORT, [(line_number, at(exported_at), document)]),
        )
    assert collect_tuples(
        store.read(tables.LOCKS), "lock_id", "battery_check_timestamp"
    ) == [(1, "newer")]


def test_late_arriving_upsert_does_not_undo_newer_delete(spark, store):
    populate_store(store, {tables.USERS: [(1,)], MAPPINGS: [(30, 5, 1, "old")]})

    def apply_write(write_id, operation, queued_at):
        write = (
            write_id,
            MAPPINGS.name,
            operation,
            1,
            5,
            '{"fcm_id":"new"}',
            at(queued_at),
        )
        store.apply(changes.upsert_mappings, make_df(spark, PENDING_WRITES, [write]))
        return collect_tuples(store.read(MAPPINGS))

    assert apply_write(1, "delete", "03-02") == []
    assert apply_write(2, "upsert", "03-01") == []
    assert apply_write(3, "upsert", "03-03") == [
        (31, 5, 1, "new", at("03-03"), at("03-03"))
    ]


def test_emails_stay_unique_across_imports(spark, store):
    populate_store(store, {tables.USERS: [(10,)]})
    for write_id, email in enumerate(
        ["a@example.test", "a@example.test", "A@example.test"]
    ):
        write = (
            write_id,
            "app_users",
            "insert",
            None,
            None,
            json.dumps({"email": email}),
            at("03-01"),
        )
        store.apply(changes.import_users, make_df(spark, PENDING_WRITES, [write]))
    users = dict(collect_tuples(store.read(tables.USERS), "user_id", "email"))
    assert users == {10: None, 11: "a@example.test", 12: "A@example.test"}


def test_partitions_are_pruned_despite_unknown_campaign_ids_and_outcomes_skip_older_rows(
    spark, store
):
    sends = [
        (user, campaign, user, 1, "t", at("03-01"))
        for user in (5, 3, 4)
        for campaign in (A, B)
    ]
    populate_store(store, {SENDS: sends, CHECKS: [(70, B, 5, 1)]})
    (file_a,), (file_b,) = (
        Path(store.root).glob(f"{SENDS.name}/*/campaign={campaign}/*.parquet")
        for campaign in (A, B)
    )
    assert pq.ParquetFile(file_a).read()["user_id"].to_pylist() == [3, 4, 5]
    file_b.write_bytes(b"deliberately corrupted, so that opening it fails the load")

    unknown_requests = [
        make_check_request(n, f"{n:08x}{A[8:]}", 5, 1, "03-02") for n in range(1000)
    ]
    requests = [
        *unknown_requests,
        make_check_request(1000, A, 5, 1, "03-02"),
        make_check_request(1001, B, 0, 1, "03-02"),
    ]
    store.apply(loads.record_checks, make_df(spark, CHECK_REQUESTS, requests))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        accepted_df = loads.CHECK_INTAKE.accepted(store.snapshot())
        assert "GreaterThanOrEqual(id,71)" in get_physical_plan(accepted_df)
    assert collect_tuples(accepted_df, "request_id", "id") == [(1000, 71)]


def test_lookup_pushes_down_id_filters_to_sorted_files(spark, store):
    populate_store(
        store,
        {
            SENDS: [(n, A, n % 7, n % 5) for n in range(35)],
            CLICKS: [(1, None, 3)],
            MAPPINGS: [(1, 4, 3)],
        },
    )
    store.apply(activity.index_activity)
    for file in Path(store.root).glob("activity_by_lock/*/*.parquet"):
        lock_ids = pq.ParquetFile(file).read()["lock_id"].to_pylist()
        assert lock_ids == sorted(lock_ids)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        result_df = activity.look_up(store.snapshot(), [3, 3, 99], [4, 99])
        assert "PushedFilters: [In(user_id" in get_physical_plan(
            result_df
        ) and "PushedFilters: [In(lock_id" in get_physical_plan(result_df)
    assert collect_multiset(result_df, "lookup_by") == {
        ("user",): 5 + 1 + 1,
        ("lock",): 7 + 1,
    }
    assert activity.look_up(store.snapshot(), [99]).isEmpty()
