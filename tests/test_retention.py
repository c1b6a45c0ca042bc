"""Tests for user erasure, archiving and history exports. All personal data is synthetic."""

import gzip
import json
from pathlib import Path

import pytest

from latchwork.analytics import queries as analytics
from latchwork.maintenance import changes, retention
from latchwork.maintenance.queries import export_user_history
from latchwork.maintenance.scrubbing import scrub_raw_inputs
from latchwork.maintenance.user_history import (
    ENTRY_KINDS,
    summarise_histories,
    build_history_pages,
)
from latchwork.sources import erasures, tables
from latchwork.sources.exports import export_json
from latchwork.sources.ids import last_id
from latchwork.sources.store import Transaction, open_tables, read_history, read_table
from latchwork.sources.tables import (
    ARCHIVES,
    CAMPAIGNS,
    CHECKS,
    CLICKS,
    EVENT_TABLES,
    SENDS,
    USERS,
)
from latchwork.statements import load_statement
from latchwork.tracking.loads import record_checks, record_clicks
from tests.support import (
    A,
    at,
    collect_multiset,
    read_json_export,
    populate_store,
    make_df,
    run_duckdb_sql,
    collect_tuples,
    write_tables,
)


def test_erasure_covers_archive_quarantine_and_derived_tables(spark, store):
    def make_user_rows(user_id):
        email = f"u{user_id}@example.test"
        return {
            USERS: (user_id, "Name", email),
            SENDS: (user_id, A, user_id, 1, "token"),
            ARCHIVES[CHECKS]: (user_id, A, user_id, 1),
            tables.OUTBOX: (A, 1, user_id, "token"),
            tables.OPEN_SENDS: (user_id, A, user_id, 1, at("03-01")),
            tables.REJECTED_CLICKS: (
                user_id,
                f"/track-click/{A}/{user_id}",
                "x",
                None,
                None,
                at("03-01"),
                "invalid_value",
            ),
            tables.REJECTED_CHECKS: (
                user_id,
                json.dumps({"userId": user_id}),
                at("03-01"),
                "missing_parameter",
            ),
            tables.REJECTED_SIGNUPS: (
                user_id,
                "app_users",
                "insert",
                None,
                None,
                json.dumps({"email": email}),
            ),
        }

    clicks = [
        (user_id, A, user_id, at("03-01"), "10.0.0.1", "app") for user_id in (1, 2)
    ]
    populate_store(
        store,
        {CLICKS: clicks}
        | {
            table: [row, make_user_rows(2)[table]]
            for table, row in make_user_rows(1).items()
        },
    )
    for _ in range(2):
        store.apply(
            retention.erase_users,
            make_df(spark, "user_id bigint", [(2,), (2,), (None,)]),
        )
        assert collect_multiset(store.read(CLICKS)) == {
            clicks[0]: 1,
            (2, A, None, at("03-01"), None, None): 1,
        }
        for table, row in make_user_rows(1).items():
            redacted_rows = (
                [(2, "app_users", "insert")] if table == tables.REJECTED_SIGNUPS else []
            )
            assert collect_multiset(store.read(table)) == collect_multiset(
                make_df(spark, table, [row, *redacted_rows])
            ), table.name
    assert store.apply(last_id, USERS) == 2
    assert store.apply(last_id, CHECKS) == 2


def make_raw_inputs(first_id: int) -> dict:
    """Build valid and malformed pending writes, click requests and check requests for user 7001."""
    ids = range(first_id, first_id + 3)
    timestamp = at("03-01")
    payload = json.dumps({"campaign_id": A, "fcm_id": "secret"})
    targets = [
        ("lock_user_mapping", "upsert"),
        ("lock_user_mapping", "rename"),
        ("notification_logs", "insert"),
    ]
    bodies = [{"campaignId": A, "userId": 7001, "lockId": 1}, {"userId": "7001"}]
    return {
        tables.PENDING_WRITES: [
            (n, *target, 7001, 1, payload, timestamp) for n, target in zip(ids, targets)
        ],
        tables.CLICK_REQUESTS: [
            (n, f"/track-click/{c}/7001", "", "", "secret", timestamp)
            for n, c in zip(ids, [A, "x"])
        ],
        tables.CHECK_REQUESTS: [
            (n, json.dumps(body), timestamp) for n, body in zip(ids, bodies)
        ],
    }


def test_loads_do_not_reinsert_erased_users(spark, store):
    signups = [
        (
            n,
            "app_users",
            "insert",
            None,
            None,
            json.dumps({"email": "secret"}),
            at("03-01"),
        )
        for n in (1, 2)
    ]

    def run_all_loads(first_id: int) -> str:
        raw_dfs = {
            table: make_df(spark, table, rows)
            for table, rows in make_raw_inputs(first_id).items()
        }
        store.apply(
            changes.import_users, make_df(spark, tables.PENDING_WRITES, signups)
        )
        for job in (changes.upsert_mappings, changes.append_send_logs):
            store.apply(job, raw_dfs[tables.PENDING_WRITES])
        store.apply(record_clicks, raw_dfs[tables.CLICK_REQUESTS])
        store.apply(record_checks, raw_dfs[tables.CHECK_REQUESTS])
        return repr(
            [
                collect_tuples(store.read(table))
                for table in store.snapshot().tables()
                if table != tables.ERASED_USERS
            ]
        )

    populate_store(store, {USERS: [(7000,)], CAMPAIGNS: [(A,)]})
    assert run_all_loads(10).count("7001") == 10
    store.apply(
        retention.erase_users, make_df(spark, "user_id bigint", [(7001,), (7002,)])
    )
    for first_id in (10, 20):
        store_contents = run_all_loads(first_id)
        assert "7001" not in store_contents and "secret" not in store_contents

    store.apply(
        changes.import_users,
        make_df(
            spark, tables.PENDING_WRITES, [(3, "app_users", "insert", None, None, "{}")]
        ),
    )
    assert sorted(collect_tuples(store.read(USERS), "user_id")) == [(7000,), (7003,)]


def test_scrubbing_is_idempotent_and_preserves_unrelated_rows_and_erasure_requests(
    spark, store, tmp_path
):
    erasure_request = (1, "app_users", "delete", 7001)
    other_signup = (2, "app_users", "insert", None, None, '{"email": "Secret"}')
    inbox = make_raw_inputs(10)
    inbox[tables.PENDING_WRITES] += [
        erasure_request,
        other_signup,
        other_signup,
        (3, "app_users", "insert", None, None, '{"email": "secret"}'),
    ]
    populate_store(store, {USERS: [(7001, None, "secret")], CAMPAIGNS: [(A,)]})
    for _ in range(2):
        store.apply(
            scrub_raw_inputs,
            open_tables(spark, write_tables(tmp_path / "inbox", inbox)),
        )
        assert collect_multiset(store.read(tables.PENDING_WRITES)) == collect_multiset(
            make_df(
                spark,
                tables.PENDING_WRITES,
                [erasure_request, other_signup, other_signup],
            )
        )
        assert store.read(tables.SCRUBBED_ROWS).count() == 8 and collect_tuples(
            store.read(tables.ERASED_USERS)
        ) == [(7001,)]
    store.apply(
        record_clicks,
        make_df(spark, tables.CLICK_REQUESTS, inbox[tables.CLICK_REQUESTS]),
    )
    assert store.read(CLICKS).isEmpty() and store.read(tables.REJECTED_CLICKS).isEmpty()


def test_incomplete_erasure_is_not_committed(spark, store, monkeypatch):
    populate_store(store, {USERS: [(1,)]})
    monkeypatch.setattr(erasures, "without_users", lambda table, rows, erased: rows)
    with pytest.raises(retention.VerificationError):
        store.apply(retention.erase_users, store.read(USERS))
    assert store.snapshot().version == 1


def test_archiving_twice_does_not_drop_or_duplicate_rows(spark, store, odd_folder):
    store.apply(Transaction.attach, odd_folder, CAMPAIGNS, *EVENT_TABLES)
    for _ in range(2):
        store.apply(retention.archive_campaigns, at("06-01"))
    snapshot = store.snapshot()
    for table in EVENT_TABLES:
        assert snapshot.read(table).count() and snapshot.read(ARCHIVES[table]).count()
        assert collect_multiset(read_history(snapshot, table)) == collect_multiset(
            read_table(spark, odd_folder, table)
        )
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in Path(store.root).glob("*/load=*/campaign=*")
    } == {1}
    assert collect_multiset(
        analytics.list_campaigns(spark, store.root)
    ) == collect_multiset(analytics.list_campaigns(spark, odd_folder))


def test_archive_with_missing_rows_is_not_committed(store, odd_folder, monkeypatch):
    store.apply(Transaction.attach, odd_folder, CAMPAIGNS, *EVENT_TABLES)
    original_write = Transaction.write
    monkeypatch.setattr(
        Transaction,
        "write",
        lambda txn, append, replace: original_write(txn, replace=replace),
    )
    with pytest.raises(retention.VerificationError):
        store.apply(retention.archive_campaigns, at("06-01"))
    assert store.snapshot().version == 1


def test_late_check_matches_archived_send(spark, store):
    campaign = (A, "x", at("01-01"), None, 30, 1, 0, "completed")
    populate_store(
        store,
        {
            CAMPAIGNS: [campaign],
            SENDS: [(1, A, 5, 2, "t", at("01-01"))],
            CHECKS: [(70, A, 5, 2)],
        },
    )
    store.apply(retention.archive_campaigns, at("02-01"))
    request = (1, json.dumps({"campaignId": A, "userId": 5, "lockId": 2}), at("03-01"))
    store.apply(record_checks, make_df(spark, tables.CHECK_REQUESTS, [request]))
    assert collect_tuples(store.read(CHECKS)) == [(71, A, 5, 2, at("03-01"), 60)]


def test_long_histories_are_fully_exported_in_ordered_pages(
    spark, odd_folder, odd_rows, tmp_path
):
    exported_df = export_json(
        build_history_pages(open_tables(spark, odd_folder), page_entries=7),
        str(tmp_path / "out"),
    )
    assert collect_multiset(summarise_histories(exported_df)) == collect_multiset(
        run_duckdb_sql(odd_folder, load_statement("export_user_history"))
    )

    pages = read_json_export(tmp_path / "out")
    for user_id, name, *_ in odd_rows[USERS]:
        user_pages = sorted(
            (page for page in pages if page["user_id"] == user_id),
            key=lambda page: page["page"],
        )
        entries = [entry for page in user_pages for entry in page["entries"]]
        assert user_pages[0]["account"]["name"] == name
        assert all(len(page["entries"]) <= 7 for page in user_pages)
        assert [entry["entry_no"] for entry in entries] == list(
            range(1, len(entries) + 1)
        )
        assert all(
            list(entry[entry["kind"]]) == ENTRY_KINDS[entry["kind"]][0].columns
            for entry in entries
        )


def test_history_export_is_compressed_without_data_loss(spark, odd_folder, tmp_path):
    export_user_history(spark, odd_folder, str(tmp_path))
    export_json(
        build_history_pages(open_tables(spark, odd_folder)), str(tmp_path / "plain")
    )
    compressed = b"".join(
        file.read_bytes() for file in tmp_path.glob("user_history/*/part-*")
    )
    uncompressed = b"".join(
        file.read_bytes() for file in tmp_path.glob("plain/*/part-*")
    )
    assert len(compressed) < len(uncompressed) / 4
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )
