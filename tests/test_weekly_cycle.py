import json

import pytest

from latchwork.delivery.dispatch import Pace
from latchwork.delivery.senders import rehearsal_sender
from latchwork.plans import queries, weekly_cycle
from latchwork.plans.campaign import Campaign
from latchwork.sources import tables
from latchwork.sources.store import TableFolder
from latchwork.statements import load_statement
from tests.support import (
    A,
    at,
    populate_store,
    run_duckdb_sql,
    collect_tuples,
    write_tables,
)


def test_stages_consume_upstream_output_and_restart_skips_completed_stages(
    spark, store, tmp_path, monkeypatch
):
    def make_export_row(line_id, lock_id, checked_at):
        return (
            line_id,
            at("03-05"),
            json.dumps({"lock_id": lock_id, "battery_check_timestamp": checked_at}),
        )

    populate_store(
        store,
        {
            tables.USERS: [(5,), (6,)],
            tables.LOCKS: [(1, "2023")],
            tables.MAPPINGS: [(1, 1, 5, "t5")],
        },
    )
    weekly_inputs = {
        tables.LOCK_EXPORT: [
            make_export_row(1, 1, "2024-03-04T00:00:00Z"),
            make_export_row(2, 2, "2023-01-01T00:00:00Z"),
        ],
        tables.PENDING_WRITES: [
            (1, "lock_user_mapping", "upsert", 6, 2, '{"fcm_id":"t6"}', at("03-05"))
        ],
        tables.CLICK_REQUESTS: [
            (1, f"/track-click/{A}/6", None, None, None, at("03-07"))
        ],
        tables.CHECK_REQUESTS: [
            (
                1,
                json.dumps({"campaignId": A, "userId": 6, "lockId": 2}),
                at("03-08 12:00"),
            )
        ],
    }
    inbox = TableFolder(spark, write_tables(tmp_path / "inbox", weekly_inputs))

    def run_cycle():
        campaign = Campaign(A, at("03-06"), "https://links.example.test")
        return weekly_cycle.run_weekly_cycle(
            store, inbox, campaign, rehearsal_sender(), str(tmp_path / "out"), Pace(0)
        )

    def failing_stage(*_):
        raise OSError("stage must not run")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(weekly_cycle, "record_checks", failing_stage)
        run_cycle()
    for completed_stage in ("merge_lock_export", "upsert_mappings", "record_clicks"):
        monkeypatch.setattr(weekly_cycle, completed_stage, failing_stage)
    report = run_cycle()

    assert collect_tuples(store.read(tables.SENDS), "user_id", "lock_id", "fcm_id") == [
        (6, 2, "t6")
    ]
    summary = {
        row[:2]: row[2]
        for row in collect_tuples(
            weekly_cycle.summarise_cycle(store.snapshot(), A, report)
        )
    }
    expected = {
        ("locks", "smart_locks"): 2,
        ("campaign", "total_sent"): 1,
        ("clicks", "recorded_click_requests"): 1,
        ("report", "overview.conversion"): 100,
        ("report", "response.avg_days"): 2,
    }
    assert summary.items() >= expected.items()


def test_weekly_cycle_matches_reference_sql_on_edge_case_data(spark, odd_folder):
    def count_rows(sql):
        return run_duckdb_sql(odd_folder, sql).num_rows

    audience_sql = f"""
        FROM ({load_statement("upsert_mappings")}) JOIN ({load_statement("merge_lock_export")}) USING (lock_id)
        WHERE battery_check_timestamp < '2024-02-05T00:00:00.000Z'"""
    expected = {
        ("locks", tables.LOCKS.name): count_rows(load_statement("merge_lock_export")),
        ("mappings", tables.MAPPINGS.name): count_rows(
            load_statement("upsert_mappings")
        ),
        ("campaign", "total_sent"): count_rows(f"{audience_sql} AND fcm_id <> ''"),
        ("campaign", "total_failed"): count_rows(f"{audience_sql} AND fcm_id = ''"),
        ("clicks", tables.RECORDED_CLICKS.name): count_rows(
            load_statement("accepted_clicks")
        ),
        ("report", "response.responses"): count_rows(load_statement("record_checks")),
    }
    summary = {
        row[:2]: row[2]
        for row in collect_tuples(queries.weekly_cycle(spark, odd_folder))
    }
    assert summary.items() >= expected.items()
