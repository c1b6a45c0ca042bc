"""Tests for campaign runs. All push tokens are synthetic."""

import json
import os
import time
import uuid
from dataclasses import replace

import pytest

from latchwork import Store
from latchwork.delivery import dispatch
from latchwork.delivery.campaigns import complete_running_campaigns, with_outbox_size
from latchwork.delivery.dispatch import Pace
from latchwork.delivery.receipts import log_deliveries
from latchwork.delivery.senders import rehearsal_sender
from latchwork.delivery.tokens import prune_dead_tokens
from latchwork.maintenance.retention import archive_campaigns, erase_users
from latchwork.plans import campaign as campaign_job
from latchwork.plans.campaign import (
    Campaign,
    prepare_campaign,
    resume_campaign,
    run_campaign,
)
from latchwork.plans.retries import retry_failed_messages
from latchwork.sources.ids import reserve_ids
from latchwork.sources.store import Transaction, read_history
from latchwork.sources.tables import (
    CAMPAIGNS,
    HOLDOUT,
    LOCKS,
    MAPPINGS,
    RECEIPTS,
    SENDS,
)
from latchwork.targeting.messages import MessageStyle
from tests.support import (
    A,
    B,
    C,
    at,
    collect_multiset,
    populate_store,
    make_df,
    collect_tuples,
)

NOW = at("03-06")
BASE_URL = "https://links.example.test/"
CAMPAIGN = Campaign(A, NOW, BASE_URL, batch_size=2)
FAST_PACE = Pace(pause_seconds=0, lanes=2)
OTHER_CAMPAIGN_ROW = (B, "battery_reminder", at("01-07"), None, 30, None, 4, "pending")

FLEET = {
    LOCKS: [
        (1, "2023-01-01T00:00:00Z"),
        (2, "2024-02-04T23:59:59.999Z"),
        (3, "2024-02-05T00:00:00.000Z"),
        (4, None),
        (5, "2024-02-04T23:00:00-05:00"),
    ],
    MAPPINGS: [
        (1, 1, 101, "t101"),
        (2, 1, 103, None),
        (3, 2, 101, "t101"),
        (4, 2, 102, "t102"),
        (5, 3, 105, "t105"),
        (6, 4, 105, "t105"),
        (7, 5, 104, ""),
        (8, 5, 106, "t106"),
    ],
}


class RecordingSenderFactory:
    """Create senders that record each call to a file, since they run in separate processes."""

    def __init__(self, folder):
        self.folder = folder

    def sender(self, failing_batch=None):
        folder = self.folder

        def send(batch_no, batch):
            call = {
                "batch_no": batch_no,
                "at": time.time(),
                "pushes": [push._asdict() for push in batch],
            }
            (folder / f"{uuid.uuid4()}.call").write_text(json.dumps(call))
            if batch_no == failing_batch:
                raise TimeoutError
            return [
                None if push.payload["token"] else "invalid_token" for push in batch
            ]

        return send

    def calls(self) -> list[dict]:
        calls = (json.loads(file.read_text()) for file in self.folder.glob("*.call"))
        return sorted(calls, key=lambda call: call["batch_no"])

    def batches(self) -> list[list[str]]:
        """Return the "user:lock" key of each message, grouped by sender call."""
        return [
            [push["message_id"].split(":", 1)[1] for push in call["pushes"]]
            for call in self.calls()
        ]


@pytest.fixture
def recorder(tmp_path):
    return RecordingSenderFactory(tmp_path)


def test_campaign_sends_full_batches_logs_successes_and_is_idempotent(store, recorder):
    populate_store(
        store,
        {
            **FLEET,
            CAMPAIGNS: [OTHER_CAMPAIGN_ROW],
            SENDS: [(50, B, 101, 1, "t101", at("01-07"), "sent")],
        },
    )
    result = run_campaign(
        store,
        replace(CAMPAIGN, campaign_id=A.upper()),
        recorder.sender(failing_batch=1),
        FAST_PACE,
    )

    assert (
        result.campaign_id,
        result.status,
        result.total_sent,
        result.total_failed,
    ) == (A, "completed", 2, 3)
    assert result.created_at <= result.completed_at
    assert recorder.batches() == [["101:1", "101:2"], ["102:2", "104:5"], ["106:5"]]
    assert collect_multiset(store.read(RECEIPTS), "error_code") == {
        ("batch_error",): 2,
        ("invalid_token",): 1,
        (None,): 2,
    }
    logged_sends = sorted(
        collect_tuples(
            store.read(SENDS, [A]), "id", "user_id", "lock_id", "fcm_id", "status"
        )
    )
    assert logged_sends == [(53, 102, 2, "t102", "sent"), (55, 106, 5, "t106", "sent")]
    assert collect_tuples(store.read(CAMPAIGNS, [B])) == [OTHER_CAMPAIGN_ROW]
    assert store.read(SENDS, [B]).count() == 1

    version = store.snapshot().version
    assert run_campaign(store, CAMPAIGN, recorder.sender(), FAST_PACE) == result
    assert (len(recorder.calls()), store.snapshot().version) == (3, version)


def test_default_settings_send_three_stale_locks_in_one_batch(store, recorder):
    locks = [(lock_id, "2023-01-01T00:00:00Z") for lock_id in (1, 2, 3)]
    populate_store(
        store,
        {
            LOCKS: locks,
            MAPPINGS: [
                (lock_id, lock_id, 100 + lock_id, f"t{lock_id}") for lock_id, _ in locks
            ],
        },
    )
    result = run_campaign(store, Campaign(A, NOW, BASE_URL), recorder.sender())
    assert (
        result.status,
        result.total_sent,
        result.total_failed,
        store.read(SENDS).count(),
    ) == ("completed", 3, 0, 3)
    assert recorder.batches() == [["101:1", "102:2", "103:3"]]


def test_prepared_campaign_sends_reviewed_outbox(store, recorder):
    populate_store(store, FLEET)
    store.apply(prepare_campaign, CAMPAIGN)
    prepared_df = with_outbox_size(store.snapshot(), A)
    assert collect_tuples(
        prepared_df, "status", "total_sent", "queued_messages", "queued_batches"
    ) == [("running", 0, 5, 3)]
    with pytest.raises(ValueError, match="exists already"):
        store.apply(prepare_campaign, CAMPAIGN)
    store.apply(complete_running_campaigns, NOW)
    assert resume_campaign(store, NOW, BASE_URL, recorder.sender(), FAST_PACE) is None

    populate_store(store, {MAPPINGS: [(9, 1, 100, "joined-later")]})
    assert (
        run_campaign(store, CAMPAIGN, recorder.sender(), FAST_PACE).status
        == "completed"
    )
    assert recorder.batches() == [["101:1", "101:2"], ["102:2", "104:5"], ["106:5"]]


def test_task_retry_reuses_message_ids_and_stores_each_message_once(
    store, recorder, tmp_path
):
    populate_store(store, FLEET)
    sender = recorder.sender()
    crash_marker = tmp_path / "crashed"

    def crash_once(batch_no, batch):
        if batch_no == 3 and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return sender(batch_no, batch)

    result = run_campaign(store, CAMPAIGN, crash_once, FAST_PACE)
    assert recorder.batches() == [
        ["101:1", "101:2"],
        ["101:1", "101:2"],
        ["102:2", "104:5"],
        ["106:5"],
    ]
    assert (result.total_sent, result.total_failed) == (4, 1)
    assert (store.read(RECEIPTS).count(), store.read(SENDS).count()) == (5, 4)


def test_sender_receives_nested_payloads_at_configured_rate(store, recorder):
    populate_store(store, FLEET)
    campaign = replace(
        CAMPAIGN, threshold_days=29, style=MessageStyle(title="Batterie prüfen")
    )
    run_campaign(store, campaign, recorder.sender(), Pace(0.3, lanes=1, wave_batches=2))
    calls = recorder.calls()
    assert len(calls) == 3
    assert all(
        later["at"] - earlier["at"] >= 0.3 for earlier, later in zip(calls, calls[1:])
    )
    payload = calls[0]["pushes"][0]["payload"]
    assert payload["notification"]["title"] == "Batterie prüfen"
    assert "29 days" in payload["notification"]["body"]
    assert payload["data"]["lock_id"] == "1"
    assert (
        payload["data"]["click_tracking_url"]
        == f"https://links.example.test/track-click/{A}/101"
    )
    assert payload["apns"] == {"payload": {"aps": {"badge": 1, "sound": "default"}}}


def test_ids_follow_outbox_order_across_waves(store):
    populate_store(store, {**FLEET, SENDS: [(50, B, 101, 1)]})
    run_campaign(store, CAMPAIGN, rehearsal_sender(), Pace(0, lanes=1, wave_batches=1))
    assert sorted(collect_tuples(store.read(SENDS, [A]), "id")) == [
        (51,),
        (52,),
        (53,),
        (55,),
    ]
    assert sorted(collect_tuples(store.read(RECEIPTS), "receipt_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


@pytest.mark.parametrize("lanes", [2, 8])
def test_rate_limit_and_wave_size_are_independent_of_parallelism(
    store, recorder, lanes
):
    locks = [(lock_id, "2023-01-01T00:00:00Z") for lock_id in range(12)]
    populate_store(
        store,
        {
            LOCKS: locks,
            MAPPINGS: [(lock_id, lock_id, lock_id, "t") for lock_id, _ in locks],
        },
    )
    run_campaign(
        store,
        replace(CAMPAIGN, batch_size=1),
        recorder.sender(),
        Pace(0.25, lanes, wave_batches=8),
    )
    call_times = sorted(call["at"] for call in recorder.calls())
    assert len(call_times) == 12 and len(store.snapshot().loads(RECEIPTS)) == 2
    assert all(
        later - earlier >= 6 * 0.25
        for earlier, later in zip(call_times, call_times[7:])
    )


def test_users_erased_mid_wave_are_excluded_from_logs_and_later_sends(
    spark, store, recorder, monkeypatch
):
    original_write = Transaction.write
    pending_erasures = [make_df(spark, "user_id bigint", [(101,), (106,)])]

    def write_with_concurrent_erasure(txn, append=None, replace=None):
        original_write(txn, append, replace)
        if RECEIPTS in (append or {}) and pending_erasures:
            Store(spark, store.root).apply(erase_users, pending_erasures.pop())

    populate_store(store, FLEET)
    monkeypatch.setattr(Transaction, "write", write_with_concurrent_erasure)
    result = run_campaign(
        store, CAMPAIGN, recorder.sender(), Pace(0, lanes=1, wave_batches=1)
    )
    assert recorder.batches() == [["101:1", "101:2"], ["102:2", "104:5"]]
    assert (result.status, result.total_sent, result.total_failed) == (
        "completed",
        1,
        1,
    )
    assert collect_multiset(store.read(RECEIPTS), "user_id") + collect_multiset(
        store.read(SENDS), "user_id"
    ) == {(102,): 2, (104,): 1}


def test_resumed_campaign_keeps_original_settings(store, recorder, monkeypatch):
    def simulate_exit(*_):
        raise SystemExit

    populate_store(store, {**FLEET, HOLDOUT: [(102, 1, 1, True)]})
    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(campaign_job, "fill_outbox", simulate_exit)
        run_campaign(
            store,
            replace(CAMPAIGN, spare_holdout=True, style=MessageStyle(title="Own")),
            recorder.sender(),
            FAST_PACE,
        )
    resume_campaign(
        store, at("03-07"), "https://other.example.test", recorder.sender(), FAST_PACE
    )
    assert recorder.batches() == [["101:1", "101:2"], ["104:5", "106:5"]]
    assert recorder.calls()[0]["pushes"][0]["payload"]["notification"]["title"] == "Own"


def test_retry_resends_transient_failures_once_with_original_campaign_payload(
    store, recorder
):
    campaigns = [
        (A, "x", NOW, None, 30, 0, 0, "running"),
        (C, "x", NOW, None, 45, 0, 0, "running"),
        OTHER_CAMPAIGN_ROW,
    ]
    failures = [
        (A, 101, 1, "unavailable"),
        (A, 102, 2, "invalid_token"),
        (B, 101, 1, "unavailable"),
    ]
    failures += [(C, 106, 5, "batch_error"), (C, 103, 1, "unavailable")]
    receipts = [
        (n, *message_key, "old", False, code, at("03-01"))
        for n, (*message_key, code) in enumerate(failures)
    ]
    populate_store(store, {**FLEET, CAMPAIGNS: campaigns, RECEIPTS: receipts})
    for _ in range(2):
        retry_failed_messages(
            store,
            NOW,
            BASE_URL,
            recorder.sender(failing_batch=2),
            FAST_PACE,
            batch_size=1,
        )

    assert recorder.batches() == [["101:1"], ["106:5"]]
    payloads = [call["pushes"][0]["payload"] for call in recorder.calls()]
    assert [
        (payload["data"]["campaign_id"], "45" in payload["notification"]["body"])
        for payload in payloads
    ] == [(A, 0), (C, 1)]
    new_receipts_df = store.read(RECEIPTS).where("fcm_id != 'old'")
    assert collect_multiset(new_receipts_df, "fcm_id", "error_text") == {
        ("t101", None): 1,
        ("t106", "TimeoutError"): 1,
    }
    assert store.read(RECEIPTS).count() == 7 and collect_tuples(
        store.read(SENDS), "campaign_id", "status"
    ) == [(A, "sent")]


def test_holdout_and_frequency_cap_suppress_messages(store, recorder):
    previous_sends = [
        (1, B, 101, 1, "t101", at("02-18")),
        (2, C, 101, 1, "t101", at("02-25")),
        (3, C, 101, 2, "t101", at("02-25")),
    ]
    populate_store(
        store,
        {
            **FLEET,
            SENDS: previous_sends,
            HOLDOUT: [(102, 1, 1, True), (106, 1, 1, False)],
        },
    )
    run_campaign(
        store,
        replace(CAMPAIGN, frequency_cap=2, spare_holdout=True),
        recorder.sender(),
        FAST_PACE,
    )
    assert recorder.batches() == [["101:2", "104:5"], ["106:5"]]


def test_batch_fails_when_sender_returns_too_few_results(store):
    populate_store(store, FLEET)
    result = run_campaign(store, CAMPAIGN, lambda batch_no, batch: [None], FAST_PACE)
    assert (result.total_sent, result.total_failed) == (1, 4)


def test_empty_audience_completes_with_zero_totals(store, recorder):
    result = run_campaign(store, CAMPAIGN, recorder.sender(), FAST_PACE)
    assert (
        result.status,
        result.total_sent,
        result.total_failed,
        recorder.calls(),
    ) == ("completed", 0, 0, [])


def test_campaign_is_marked_running_before_dispatch(store, monkeypatch):
    observed_rows = []
    columns = "status", "total_sent", "total_failed", "completed_at"
    monkeypatch.setattr(
        campaign_job,
        "send_outbox",
        lambda *_: observed_rows.extend(
            collect_tuples(store.read(CAMPAIGNS), *columns)
        ),
    )
    run_campaign(store, CAMPAIGN, rehearsal_sender(), FAST_PACE)
    assert observed_rows == [("running", 0, 0, None)]


def test_storage_error_marks_campaign_failed_and_rerun_sends_no_duplicates(
    store, recorder, monkeypatch
):
    populate_store(store, FLEET)
    sequential_config = Pace(0, lanes=1, wave_batches=1)

    def fail_to_record_second_wave(*args):
        if len(recorder.calls()) == 2:
            raise OSError("storage is gone")
        return reserve_ids(*args)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="storage"):
        patched.setattr(dispatch, "reserve_ids", fail_to_record_second_wave)
        run_campaign(store, CAMPAIGN, recorder.sender(), sequential_config)
    assert collect_tuples(
        store.read(CAMPAIGNS), "status", "total_sent", "total_failed"
    ) == [("failed", 2, 0)]

    store.apply(archive_campaigns, at("06-01"))
    populate_store(store, {MAPPINGS: [(9, 1, 100, "joined-later")]})
    result = run_campaign(
        store,
        replace(CAMPAIGN, run_time=at("03-09")),
        recorder.sender(),
        sequential_config,
    )
    assert (
        result.status,
        result.total_sent,
        result.total_failed,
        result.created_at.day,
    ) == ("completed", 4, 1, 6)
    assert recorder.batches() == [["101:1", "101:2"], ["102:2", "104:5"], ["106:5"]]
    sends_df = read_history(store.snapshot(), SENDS)
    assert len(collect_multiset(sends_df, "id")) == sends_df.count() == 4


def test_resume_sends_only_remaining_messages_and_backfills_send_log(store, recorder):
    older_campaign_row = (C, "battery_reminder", at("03-01"), None, 30, 0, 0, "running")
    populate_store(
        store,
        {
            **FLEET,
            CAMPAIGNS: [
                (A, "battery_reminder", NOW, None, 30, 0, 0, "running"),
                older_campaign_row,
            ],
            SENDS: [(1, A, 101, 1, "t101", NOW, "sent")],
            RECEIPTS: [
                (1, A, 101, 2, "t101", True, None, NOW),
                (2, A, 102, 2, "t102", False, "unavailable", NOW),
            ]
            * 2,
        },
    )
    result = resume_campaign(store, at("04-20"), BASE_URL, recorder.sender(), FAST_PACE)
    assert (
        result.campaign_id,
        result.status,
        result.total_sent,
        result.total_failed,
    ) == (A, "completed", 3, 2)
    assert collect_multiset(store.read(SENDS), "user_id", "lock_id") == {
        (101, 1): 1,
        (101, 2): 1,
        (106, 5): 1,
    }
    assert len(collect_multiset(store.read(RECEIPTS), "receipt_id")) == 4
    assert collect_tuples(store.read(CAMPAIGNS, [C])) == [older_campaign_row]

    resume_campaign(
        store, at("04-21"), BASE_URL, recorder.sender(), FAST_PACE, campaign_id=A
    )
    assert recorder.batches() == [["104:5", "106:5"]]


def test_resume_without_resumable_campaign(store):
    populate_store(
        store,
        {
            CAMPAIGNS: [
                OTHER_CAMPAIGN_ROW,
                (A, "battery_reminder", None, None, 30, 0, 0, "running"),
            ]
        },
    )
    assert resume_campaign(store, NOW, BASE_URL, rehearsal_sender()) is None
    with pytest.raises(ValueError, match="no creation time"):
        resume_campaign(store, NOW, BASE_URL, rehearsal_sender(), campaign_id=A)


def test_rejects_invalid_settings(store):
    for invalid_settings in (
        {"batch_size": 0},
        {"threshold_days": -1},
        {"campaign_id": "weekly"},
    ):
        with pytest.raises(ValueError):
            run_campaign(
                store, replace(CAMPAIGN, **invalid_settings), rehearsal_sender()
            )
    with pytest.raises(ValueError):
        Pace(lanes=0)
    assert store.snapshot().version == 0


def test_reconciliation_from_receipts_is_idempotent(store):
    receipts = [
        (1, A, 101, 1, "t101", False, "unavailable", NOW),
        (2, A, 101, 1, "t101", True, None, None),
    ]
    running_campaign_row = (A, "x", NOW, None, 30, 0, 0, "running")
    populate_store(
        store,
        {
            CAMPAIGNS: [running_campaign_row, OTHER_CAMPAIGN_ROW],
            RECEIPTS: receipts,
            SENDS: [(8, B, 1, 1)],
        },
    )
    for day in ("03-07", "03-08"):
        store.apply(log_deliveries)
        store.apply(complete_running_campaigns, at(day))
        assert sorted(collect_tuples(store.read(SENDS), "id", "campaign_id")) == [
            (8, B),
            (9, A),
        ]
        assert collect_multiset(store.read(CAMPAIGNS)) == {
            (A, "x", NOW, at("03-07"), 30, 1, 0, "completed"): 1,
            OTHER_CAMPAIGN_ROW: 1,
        }


def test_pruning_clears_dead_tokens_and_preserves_other_rows(store):
    receipts = [
        (1, A, 101, 1, "t101", False, "unregistered_token", at("03-01")),
        (2, A, 101, 2, "t101", False, "unavailable", at("03-02")),
        (3, A, 102, 2, "t102", False, "invalid_token", at("03-01")),
        (4, B, 102, 2, "t102", True, None, at("03-02")),
    ]
    populate_store(store, {**FLEET, RECEIPTS: receipts})
    store.apply(prune_dead_tokens, NOW)
    expected = [
        (row[0], None, NOW) if row[3] == "t101" else (row[0], row[3], None)
        for row in FLEET[MAPPINGS]
    ]
    assert (
        sorted(
            collect_tuples(store.read(MAPPINGS), "mapping_id", "fcm_id", "updated_at")
        )
        == expected
    )
