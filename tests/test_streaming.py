"""Compare streaming results with batch SQL, using out-of-order micro-batches, a restart and a replayed batch."""

import json
import random
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from latchwork import Store
from latchwork.defaults import AS_OF
from latchwork.sources import tables
from latchwork.sources.store import Transaction
from latchwork.sources.tables import CHECKS, CLICKS, RECEIPTS, SENDS
from latchwork.statements import load_statement
from latchwork.streaming import (
    follow_ups,
    metrics,
    requests,
    runner,
    sessions,
    stale_locks,
)
from latchwork.tracking.loads import CHECK_INTAKE, CLICK_INTAKE
from tests.support import (
    A,
    B,
    make_arrow_table,
    at,
    collect_multiset,
    populate_store,
    run_duckdb_sql,
    collect_tuples,
)


def make_table_reader(table):
    return lambda snapshot: snapshot.read(table)


# Maps each SQL statement name to (stream start function, input tables, result reader).
STREAMS = {
    "stream_clicks": (
        requests.start_click_recording,
        [tables.CLICK_REQUESTS],
        CLICK_INTAKE.accepted,
    ),
    "stream_checks": (
        requests.start_check_recording,
        [tables.CHECK_REQUESTS],
        CHECK_INTAKE.accepted,
    ),
    "stream_campaign_funnel": (
        metrics.start_live_funnel,
        [CLICKS, CHECKS],
        metrics.live_funnel,
    ),
    "stream_delivery_totals": (
        metrics.start_delivery_progress,
        [RECEIPTS],
        make_table_reader(tables.DELIVERY_PROGRESS),
    ),
    "stream_error_alarms": (
        metrics.start_error_alarms,
        [RECEIPTS],
        make_table_reader(tables.ERROR_ALARMS),
    ),
    "stream_hourly_activity": (
        metrics.start_hourly_activity,
        tables.EVENT_TABLES,
        make_table_reader(tables.HOURLY_ACTIVITY),
    ),
    "stream_address_bursts": (
        metrics.start_address_bursts,
        [CLICKS],
        make_table_reader(tables.ADDRESS_BURSTS),
    ),
    "stream_click_sessions": (
        sessions.start_click_sessions,
        [CLICKS],
        lambda snapshot: sessions.click_sessions(snapshot.read(tables.CLICK_SESSIONS)),
    ),
    "stream_unanswered_sends": (
        follow_ups.start_follow_ups,
        [SENDS, CHECKS],
        lambda snapshot: follow_ups.find_overdue_sends(
            snapshot.read(tables.OPEN_SENDS), AS_OF
        ),
    ),
    "stream_stale_locks": (
        partial(stale_locks.start_stale_locks, as_of=AS_OF),
        [tables.LOCK_EXPORT],
        make_table_reader(tables.STALE_LOCKS),
    ),
}


def write_input_file(input_dir: Path, table, rows) -> None:
    (input_dir / table.name).mkdir(parents=True, exist_ok=True)
    temp_file = input_dir / table.name / ".unfinished"
    pq.write_table(make_arrow_table(table, rows), temp_file)
    temp_file.rename(input_dir / table.name / f"{uuid.uuid4()}.parquet")


def read_input_streams(spark, input_dir: Path, *input_tables):
    return [
        runner.read_parquet_stream(
            spark, table, str(input_dir / table.name), files_per_batch=1
        )
        for table in input_tables
    ]


class CrashingStore(Store):
    """Store that commits a stream's second micro-batch, then fails before Spark can checkpoint it as complete."""

    def apply(self, job, *args, **kwargs):
        result = super().apply(job, *args, **kwargs)
        if any(
            name.startswith("stream:") and batch_id == 1
            for name, batch_id in self.snapshot().marks.items()
        ):
            raise OSError("lost the machine")
        return result


@pytest.fixture(scope="module")
def streamed(request, spark, odd_rows, odd_folder, tmp_path_factory):
    def run_with_restart(name, work_dir):
        start_stream, input_tables, read_result = STREAMS[name]
        shuffled_rows = {
            table: random.Random(name).sample(odd_rows[table], len(odd_rows[table]))
            for table in input_tables
        }
        store = Store(spark, str(work_dir / "store"))
        store.apply(
            Transaction.attach,
            odd_folder,
            tables.CAMPAIGNS,
            tables.USERS,
            tables.LOCKS,
            SENDS,
        )

        for table, rows in shuffled_rows.items():
            write_input_file(work_dir, table, rows[0::3])
            write_input_file(work_dir, table, rows[1::3])
        with pytest.raises(StreamingQueryException, match="lost the machine"):
            start_stream(
                CrashingStore(spark, store.root),
                *read_input_streams(spark, work_dir, *input_tables),
            ).awaitTermination()
        for table, rows in shuffled_rows.items():
            write_input_file(work_dir, table, rows[2::3])
        start_stream(
            store, *read_input_streams(spark, work_dir, *input_tables)
        ).awaitTermination()
        return read_result(store.snapshot())

    selected_streams = [
        item.callspec.params["name"]
        for item in request.session.items
        if "streamed" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_with_restart, name, tmp_path_factory.mktemp(name))
        for name in selected_streams
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_result_is_independent_of_batching_order_and_restarts(
    streamed, odd_folder, name
):
    expected = run_duckdb_sql(odd_folder, load_statement(name))
    assert collect_multiset(
        streamed[name].result(), *expected.column_names
    ) == collect_multiset(expected)


def test_late_click_merges_two_sessions(spark, store, tmp_path):
    def process_clicks(*clicks):
        write_input_file(tmp_path, CLICKS, clicks)
        sessions.start_click_sessions(
            store, *read_input_streams(spark, tmp_path, CLICKS)
        ).awaitTermination()
        return collect_tuples(
            sessions.click_sessions(store.read(tables.CLICK_SESSIONS))
        )

    assert (
        len(process_clicks((1, A, 5, at("03-01 09:00")), (2, A, 5, at("03-01 10:00"))))
        == 2
    )
    assert process_clicks((3, B, 5, at("03-01 09:30"))) == [
        (5, at("03-01 09:00"), at("03-01 10:00"), 3, 2)
    ]


def test_running_stream_reads_sends_logged_after_start(spark, store, tmp_path):
    body = json.dumps({"campaignId": A, "userId": 5, "lockId": 2})
    write_input_file(tmp_path, tables.CHECK_REQUESTS, [(1, body, at("03-02"))])
    query = requests.start_check_recording(
        store,
        *read_input_streams(spark, tmp_path, tables.CHECK_REQUESTS),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        populate_store(
            Store(spark, store.root), {SENDS: [(1, A, 5, 2, "t", at("03-01"))]}
        )
        write_input_file(
            tmp_path,
            tables.CHECK_REQUESTS,
            [(1, body, at("03-02")), (2, body, at("03-03"))],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    outcomes_df = CHECK_INTAKE.outcomes(store.snapshot(), "recorded")
    assert sorted(collect_tuples(outcomes_df, "request_id", "outcome")) == [
        (1, "notification_not_found"),
        (2, "recorded"),
    ]


def test_running_stream_reads_users_created_after_start(spark, store, tmp_path):
    def write_click_request(request_id):
        write_input_file(
            tmp_path,
            tables.CLICK_REQUESTS,
            [(request_id, f"/track-click/{A}/5", None, None, None, at("03-02"))],
        )

    populate_store(store, {tables.CAMPAIGNS: [(A,)]})
    write_click_request(1)
    query = requests.start_click_recording(
        store,
        *read_input_streams(spark, tmp_path, tables.CLICK_REQUESTS),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        populate_store(Store(spark, store.root), {tables.USERS: [(5,)]})
        write_click_request(2)
        query.processAllAvailable()
    finally:
        query.stop()
    outcomes_df = CLICK_INTAKE.outcomes(store.snapshot(), "recorded")
    assert sorted(collect_tuples(outcomes_df, "request_id", "outcome")) == [
        (1, "unknown_reference"),
        (2, "recorded"),
    ]


def test_long_running_stream_compacts_output_table(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_FROM", 3)
    monkeypatch.setattr(runner, "KEPT_FOLDERS", 1)
    for click_id in range(6):
        write_input_file(tmp_path, CLICKS, [(click_id, A, 5)])
    (clicks_df,) = read_input_streams(spark, tmp_path, CLICKS)
    runner.start_stream(
        store, "copy", clicks_df, lambda txn, batch_df: txn.append(CLICKS, batch_df)
    ).awaitTermination()
    assert len(store.snapshot().loads(CLICKS)) <= 3
    assert sorted(collect_tuples(store.read(CLICKS, [A]), "id")) == [
        (click_id,) for click_id in range(6)
    ]


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_input(
    spark, store, tmp_path
):
    store.apply(lambda txn: txn.marks.update({"stream:copy": 4}))
    write_input_file(tmp_path, CLICKS, [(1, A, 5)])
    (clicks_df,) = read_input_streams(spark, tmp_path, CLICKS)
    query = runner.start_stream(
        store, "copy", clicks_df, lambda txn, batch_df: txn.append(CLICKS, batch_df)
    )
    with pytest.raises(StreamingQueryException, match="its checkpoint is at 0"):
        query.awaitTermination()


def test_new_cutoff_rebuilds_stale_locks(spark, store, tmp_path):
    populate_store(store, {tables.LOCKS: [(1, "2024-02-20T00:00:00Z")]})
    document = json.dumps(
        {"lock_id": 2, "battery_check_timestamp": "2024-02-21T00:00:00Z"}
    )
    # The second document is intentionally malformed.
    write_input_file(
        tmp_path,
        tables.LOCK_EXPORT,
        [(7, at("03-01"), document), (8, at("03-01"), document[:9])],
    )
    for as_of, expected in [(at("03-06"), {}), (at("04-06"), {1: None, 2: 7})]:
        stale_locks.start_stale_locks(
            store, *read_input_streams(spark, tmp_path, tables.LOCK_EXPORT), as_of
        ).awaitTermination()
        assert (
            dict(collect_tuples(store.read(tables.STALE_LOCKS), "lock_id", "line_id"))
            == expected
        )
        assert collect_tuples(store.read(tables.REJECTED_DOCUMENTS)) == [
            (8, at("03-01"), document[:9], "not_an_object")
        ]
