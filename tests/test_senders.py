"""Tests for the send loop that runs inside each delivery task. All push tokens are synthetic."""

import json
from datetime import timedelta
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings, strategies

from latchwork.delivery.senders import RoundRobinSchedule, rehearsal_sender, send_lane

MESSAGES = pa.RecordBatch.from_pylist(
    [
        {
            "message_no": n,
            "batch_no": n // 4 + 1,
            "message_id": str(n),
            "payload": json.dumps({"token": "t" * (n % 5)}),
        }
        for n in range(14)
    ]
)


@given(cuts=strategies.lists(strategies.integers(0, len(MESSAGES)), max_size=8))
@settings(deadline=None, derandomize=True, database=None)
def test_preserves_batches_across_chunk_boundaries(cuts):
    sent_batches = []

    def recording_sender(batch_no, batch):
        sent_batches.append([int(message.message_id) for message in batch])
        return rehearsal_sender(fail_every=3)(batch_no, batch)

    chunks = [
        MESSAGES[start:end]
        for start, end in pairwise([0, *sorted(cuts), len(MESSAGES)])
    ]
    results = pa.Table.from_batches(
        send_lane(chunks, recording_sender, RoundRobinSchedule(0, 0, 1), timedelta())
    ).to_pydict()
    assert sent_batches == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11], [12, 13]]
    assert results["message_no"] == list(range(14))
    error_codes = {n: code for n, code in enumerate(results["error_code"]) if code}
    assert error_codes == dict.fromkeys([0, 5], "invalid_token") | dict.fromkeys(
        [8, 9, 10, 11], "batch_error"
    )
    assert results["error_text"] == [None] * 8 + ["batch 3 timed out"] * 4 + [None] * 2


def test_round_robin_staggers_lanes_and_defers_late_lanes_to_next_slot():
    schedule = RoundRobinSchedule(start=100, pause_seconds=2, lanes=4)
    assert [schedule.wait(lane, now=103) for lane in range(4)] == [5, 7, 1, 3]
