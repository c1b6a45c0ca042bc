"""Push service interface and the batch send loop that runs inside a Spark task."""

import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime, timedelta
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ERROR = "batch_error"
INVALID_TOKEN = "invalid_token"
UNREGISTERED_TOKEN = "unregistered_token"
# Errors for which retrying the same message may succeed.
TRANSIENT_ERRORS = ("unavailable", "rate_exceeded", BATCH_ERROR)


class PushMessage(NamedTuple):
    """A push message. `message_id` is stable across retries, so the push service can deduplicate on it."""

    message_id: str
    payload: dict


# Takes a batch number and its messages. Returns one result per message, in order: None if accepted, else an error code.
Sender = Callable[[int, Sequence[PushMessage]], Sequence[str | None]]


def rehearsal_sender(fail_every: int | None = None) -> Sender:
    """Return a dry-run sender that rejects empty tokens and optionally fails every `fail_every`th batch."""

    def send(batch_no: int, batch: Sequence[PushMessage]) -> list[str | None]:
        if fail_every and batch_no % fail_every == 0:
            raise TimeoutError(f"batch {batch_no} timed out")
        return [
            None if message.payload["token"] else INVALID_TOKEN for message in batch
        ]

    return send


class RoundRobinSchedule(NamedTuple):
    """A rate limit shared across lanes. From `start`, slots of `pause_seconds` are assigned to lanes in rotation."""

    start: float
    pause_seconds: float
    lanes: int

    def wait(self, lane: int, now: float) -> float:
        """Return the seconds from `now` until the lane's next slot. Missed slots are skipped."""
        cycle_seconds = self.lanes * self.pause_seconds
        return (
            (self.start + lane * self.pause_seconds - now) % cycle_seconds
            if cycle_seconds
            else 0.0
        )


def send_lane(
    chunks: Iterable[pa.RecordBatch],
    sender: Sender,
    turns: RoundRobinSchedule,
    clock_offset: timedelta,
) -> Iterator[pa.RecordBatch]:
    """Send a task's messages, one complete batch per sender call and time slot. Input must be sorted by batch.

    Output rows replace `batch_no`, `message_id` and `payload` with `error_code`, `error_text` and `sent_at`. If the
    sender raises or returns the wrong number of results, the whole batch fails and sending continues with the next.
    """
    min_delay = 0.0
    for batch_no, batch in _iter_complete_batches(chunks):
        time.sleep(max(turns.wait(batch_no % turns.lanes, time.time()), min_delay))
        min_delay = turns.pause_seconds
        sent_at = pa.scalar(datetime.now(UTC) + clock_offset, pa.timestamp("us", "UTC"))
        try:
            error_codes, error_text = _send_batch(sender, batch_no, batch), None
        except Exception as error:
            error_codes, error_text = (
                pa.repeat(BATCH_ERROR, len(batch)),
                str(error) or type(error).__name__,
            )
        results = batch.drop_columns(
            ["batch_no", "message_id", "payload"]
        ).append_column("error_code", error_codes)
        results = results.append_column(
            "error_text", pa.repeat(pa.scalar(error_text, pa.string()), len(batch))
        )
        yield from results.append_column(
            "sent_at", pa.repeat(sent_at, len(batch))
        ).to_batches()


def _iter_complete_batches(
    chunks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Regroup Spark's Arrow chunks into one table per `batch_no`, merging batches that span chunk boundaries."""
    runs = (
        chunk.slice(start, end - start)
        for chunk in chunks
        for start, end in pairwise(
            [0, *pc.run_end_encode(chunk["batch_no"]).run_ends.to_pylist()]
        )
    )
    for batch_no, parts in groupby(runs, key=lambda run: run["batch_no"][0].as_py()):
        yield batch_no, pa.Table.from_batches(parts)


def _send_batch(sender: Sender, batch_no: int, batch: pa.Table) -> pa.Array:
    messages = list(
        map(
            PushMessage,
            batch["message_id"].to_pylist(),
            map(json.loads, batch["payload"].to_pylist()),
        )
    )
    error_codes = pa.array(sender(batch_no, messages), pa.string())
    if len(error_codes) != len(messages):
        raise ValueError(
            f"the sender answered {len(error_codes)} of {len(messages)} messages"
        )
    return error_codes
