"""Dispatch a stored outbox from parallel Spark tasks."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, pmod

from latchwork.defaults import PAUSE_SECONDS
from latchwork.delivery.senders import Sender, RoundRobinSchedule, send_lane
from latchwork.functions.instants import to_utc
from latchwork.operators.joins import anti_join, semi_join
from latchwork.sources.exports import VersionedFolder
from latchwork.sources.ids import reserve_ids
from latchwork.sources.scratch import materialize, scratch_scope
from latchwork.sources.store import Snapshot, Store, Transaction
from latchwork.sources.tables import MESSAGE_KEY, OUTBOX, RECEIPTS, SENDS

log = logging.getLogger(__name__)

# Responses contain no personal data. The user and token are joined from the current outbox when they are recorded.
_RESPONSE_SCHEMA = (
    "message_no bigint, error_code string, error_text string, sent_at timestamp"
)


@dataclass(frozen=True)
class Pace:
    """Rate limit settings for sending, all independent of cluster size.

    Attributes:
        pause_seconds: Interval between consecutive batches, across all lanes. The total rate is therefore at most
            `batch size / pause_seconds` messages per second.
        lanes: Number of tasks that send in round-robin order, so that a slow call does not block the next batch. More
            lanes do not raise the rate limit; with fewer cores than lanes the limit is not reached.
        wave_batches: Total number of batches sent before their receipts are committed. A lost executor or a crash can
            only resend messages of the wave in progress.
    """

    pause_seconds: float = PAUSE_SECONDS
    lanes: int = 8
    wave_batches: int = 1000

    def __post_init__(self) -> None:
        if self.pause_seconds < 0 or self.wave_batches < 1 or self.lanes < 1:
            raise ValueError(f"impossible pace: {self}")


@dataclass(frozen=True)
class Clock:
    """A wall clock with an offset, so that a run can use any as-of date."""

    offset: timedelta = timedelta()

    @classmethod
    def starting_at(cls, start_time: datetime) -> "Clock":
        return cls(to_utc(start_time) - datetime.now(UTC))

    def now(self) -> datetime:
        return datetime.now(UTC) + self.offset


@dataclass(frozen=True)
class DispatchJob:
    """A resumable job that sends a stored outbox once, in checkpointed groups of batches (waves).

    Attributes:
        name: Identifies the job across restarts and names its response folder.
        outbox: Reads the job's numbered and batched messages from a store snapshot.
    """

    name: str
    outbox: Callable[[Snapshot], DataFrame]

    def progress(self, state: Snapshot) -> tuple[int, int]:
        """Return the number of recorded waves and the last recorded message number."""
        return tuple(state.marks.get(f"sent:{self.name}", (0, 0)))

    def answers(self, state: Store | Snapshot) -> VersionedFolder:
        """Return the response folder, which has one version per sent wave, whether or not it is recorded yet."""
        return VersionedFolder(
            state.spark, f"{state.root}/_answers/{quote(self.name, safe='')}"
        )

    def record_wave(self, change: Transaction) -> None:
        """Append the receipts and send log rows of the last sent wave, unless it is already recorded.

        Every message consumes one id in each table, so ids follow outbox order regardless of wave boundaries.
        """
        response_folder = self.answers(change)
        if response_folder.number <= self.progress(change)[0]:
            return
        responses = change.spark.read.schema(_RESPONSE_SCHEMA).parquet(
            response_folder.current
        )
        first_message_no, last_message_no = responses.agg(
            F.min("message_no"), F.max("message_no")
        ).first()
        change.marks[f"sent:{self.name}"] = [
            response_folder.number,
            last_message_no or self.progress(change)[1],
        ]
        if first_message_no is None:
            return
        id_columns = {
            table.id_column: col("message_no")
            - first_message_no
            + reserve_ids(change, table, last_message_no - first_message_no + 1)
            for table in (RECEIPTS, SENDS)
        }
        receipts = (
            self.outbox(change)
            .where(col("message_no").between(first_message_no, last_message_no))
            .join(responses, "message_no")
        )
        receipts = receipts.withColumns(
            {**id_columns, "success": isnull("error_code"), "status": lit("sent")}
        )
        change.write(append={RECEIPTS: receipts, SENDS: receipts.where("success")})


def send_outbox(
    store: Store,
    campaign_id: str,
    sender: Sender,
    rate_limit: Pace = Pace(),
    clock: Clock = Clock(),
) -> None:
    """Send the campaign's outbox messages that have no receipt, committing receipts and log rows after each wave."""
    job = DispatchJob(
        f"campaign-{campaign_id}", lambda state: state.read(OUTBOX, [campaign_id])
    )
    run_dispatch_job(
        store,
        job,
        sender,
        rate_limit,
        clock,
        skipped=store.read(RECEIPTS, [campaign_id]).select(*MESSAGE_KEY),
    )


def run_dispatch_job(
    store: Store,
    job: DispatchJob,
    sender: Sender,
    rate_limit: Pace,
    clock: Clock,
    skipped: DataFrame | None = None,
) -> None:
    """Send the remaining messages of `job`, excluding `skipped`. A wave whose responses were saved is never resent."""
    if store.spark.conf.get("spark.speculation", "false").lower() == "true":
        log.warning(
            "spark.speculation is on, so a slow task's messages may be handed to the sender twice"
        )
    store.apply(job.record_wave)
    state = store.snapshot()
    is_unsent = col("message_no") > job.progress(state)[1]
    unsent = job.outbox(state).where(is_unsent)
    first_batch, last_batch = unsent.agg(F.min("batch_no"), F.max("batch_no")).first()
    if first_batch is None:
        return
    wave_starts = range(first_batch, last_batch + 1, rate_limit.wave_batches)

    with scratch_scope():
        if skipped is not None and len(wave_starts) > 1:
            # After a restart nearly all receipts belong to completed waves. Filter them once to avoid rescanning them.
            skipped = materialize(semi_join(skipped, unsent, MESSAGE_KEY))
        for wave_no, start_batch in enumerate(wave_starts, start=1):
            if start_batch > first_batch:
                time.sleep(rate_limit.pause_seconds)
            # Re-read the outbox to exclude users erased in the meantime. It is sorted, so the scan skips other waves.
            end_batch = min(start_batch + rate_limit.wave_batches - 1, last_batch)
            messages = job.outbox(store.snapshot()).where(
                is_unsent & col("batch_no").between(start_batch, end_batch)
            )
            schedule = RoundRobinSchedule(
                time.time(),
                rate_limit.pause_seconds,
                min(rate_limit.lanes, end_batch - start_batch + 1),
            )
            lanes = _partition_by_lane(
                (
                    messages
                    if skipped is None
                    else anti_join(messages, skipped, MESSAGE_KEY)
                ),
                schedule.lanes,
            )
            send_partition = partial(
                send_lane, sender=sender, turns=schedule, clock_offset=clock.offset
            )
            # The sending tasks write their responses directly, so a downstream failure cannot cause them to rerun.
            job.answers(store).publish(
                lanes.mapInArrow(send_partition, _RESPONSE_SCHEMA).write.parquet
            )
            store.apply(job.record_wave)
            log.info(
                "%s: wave %d of %d is sent and recorded",
                job.name,
                wave_no,
                len(wave_starts),
            )


def _partition_by_lane(messages: DataFrame, lanes: int) -> DataFrame:
    """Distribute whole batches round-robin across `lanes` partitions, in the format that `send_lane` expects."""
    message_id = concat_ws(":", *MESSAGE_KEY).alias("message_id")
    return (
        messages.repartitionById(lanes, pmod("batch_no", lit(lanes)).cast("int"))
        .sortWithinPartitions("message_no")
        .select("message_no", "batch_no", message_id, "payload")
    )
