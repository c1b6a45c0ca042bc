"""Maintain the stale locks table incrementally from changed documents, without rescanning the fleet."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from latchwork.defaults import THRESHOLD_DAYS
from latchwork.functions.evaluation import all_not_null
from latchwork.sources.intake import unseen
from latchwork.sources.layout import TOMBSTONE_COLUMN
from latchwork.sources.lock_documents import parse_lock_documents
from latchwork.sources.store import Store, Transaction
from latchwork.sources.tables import LOCKS, REJECTED_DOCUMENTS, STALE_LOCKS
from latchwork.streaming.runner import start_stream
from latchwork.targeting.selection import is_stale, stale_cutoff, stale_locks

_SEED_MARKER = "stale_locks_seed"


def start_stale_locks(
    store: Store,
    export: DataFrame,
    as_of: datetime,
    threshold_days: int = THRESHOLD_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Track the locks that are stale at `as_of`, such as the next campaign's date, and quarantine invalid documents.

    The table is seeded from the store's locks table, then updated with each lock's latest document. Changing the
    cutoff reseeds the table and restarts the stream from scratch.
    """

    def process_batch(change: Transaction, documents: DataFrame) -> None:
        is_stale_lock = coalesce(is_stale(as_of, threshold_days), lit(False))
        valid = documents.where(isnull("reject_reason")).withColumn(
            TOMBSTONE_COLUMN, ~is_stale_lock
        )
        invalid = unseen(
            change,
            documents.where(all_not_null("reject_reason")),
            "line_id",
            REJECTED_DOCUMENTS,
        )
        change.write(append={STALE_LOCKS: valid, REJECTED_DOCUMENTS: invalid})

    # Invalid documents have no lock ID, so group them by line ID to preserve each one through the aggregation.
    invalid_line = when(isnotnull("reject_reason"), col("line_id")).alias(
        "invalid_line"
    )
    latest = F.max(
        struct(
            "exported_at",
            "line_id",
            "battery_check_timestamp",
            "reject_reason",
            "item_json",
        )
    )
    latest_documents = (
        parse_lock_documents(export)
        .groupBy("lock_id", invalid_line)
        .agg(latest.alias("newest"))
    )
    stream_name = store.apply(_seed_stale_locks, as_of, threshold_days)
    return start_stream(
        store,
        stream_name,
        latest_documents.select("lock_id", "newest.*"),
        process_batch,
        every,
    )


def _seed_stale_locks(change: Transaction, as_of: datetime, threshold_days: int) -> str:
    """Seed the stale locks from the locks table unless already seeded for this cutoff, and return the stream name."""
    cutoff = stale_cutoff(as_of, threshold_days).isoformat()
    if change.marks.get(_SEED_MARKER, {}).get("cutoff") != cutoff:
        initial_locks = stale_locks(change.read(LOCKS), as_of, threshold_days)
        change.replace(STALE_LOCKS, initial_locks.withColumn("line_id", lit(None)))
        change.marks[_SEED_MARKER] = {
            "cutoff": cutoff,
            "stream": f"{STALE_LOCKS.name}-{change.version}",
        }
    return change.marks[_SEED_MARKER]["stream"]
