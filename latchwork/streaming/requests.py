"""Streaming ingestion of click and battery-check requests.

Each micro-batch runs the batch load against the latest snapshot, so new users, campaigns and sends are visible from the
next batch onward. A request is recorded exactly once, whether a stream or a batch load processes it first.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from latchwork.sources.store import Store
from latchwork.streaming.runner import start_stream
from latchwork.tracking.loads import record_checks, record_clicks


def start_click_recording(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append valid click `requests` to the click table, and quarantine the rest."""
    return start_stream(store, "click_requests", requests, record_clicks, every)


def start_check_recording(
    store: Store, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append battery-check `requests` that match a prior send to the check table, and quarantine the rest."""
    return start_stream(store, "check_requests", requests, record_checks, every)
