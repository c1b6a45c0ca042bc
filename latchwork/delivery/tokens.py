"""Push token lifecycle: per-user token history and dead token pruning."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from latchwork.delivery.receipts import find_dead_tokens
from latchwork.functions.evaluation import all_not_null
from latchwork.functions.instants import instant
from latchwork.operators.joins import lookup_join
from latchwork.operators.ordered import (
    lead_row,
    group_size,
    build_ordered_groups,
    position,
    lag_row,
)
from latchwork.sources.store import Transaction
from latchwork.sources.tables import USER_LOCK_KEY, MAPPINGS, PRUNED_TOKENS, RECEIPTS


def prune_dead_tokens(change: Transaction, as_of: datetime) -> None:
    """Set dead tokens to null in the mappings so campaigns skip them, and record the tokens pruned by this run."""
    mappings = change.read(MAPPINGS)
    dead_token_mappings = lookup_join(
        mappings, find_dead_tokens(change.read(RECEIPTS)), ["fcm_id"], "inner"
    )
    change.replace(
        PRUNED_TOKENS, dead_token_mappings.withColumnRenamed("fcm_id", "dead_token")
    )

    is_dead = col("receipt_id").isNotNull()
    column_updates = {
        "fcm_id": when(~is_dead, col("fcm_id")),
        "updated_at": when(is_dead, instant(as_of)).otherwise(col("updated_at")),
    }
    pruned = change.read(PRUNED_TOKENS).select("mapping_id", "receipt_id")
    change.replace(
        MAPPINGS,
        mappings.join(pruned, "mapping_id", "left").withColumns(column_updates),
    )


def token_history(sends: DataFrame) -> DataFrame:
    """Build an SCD Type 2 token history per user and lock, with one row per run of sends using the same token.

    A version starts when the token differs from the previous send's and ends when the next version starts.
    """
    timestamped_sends = sends.where(all_not_null("sent_at")).select(
        *USER_LOCK_KEY, "sent_at", "id", "fcm_id"
    )
    version_starts = (
        build_ordered_groups(timestamped_sends, USER_LOCK_KEY, ["sent_at", "id"])
        .scan(before=lag_row("fcm_id"), send_no=position(), sends=group_size())
        .where(~col("before.fcm_id").eqNullSafe(col("fcm_id")))
        .scan(version_no=position(), next_run=lead_row("sent_at", "send_no"))
    )
    return version_starts.rows.select(
        *USER_LOCK_KEY,
        col("version_no").cast("int"),
        "fcm_id",
        col("sent_at").alias("valid_from"),
        col("next_run.sent_at").alias("valid_to"),
        (coalesce("next_run.send_no", col("sends") + 1) - col("send_no")).alias(
            "send_count"
        ),
    )
