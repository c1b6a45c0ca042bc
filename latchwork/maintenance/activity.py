"""Activity lookups for individual users and locks.

Events are stored by campaign, which suits reporting but spreads a user's rows across campaigns. Support queries instead
read two indexes of event keys, one sorted by user and one by lock, where Parquet statistics let scans skip most rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from latchwork.functions.evaluation import all_not_null
from latchwork.operators.joins import union_by_name
from latchwork.sources.store import Snapshot, Transaction, read_history
from latchwork.sources.tables import (
    ACTIVITY_BY_LOCK,
    ACTIVITY_BY_USER,
    CHECKS,
    CLICKS,
    MAPPINGS,
    MESSAGE_KEY,
    SENDS,
)

# Source tables of the activity indexes, mapped to their event time columns.
ACTIVITY_TIME_COLUMNS = {
    MAPPINGS: "created_at",
    SENDS: "sent_at",
    CLICKS: "clicked_at",
    CHECKS: "checked_at",
}


def index_activity(change: Transaction) -> None:
    """Rebuild the activity indexes from all access grants, sends, clicks and checks, including archived rows."""
    activity = union_by_name(
        read_history(change, table).select(
            lit(table.name).alias("table_name"),
            col(table.id_column).alias("row_id"),
            *(name for name in MESSAGE_KEY if name in table.columns),
            col(time_column).alias("happened_at"),
        )
        for table, time_column in ACTIVITY_TIME_COLUMNS.items()
    )
    change.write(
        replace={
            ACTIVITY_BY_USER: activity,
            ACTIVITY_BY_LOCK: activity.where(all_not_null("lock_id")),
        }
    )


def look_up(
    snapshot: Snapshot, user_ids: Sequence[int] = (), lock_ids: Sequence[int] = ()
) -> DataFrame:
    """Return all activity for the given users and locks as of the last `index_activity`, tagged with `lookup_by`."""
    lookups = {
        "user": (ACTIVITY_BY_USER, user_ids),
        "lock": (ACTIVITY_BY_LOCK, lock_ids),
    }
    return union_by_name(
        snapshot.read(table)
        .where(col(f"{entity}_id").isin(list(ids)))
        .select(lit(entity).alias("lookup_by"), "*")
        for entity, (table, ids) in lookups.items()
    )
