"""Named queries on the user graph. Each takes a Spark session and the table folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from latchwork.defaults import AS_OF, THRESHOLD_DAYS
from latchwork.network import escalation, groups
from latchwork.sources.store import read_table, read_tables
from latchwork.sources.tables import LOCKS, MAPPINGS, SENDS
from latchwork.targeting.selection import stale_locks


def access_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's household or building, with its counts of users, locks and reachable members."""
    return groups.find_access_groups(read_table(spark, folder, MAPPINGS))


def device_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's identity, linking accounts that ever shared a push token, directly or transitively."""
    return groups.resolve_device_identities(
        *read_tables(spark, folder, MAPPINGS, SENDS)
    )


def escalation_contacts(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    threshold_days: int = THRESHOLD_DAYS,
) -> DataFrame:
    """Return the nearest reachable user for each overdue lock whose reminders cannot be delivered."""
    locks, mappings = read_tables(spark, folder, LOCKS, MAPPINGS)
    return escalation.find_escalation_contacts(
        stale_locks(locks, as_of, threshold_days), mappings
    )
