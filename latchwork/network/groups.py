"""Group users into households or buildings by shared locks, and resolve account identities by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from latchwork.functions.evaluation import all_not_null
from latchwork.operators.components import (
    connected_components,
    build_edges_by_shared_key,
    with_component,
)
from latchwork.operators.joins import lookup_join, union_by_name
from latchwork.sources.scratch import materialize
from latchwork.targeting.selection import has_usable_token


def _build_connected_groups(user_keys: DataFrame, key_col: str) -> DataFrame:
    """Return each user's `group` with its counts of `users`, distinct keys (`things`) and `reachable` users."""
    non_null_keys = user_keys.where(all_not_null(key_col))
    components = connected_components(
        build_edges_by_shared_key(non_null_keys, "user_id", key_col)
    )
    # All users sharing a key are in the same group, so attributing the key to one of them counts it exactly once.
    key_attributions = (
        non_null_keys.groupBy(key_col)
        .agg(F.min("user_id").alias("user_id"))
        .select("user_id", lit(1).alias("credit"))
    )
    users = (
        union_by_name(
            [
                user_keys.select("user_id", has_usable_token().alias("usable")),
                key_attributions,
            ]
        )
        .groupBy("user_id")
        .agg(count("credit").alias("things"), bool_or("usable").alias("usable"))
    )
    members = materialize(with_component(users, components, "user_id", "group"))
    totals = members.groupBy("group").agg(
        count("*").alias("users"),
        F.sum("things").alias("things"),
        count_if("usable").alias("reachable"),
    )
    return lookup_join(members.select("user_id", "group"), totals, ["group"])


def find_access_groups(mappings: DataFrame) -> DataFrame:
    """Group mapped users transitively connected by shared locks. The group ID is the minimum user ID."""
    return _build_connected_groups(mappings, "lock_id").toDF(
        "user_id", "group_id", "group_users", "group_locks", "reachable_users"
    )


def resolve_device_identities(mappings: DataFrame, sends: DataFrame) -> DataFrame:
    """Assign one identity to users transitively connected by shared push tokens. Its ID is the minimum user ID."""
    token = when(has_usable_token(), col("fcm_id")).alias("fcm_id")
    user_tokens = materialize(
        union_by_name(
            df.select("user_id", token) for df in (mappings, sends)
        ).distinct()
    )
    identities = _build_connected_groups(user_tokens, "fcm_id").drop("reachable")
    return identities.toDF(
        "user_id", "identity_id", "identity_users", "identity_tokens"
    )
