"""Find escalation contacts for overdue locks whose own users are all unreachable.

A shortest path to a reachable user passes only through unreachable users. The search therefore runs on the subgraph of
those users and their locks, as a multi-source search from all locks that have a reachable user. On linear chains,
pointer jumping doubles the distance that labels propagate each iteration, so a chain of n links takes log n iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from latchwork.operators.joins import (
    flag_matches,
    flag_unique_key_matches,
    anti_join,
    lookup_join,
    semi_join,
    union_by_name,
)
from latchwork.sources.scratch import discard, materialize
from latchwork.sources.tables import USER_LOCK_KEY
from latchwork.targeting.selection import has_usable_token


def find_escalation_contacts(stale_locks: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return each stale lock that has no usable token, with its nearest reachable user if there is one."""
    usable_mappings = mappings.where(has_usable_token())
    unreachable_locks = anti_join(
        stale_locks.select("lock_id"), usable_mappings, ["lock_id"], hot=False
    )
    access = flag_matches(
        mappings.select(*USER_LOCK_KEY), usable_mappings, ["user_id"], "reachable"
    )
    direct_contacts = materialize(
        access.where("reachable")
        .groupBy("lock_id")
        .agg(F.min("user_id").alias("contact_user_id"))
    )
    unreachable_locks = materialize(
        unreachable_locks.join(direct_contacts, "lock_id", "left").withColumn(
            "node", _to_node("lock_id")
        )
    )

    edges = _build_edges(access.where(~col("reachable")), direct_contacts)
    direct_label = struct(lit(0).cast("long").alias("steps"), "contact_user_id")
    starts = semi_join(
        direct_contacts.select(
            _to_node("lock_id").alias("far"), direct_label.alias("label")
        ),
        edges,
        ["far"],
        hot=False,
    )
    labels = _propagate_labels(
        starts.toDF("node", "label"),
        edges,
        unreachable_locks.where("contact_user_id IS NULL").select("node"),
    )
    discard(direct_contacts, edges)

    label = when(isnotnull("contact_user_id"), direct_label).otherwise(col("label"))
    labelled_locks = unreachable_locks.join(labels, "node", "left").withColumn(
        "label", label
    )
    return labelled_locks.selectExpr(
        "lock_id", "label.contact_user_id", "INT(label.steps / 2) AS hops"
    )


def _to_node(id_col: str) -> Column:
    return struct(col(id_col).alias("id"), lit(id_col == "lock_id").alias("is_lock"))


def _build_edges(access: DataFrame, direct_contacts: DataFrame) -> DataFrame:
    """Build edges from each unresolved `node` to each neighbour `far`. Single-lock users are pruned as dead ends."""
    access = access.select(*USER_LOCK_KEY).distinct()
    multi_lock_access = semi_join(
        access, access.groupBy("user_id").count().where("count > 1"), ["user_id"]
    )
    lock_to_user_edges = anti_join(
        multi_lock_access, direct_contacts, ["lock_id"]
    ).select(_to_node("lock_id"), _to_node("user_id"))
    return materialize(
        lock_to_user_edges.union(
            multi_lock_access.select(_to_node("user_id"), _to_node("lock_id"))
        ).toDF("node", "far")
    )


def _propagate_labels(
    starts: DataFrame, edges: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute each node's minimum `label`, ordered by distance from a node in `starts`, then by that node's contact.

    Only labels of `targets` are guaranteed final. Any improvement must come from a just-updated label, and every step
    adds distance, so iteration stops once the minimum updated distance is at least the maximum target distance.
    """
    targets = materialize(semi_join(targets, edges, ["node"], hot=False).distinct())
    target_count = targets.count()
    max_path_length = edges.count()
    neighbours = edges.selectExpr(
        "node", "far AS via", "far", "node AS before_far", "1L AS steps"
    )
    chain_nodes = neighbours.groupBy("node").count().where("count = 2")
    pointers = materialize(
        flag_unique_key_matches(neighbours, chain_nodes, ["node"], "is_link")
    )
    labels = materialize(starts.withColumn("is_new", lit(True)))

    while not _has_converged(labels, targets, target_count):
        paths = union_by_name([neighbours, pointers.where("steps > 1")])
        candidates = lookup_join(
            paths, labels.withColumnRenamed("node", "far"), ["far"], "inner"
        )
        candidates = candidates.select(
            "node",
            col("label").withField("steps", expr("label.steps + steps")).alias("offer"),
        )
        min_labels = (
            union_by_name([labels, candidates])
            .groupBy("node")
            .agg(F.min("label").alias("held"), F.min("offer").alias("offer"))
        )
        superseded = labels, pointers
        labels = materialize(
            min_labels.selectExpr(
                "node", "least(held, offer) AS label", "NOT label <=> held AS is_new"
            )
        )
        pointers = materialize(
            _double_pointers(pointers).where(col("steps") <= max_path_length)
        )
        discard(*superseded)
    discard(targets, pointers)
    return labels


def _has_converged(labels: DataFrame, targets: DataFrame, target_count: int) -> bool:
    distance = col("label.steps")
    min_updated_distance, max_target_distance, resolved_count = (
        flag_unique_key_matches(labels, targets, ["node"], "is_wanted", hot=False)
        .agg(
            F.min(when(col("is_new"), distance)),
            F.max(when(col("is_wanted"), distance)),
            count_if("is_wanted"),
        )
        .first()
    )
    return (
        min_updated_distance is None
        or resolved_count == target_count
        and min_updated_distance >= (max_target_distance or 0)
    )


def _double_pointers(pointers: DataFrame) -> DataFrame:
    """Extend each pointer that ends on a chain node by that node's own pointer in the same direction."""
    pointer = struct("via", "far", "before_far", "steps")
    chain_pointers = (
        pointers.where("is_link")
        .groupBy("node")
        .agg(F.min(pointer), F.max(pointer))
        .toDF("far", "one", "other")
    )
    next_pointer = when(col("one.via") == col("before_far"), col("other")).otherwise(
        col("one")
    )
    updated_cols = {
        name: coalesce(next_pointer[name], name) for name in ("far", "before_far")
    }
    updated_cols["steps"] = col("steps") + zeroifnull(next_pointer["steps"])
    return (
        lookup_join(pointers, chain_pointers, ["far"])
        .withColumns(updated_cols)
        .select(*pointers.columns)
    )
