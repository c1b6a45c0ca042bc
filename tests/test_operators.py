import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import product

import pytest
from hypothesis import given, strategies
from hypothesis import settings as search
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct

from latchwork.operators import ordered
from latchwork.operators.asof import asof_join
from latchwork.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from latchwork.operators.joins import (
    flag_existing_keys,
    flag_matches,
    anti_join,
    lookup_join,
    semi_join,
)
from latchwork.operators.numbering import assign_row_numbers
from latchwork.operators.spans import flag_events_within
from latchwork.sources.scratch import materialize
from tests.support import (
    at,
    collect_multiset,
    get_executed_plan,
    make_df,
    collect_dicts,
    settings,
    collect_tuples,
)

NO_COALESCE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def test_rows_are_numbered_in_order_across_partitions(spark):
    df = (
        spark.range(1000)
        .select((col("id") * 37 % 1000).alias("rank"), lit(1).alias("hot"))
        .repartition(5)
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df, count = assign_row_numbers(
            df, ["hot", "rank"], "number", after=2**40
        )
    assert count == 1000
    assert len(numbered_df.inputFiles()) == 7
    assert sorted(collect_tuples(numbered_df, "rank", "number")) == [
        (rank, 2**40 + rank + 1) for rank in range(1000)
    ]


def test_row_numbering_handles_empty_input(spark):
    numbered_df, count = assign_row_numbers(spark.range(0), ["id"], "number")
    assert (count, numbered_df.count()) == (0, 0)


def test_null_join_keys_never_match_and_duplicate_keys_do_not_fan_out(spark):
    left_df = make_df(spark, "k bigint", [(1,), (1,), (2,), (None,)])
    right_df = make_df(spark, "k bigint", [(1,), (1,), (None,)])
    assert collect_multiset(semi_join(left_df, right_df, ["k"])) == {(1,): 2}
    assert collect_multiset(anti_join(left_df, right_df, ["k"])) == {
        (2,): 1,
        (None,): 1,
    }
    assert collect_multiset(flag_matches(left_df, right_df, ["k"], "found")) == {
        (1, True): 2,
        (2, False): 1,
        (None, False): 1,
    }


def test_small_batch_key_check_does_not_shuffle_large_table(spark):
    batch_df = materialize(make_df(spark, "id bigint", [(7,), (7,), (-1,), (None,)]))
    flagged_df = flag_existing_keys(batch_df, spark.range(5_000_000), ["id"], "known")
    assert collect_multiset(flagged_df) == {
        (7, True): 2,
        (-1, False): 1,
        (None, False): 1,
    }
    plan_lines = get_executed_plan(flagged_df).splitlines()
    (scan_parent,) = [
        parent for parent, child in zip(plan_lines, plan_lines[1:]) if "Range" in child
    ]
    assert "BroadcastHashJoin" in scan_parent


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_against_aggregate_splits_skewed_partition(spark, how):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS k", "sha1(string(id)) AS padding"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, skew_join_settings):
        joined_df = lookup_join(df, df.groupBy("k").count(), ["k"], how)
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.max(F.hash(*joined_df.columns)))
        )


def test_join_without_skew_handling_shuffles_each_side_once(spark):
    left_df = (
        spark.range(500, numPartitions=3)
        .selectExpr("id % 50 AS a", "id % 4 AS b")
        .distinct()
    )
    right_df = spark.range(300, numPartitions=2).selectExpr(
        "id % 30 AS a", "id % 4 AS b"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plain_df, skew_aware_df = (
            flag_matches(left_df, right_df, ["a", "b"], "found", handle_skew)
            for handle_skew in (False, True)
        )
        assert [
            get_executed_plan(df).count("ShuffleQueryStage")
            for df in (plain_df, skew_aware_df)
        ] == [2, 3]
        assert sorted(plain_df.collect()) == sorted(skew_aware_df.collect())


@pytest.mark.parametrize("piece_rows", [1, 40])
def test_chunked_group_scans_match_window_functions(spark, piece_rows):
    rng = random.Random(5)
    data = [
        (
            rng.choice([1, 1, 1, None, rng.randrange(80)]),
            rng.choice([None, 0, 0, rng.randrange(9)]),
            row_id,
        )
        + (rng.choice([None, rng.randrange(1000)]),)
        for row_id in range(900)
    ]
    df = materialize(make_df(spark, "k bigint, t bigint, id bigint, v bigint", data))
    window = Window.partitionBy("k").orderBy("t", "id")
    cases = {
        "place": (ordered.position(), row_number().over(window)),
        "highest": (ordered.running_max(col("v")), F.max("v").over(window)),
        "record": (
            ordered.preceding_max(col("v")),
            F.max("v").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        "total": (
            ordered.running_sum(col("id") - 450),
            F.sum(col("id") - 450).over(window),
        ),
        "lowest": (ordered.running_min(col("v")), F.min("v").over(window)),
        "ahead": (
            ordered.remaining_min(col("v")),
            F.min("v").over(window.rowsBetween(0, Window.unboundedFollowing)),
        ),
        "before": (ordered.lag_row("v"), lag(struct("v")).over(window)),
        "after": (ordered.lead_row("v"), lead(struct("v")).over(window)),
        "size": (ordered.group_size(), F.count("*").over(Window.partitionBy("k"))),
    }
    with settings(spark, {ordered.CHUNK_ROWS_SETTING: str(piece_rows)}):
        groups = ordered.build_ordered_groups(df, ["k"], ["t", "id"])
    assert groups.is_cut
    result_df = groups.scan(**{name: scan for name, (scan, _) in cases.items()}).rows
    expected_df = df.withColumns(
        {name: window_expr for name, (_, window_expr) in cases.items()}
    )
    assert collect_dicts(result_df.orderBy("id")) == collect_dicts(
        expected_df.orderBy("id")
    )


def test_skewed_group_is_split_into_small_chunks_when_all_timestamps_tie(spark):
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, -1, id) AS k", "0 AS t", "id")
    with settings(spark, {ordered.CHUNK_ROWS_SETTING: "500"}):
        chunked_df = ordered.build_ordered_groups(df, ["k"], ["t", "id"]).pieces
    assert (
        chunked_df.groupBy(*chunked_df.drop("id").columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1500
    )


def test_plan_size_does_not_grow_with_chunk_count(spark):
    def count_plan_comparisons(chunk_rows):
        with settings(spark, {ordered.CHUNK_ROWS_SETTING: chunk_rows}):
            groups = ordered.build_ordered_groups(
                spark.range(200_000).withColumn("k", col("id") % 2), ["k"], ["id"]
            )
        mismatched_df = groups.scan(place=ordered.position()).rows.where(
            "place <> id DIV 2 + 1"
        )
        assert mismatched_df.count() == 0
        plan = mismatched_df._jdf.queryExecution().optimizedPlan().toString()
        assert "from_json" not in plan
        return plan.count(" <= ")

    assert count_plan_comparisons("1") == count_plan_comparisons("30000")


EVENTS = strategies.lists(
    strategies.tuples(
        strategies.sampled_from([1, 1, 2, None]),
        strategies.sampled_from([0, 1, 2, 3, None]),
    ),
    max_size=25,
)


@given(
    asking=EVENTS,
    offered=EVENTS,
    forward=strategies.booleans(),
    piece_rows=strategies.sampled_from(["2", "1000"]),
)
@search(max_examples=12, deadline=None, derandomize=True, database=None)
def test_asof_join_matches_brute_force_search(
    spark, asking, offered, forward, piece_rows
):
    def to_timestamped_rows(events):
        return [
            (key, None if day is None else at("01-01") + timedelta(day), n)
            for n, (key, day) in enumerate(events)
        ]

    def find_nearest_event(key, day):
        candidates = [
            (d, n)
            for n, (k, d) in enumerate(offered)
            if None not in (key, day, d) and k == key
        ]
        if forward:
            return min(
                (event for event in candidates if event[0] >= day), default=(None, None)
            )[1]
        return max(
            (event for event in candidates if event[0] <= day), default=(None, None)
        )[1]

    left_df = make_df(
        spark, "k bigint, asked timestamp, row_no bigint", to_timestamped_rows(asking)
    )
    events_df = make_df(
        spark,
        "k bigint, happened timestamp, event_no bigint",
        to_timestamped_rows(offered),
    )
    with settings(spark, {ordered.CHUNK_ROWS_SETTING: piece_rows}):
        result_df = asof_join(
            left_df,
            events_df,
            ["k"],
            "asked",
            ["happened", "event_no"],
            "match",
            forward,
            count_as="events",
        )
    event_counts = Counter(key for key, _ in offered if key is not None)
    expected = [
        (n, find_nearest_event(key, day), event_counts[key])
        for n, (key, day) in enumerate(asking)
    ]
    assert (
        sorted(collect_tuples(result_df, "row_no", "match.event_no", "events"))
        == expected
    )


def test_flag_events_within_matches_brute_force_search(spark):
    rng = random.Random(6)
    duration = timedelta(hours=5)
    timestamps = [
        None,
        *(datetime(1970, 1, 1) + timedelta(hours=hour) for hour in range(-20, 20)),
    ]
    events = [
        (rng.choice([None, *range(12)]), rng.choice(timestamps)) for _ in range(60)
    ]
    intervals = list(product([None, *range(13)], timestamps))

    def contains_event(key, start):
        return any(
            None not in (key, start, t) and k == key and start <= t < start + duration
            for k, t in events
        )

    intervals_df, events_df = (
        make_df(spark, "k bigint, time timestamp", data)
        for data in (intervals, events * 2)
    )
    result_df = flag_events_within(
        intervals_df, events_df, ["k"], col("time"), duration, "time", "holds_one"
    )
    assert collect_multiset(result_df) == Counter(
        (*row, contains_event(*row)) for row in intervals
    )


def test_long_randomly_ordered_chain_is_one_connected_component(spark):
    nodes = random.Random(2).sample(range(-500, 500), 400)
    edges_df = make_df(
        spark,
        "node bigint, parent bigint",
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
    )
    assert collect_multiset(connected_components(edges_df)) == Counter(
        (node, min(nodes)) for node in nodes if node != min(nodes)
    )


def test_shared_key_builds_star_graph_instead_of_clique(spark):
    memberships_df = spark.range(300).select(
        col("id").alias("member"), lit("door").alias("thing")
    )
    assert build_edges_by_shared_key(memberships_df, "member", "thing").count() == 299
