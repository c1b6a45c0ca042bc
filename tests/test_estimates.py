"""Compare sketches, filters and samples with exact results, at cardinalities high enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length

from latchwork.analytics import incremental, queries, sketches
from latchwork.sources.store import save_table
from latchwork.sources.tables import (
    CLICKS,
    EVENT_TABLES,
    MAPPINGS,
    RECENT_FILTER,
    SENDS,
    WEEKLY_REACH,
)
from latchwork.statements import load_statement
from latchwork.targeting import queries as targeting
from latchwork.targeting import suppression
from tests.support import (
    at,
    collect_multiset,
    populate_store,
    collect_dicts,
    run_duckdb_sql,
    collect_tuples,
)

AUDIENCES = {
    "a": range(120_000),
    "b": range(100_000, 250_000),
    "c": range(1, 4),
    "d": range(300_000, 400_000),
}
MONDAYS = {"a": at("01-01"), "b": at("01-08"), "c": at("02-19"), "d": at("02-26")}


def close_to(expected):
    return pytest.approx(expected, rel=0.03, abs=1)


def count_distinct_users(*campaigns) -> int:
    return len(set().union(*(AUDIENCES[campaign] for campaign in campaigns)))


@pytest.fixture(scope="module")
def sends(spark):
    selects = [
        f"""SELECT '{name}' campaign_id, id user_id, TIMESTAMP '{MONDAYS[name]}' sent_at
            FROM range({ids.start}, {ids.stop})""" for name, ids in AUDIENCES.items()
    ]
    return spark.sql(" UNION ALL ".join(selects * 2))


def test_estimates_distinct_users_per_campaign_and_overall(sends):
    actual_df = sketches.estimate_campaign_unique_users(
        sends, sends.where("campaign_id = 'c'"), sends.limit(0)
    )
    expected = {
        name: (close_to(count_distinct_users(name)), 3 * (name == "c"), 0)
        for name in AUDIENCES
    }
    assert {row[0]: row[1:] for row in collect_tuples(actual_df)} == expected | {
        None: (close_to(count_distinct_users(*AUDIENCES)), 3, 0)
    }


def test_estimates_reach_from_compact_stored_sketches(sends):
    weekly_df = save_table(WEEKLY_REACH, sketches.weekly_reach(sends))
    assert weekly_df.agg(F.max(length("users"))).first()[0] < 40_000
    windows_by_week = [
        ("a", "a", "a"),
        ("b", "ab", "ab"),
        ("c", "abc", "abc"),
        ("d", "bcd", "abcd"),
    ]
    expected = [
        (
            MONDAYS[windows[0]],
            2 * count_distinct_users(windows[0]),
            *(close_to(count_distinct_users(*campaigns)) for campaigns in windows),
        )
        for windows in windows_by_week
    ]
    assert (
        sorted(collect_tuples(sketches.estimate_rolling_reach(weekly_df))) == expected
    )
    assert sketches.estimate_reach_between(
        weekly_df, at("01-08"), at("02-26")
    ) == close_to(count_distinct_users("b", "c"))


def test_incremental_refresh_adds_only_new_sends_including_late_arrivals(store):
    def append_and_refresh(*sends):
        populate_store(
            store,
            {
                SENDS: [
                    (row_id, None, user, 1, "t", at(day)) for row_id, user, day in sends
                ]
            },
        )
        store.apply(incremental.refresh_weekly_reach)
        return sorted(
            collect_tuples(sketches.estimate_rolling_reach(store.read(WEEKLY_REACH)))
        )

    assert (
        append_and_refresh((1, 5, "01-02"), (2, 6, "01-03"))
        == append_and_refresh()
        == [(at("01-01"), 2, 2, 2, 2)]
    )
    assert append_and_refresh((3, 7, "01-09"), (4, 5, "01-04")) == [
        (at("01-01"), 3, 2, 2, 2),
        (at("01-08"), 1, 1, 3, 3),
    ]


def test_estimates_pairwise_audience_overlap(sends):
    actual = {
        (row["campaign_a"], row["campaign_b"]): row
        for row in collect_dicts(sketches.estimate_audience_overlap(sends))
    }
    assert sorted(actual) == list(combinations(AUDIENCES, 2))
    for (campaign_a, campaign_b), row in actual.items():
        union_size = count_distinct_users(campaign_a, campaign_b)
        assert row["union_users"] == close_to(union_size)
        assert row["shared_users"] == pytest.approx(
            count_distinct_users(campaign_a)
            + count_distinct_users(campaign_b)
            - union_size,
            abs=0.03 * union_size,
        )
        assert 0 <= row["jaccard"] <= 1


def test_finds_heavy_hitter_addresses_at_high_cardinality(spark):
    address_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 600 IN (1, 2, 4) THEN 'edge' WHEN id % 300 = 5 THEN 'light'"
    clicks_df = spark.range(600_000, numPartitions=5).selectExpr(
        f"{address_expr} ELSE string(id) END AS ip_address"
    )
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(sketches.find_heavy_hitter_addresses(clicks_df))
    }
    exact_counts = {"third": 200_000, "edge": 3000}
    assert actual == {
        name: (pytest.approx(count, abs=300), 600_000)
        for name, count in exact_counts.items()
    }


def test_estimates_match_exact_results_with_nulls_duplicates_and_extreme_ids(
    spark, odd_folder, odd_rows
):
    def get_user_ids(table, campaign):
        return {
            row[2]
            for row in odd_rows[table]
            if row[1] is not None and campaign in (None, row[1])
        }

    campaign_ids = sorted({row[1] for row in odd_rows[SENDS]} - {None})
    expected_uniques = {
        (campaign, *(len(get_user_ids(table, campaign)) for table in EVENT_TABLES))
        for campaign in (None, *campaign_ids)
    }
    assert (
        set(collect_tuples(queries.approx_campaign_uniques(spark, odd_folder)))
        == expected_uniques
    )

    pairs = [
        (a, b, get_user_ids(SENDS, a), get_user_ids(SENDS, b))
        for a, b in combinations(campaign_ids, 2)
    ]
    overlaps = {
        row[:4]
        for row in collect_tuples(queries.approx_audience_overlap(spark, odd_folder))
    }
    assert overlaps == {
        (a, b, len(users_a | users_b), len(users_a & users_b))
        for a, b, users_a, users_b in pairs
    }

    timestamped_sends = [(row[5], row[2]) for row in odd_rows[SENDS] if row[5]]
    weekly_rows = collect_tuples(queries.approx_rolling_reach(spark, odd_folder))
    assert sum(row[1] for row in weekly_rows) == len(timestamped_sends)
    for week_start, _, *reach in weekly_rows:
        week_end = week_start + timedelta(weeks=1)
        assert reach == [
            len(
                {
                    user
                    for sent_at, user in timestamped_sends
                    if week_end - timedelta(weeks=n) <= sent_at < week_end
                }
            )
            for n in (1, 8, 999)
        ]

    clicks_by_ip = Counter(row[4] for row in odd_rows[CLICKS] if row[4] is not None)
    heavy_hitters = {
        (ip, clicks, clicks_by_ip.total())
        for ip, clicks in clicks_by_ip.items()
        if clicks >= 0.005 * clicks_by_ip.total()
    }
    assert (
        set(collect_tuples(queries.heavy_click_addresses(spark, odd_folder)))
        == heavy_hitters
    )


@pytest.mark.parametrize("is_hostile", [False, True])
def test_percentiles_are_observed_delays_within_rank_tolerance(
    spark, data_dir, odd_folder, is_hostile
):
    folder = odd_folder if is_hostile else str(data_dir / "sf0.1")
    delay_seconds_expr = "(epoch_us(answered_at) - epoch_us(reminded_at)) // 1000000"
    sql = f"SELECT campaign_id, {delay_seconds_expr} AS delay FROM ({load_statement('reminders')}) WHERE delay IS NOT NULL"
    delays = collect_tuples(run_duckdb_sql(folder, sql))
    actual = collect_tuples(queries.approx_response_percentiles(spark, folder))
    assert {row[0] for row in actual} == {None, *(campaign for campaign, _ in delays)}
    for campaign, response_count, *estimates in actual:
        sorted_delays = sorted(
            delay for row_campaign, delay in delays if campaign in (None, row_campaign)
        )
        assert response_count == len(sorted_delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank_tolerance = 0.002 * response_count + 1
            assert estimate in sorted_delays
            assert (
                bisect_left(sorted_delays, estimate) + 1 - rank_tolerance
                <= quantile * response_count
                <= bisect_right(sorted_delays, estimate) + rank_tolerance
            )


def test_recent_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    timestamps_expr = "array(TIMESTAMP '2024-02-28', TIMESTAMP '2024-03-06', TIMESTAMP '2024-02-27 23:59:59', NULL)"
    sends_df = spark.range(800_000).selectExpr(
        "id % 7 AS user_id",
        "id AS lock_id",
        f"{timestamps_expr}[int(id % 4)] AS sent_at",
    )
    filter_df = save_table(
        RECENT_FILTER,
        suppression.build_recent_filter(sends_df, at("03-06")),
        str(tmp_path),
    )
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*") if file.is_file())
        <= 4 * 200_000
    )

    probed_df = suppression.probe_recent_filter(filter_df, sends_df)
    positive_rates = dict(
        probed_df.groupBy(col("lock_id") % 4 == 0)
        .agg(avg(col("maybe_recent").cast("int")))
        .collect()
    )
    assert positive_rates[True] == 1
    assert positive_rates[False] < 0.01


def test_recent_filter_classifies_every_edge_case_mapping_with_token(
    spark, odd_folder, odd_rows
):
    recent_keys = {
        (row[3], row[2])
        for row in odd_rows[SENDS]
        if row[5] and at("02-28") <= row[5] < at("03-06")
    }
    probe_keys = [
        (lock, user)
        for _, lock, user, token, *_ in odd_rows[MAPPINGS]
        if token is not None
    ]
    assert recent_keys & set(probe_keys)
    assert collect_multiset(targeting.recent_reminder_filter(spark, odd_folder)) == {
        (*key, key in recent_keys): 1 for key in probe_keys
    }


def test_holdout_assignment_covers_edge_case_audience(spark, odd_folder):
    message_counts = Counter(
        user
        for (user,) in collect_tuples(
            run_duckdb_sql(odd_folder, load_statement("audience")), "user_id"
        )
    )
    assignments = collect_tuples(targeting.holdout_sample(spark, odd_folder))
    assert sorted(row[:3] for row in assignments) == sorted(
        (user, count, min(count, 3)) for user, count in message_counts.items()
    )
    for stratum, user_count in Counter(row[2] for row in assignments).items():
        assert (
            sum(row[3] for row in assignments if row[2] == stratum)
            == (user_count + 5) // 10
        )


def test_holdout_samples_ten_percent_per_stratum_uniformly_and_deterministically(spark):
    lock_id_expr = "explode(sequence(1, CASE WHEN id < 5004 THEN 1 WHEN id < 5019 THEN 2 ELSE 3 + id % 4 END))"
    audience_df = spark.range(5023).selectExpr(
        "id AS user_id", f"{lock_id_expr} AS lock_id"
    )
    assignments = collect_multiset(suppression.assign_holdout(audience_df))
    holdout_users = [
        (user, stratum) for user, _, stratum, held_out in assignments if held_out
    ]
    assert len(assignments) == 5023
    assert Counter(stratum for _, stratum in holdout_users) == {1: 500, 2: 2}
    assert 200 < sum(user < 2502 for user, _ in holdout_users) < 300
    assert (
        collect_multiset(suppression.assign_holdout(audience_df.repartition(3)))
        == assignments
    )
    assert (
        collect_multiset(suppression.assign_holdout(audience_df, seed="another"))
        != assignments
    )
