"""Test user groups and escalation contacts against a pure Python breadth-first search. All tokens are synthetic."""

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from latchwork.network import escalation
from latchwork.network.escalation import find_escalation_contacts
from latchwork.network.groups import find_access_groups, resolve_device_identities
from latchwork.sources.tables import MAPPINGS, SENDS
from tests.support import make_df, collect_tuples


@pytest.fixture(scope="module")
def mappings() -> list[tuple]:
    """Generate mappings for small households, a building, a fleet account and a chain of users without tokens."""
    rng = random.Random(8)
    pairs = {(rng.randrange(150), rng.randrange(-20, 150)) for _ in range(190)}
    pairs |= {(0, user) for user in range(0, 60, 2)} | {
        (lock, 7) for lock in range(100, 125)
    }
    tokens = {
        pair: rng.choice([None, None, None, "", f"t{rng.randrange(60)}"])
        for pair in sorted(pairs)
    }
    tokens |= {
        (200 + i, 200 + i + offset): None for i in range(7) for offset in (0, 1)
    } | {(206, 207): " "}
    return [
        (row_id, lock, user, token)
        for row_id, ((lock, user), token) in enumerate(tokens.items())
    ]


def hops_from(source_users: set, edges: set[tuple]) -> dict:
    hops, frontier, distance = {}, source_users, 0
    while frontier:
        hops |= dict.fromkeys(frontier, distance)
        frontier_keys = {key for user, key in edges if user in frontier}
        frontier, distance = {
            user for user, key in edges if key in frontier_keys
        } - hops.keys(), distance + 1
    return hops


def reference_component_summary(user, edges) -> tuple[set, tuple]:
    component = set(hops_from({user}, edges))
    return component, (
        user,
        min(component),
        len(component),
        len({key for member, key in edges if member in component}),
    )


def test_access_groups(spark, mappings):
    edges = {(user, lock) for _, lock, user, _ in mappings}
    reachable_users = {user for _, _, user, token in mappings if token}
    summaries = [
        reference_component_summary(user, edges) for user in {user for user, _ in edges}
    ]
    expected = [
        (*row, len(component & reachable_users)) for component, row in summaries
    ]
    assert sorted(
        collect_tuples(find_access_groups(make_df(spark, MAPPINGS, mappings)))
    ) == sorted(expected)


def test_device_identities(spark, mappings):
    rng = random.Random(9)
    sends = [
        (
            n,
            None,
            rng.randrange(100, 180),
            1,
            rng.choice(["", " ", f"t{rng.randrange(90)}"]),
        )
        for n in range(90)
    ]
    edges = {(row[2], row[-1]) for row in mappings + sends}
    expected = [
        reference_component_summary(user, {edge for edge in edges if edge[1]})[1]
        for user in {user for user, _ in edges}
    ]
    result_df = resolve_device_identities(
        make_df(spark, MAPPINGS, mappings), make_df(spark, SENDS, sends)
    )
    assert sorted(collect_tuples(result_df)) == sorted(expected)


def test_escalation_contacts(spark, mappings):
    edges = {(user, lock) for _, lock, user, _ in mappings}
    reachable_users = {user for _, _, user, token in mappings if token}
    users_by_lock = defaultdict(set)
    for user, lock in edges:
        users_by_lock[lock].add(user)

    expected = []
    for lock in sorted(
        set(range(210)) - {lock for _, lock, _, token in mappings if token}
    ):
        candidates = [
            (hops, user)
            for user, hops in hops_from(users_by_lock[lock], edges).items()
            if user in reachable_users
        ]
        expected.append((lock, *reversed(min(candidates, default=(None, None)))))
    assert (200, 207, 6) in expected

    result_df = find_escalation_contacts(
        spark.range(210).toDF("lock_id"), make_df(spark, MAPPINGS, mappings)
    )
    assert sorted(collect_tuples(result_df)) == expected


@pytest.mark.parametrize("stale, most_tables", [([1], 12), ([1, 333, 1000, 2001], 34)])
def test_long_chain_takes_few_iterations_and_is_skipped_when_unneeded(
    spark, monkeypatch, stale, most_tables
):
    chain = [(i + offset, i, None) for i in range(1000) for offset in (0, 1)]
    cycle = [
        (2000 + (i + offset) % 3, 2000 + i, None) for i in range(3) for offset in (0, 1)
    ]
    mappings = [(n, *row) for n, row in enumerate([(0, 5000, "t"), *chain, *cycle])]
    materialize_spy = Mock(wraps=escalation.materialize)
    discard_spy = Mock(wraps=escalation.discard)
    monkeypatch.setattr(escalation, "materialize", materialize_spy)
    monkeypatch.setattr(escalation, "discard", discard_spy)

    result_df = find_escalation_contacts(
        make_df(spark, "lock_id bigint", zip(stale)), make_df(spark, MAPPINGS, mappings)
    )
    assert sorted(collect_tuples(result_df)) == [
        (lock, 5000, lock) if lock < 2000 else (lock, None, None) for lock in stale
    ]
    assert materialize_spy.call_count <= most_tables
    assert (
        materialize_spy.call_count
        - sum(len(call.args) for call in discard_spy.call_args_list)
        == 2
    )
