import random
import re
from itertools import combinations

import pytest
import xxhash

from latchwork.llm.anchors import build_hamming_edges
from latchwork.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    random_text,
    collect_sorted,
    table,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(fingerprints: list[int], distance: int):
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]


@pytest.mark.parametrize(
    "distance, max_residents, blocks",
    [(0, 512, 1), (1, 3, 1), (2, 512, 1), (2, 3, 1), (2, 3, 2), (2, 512, 3), (3, 6, 1)],
)
def test_hamming_edges_give_same_components_as_brute_force(
    spark, distance, max_residents, blocks
):
    rng = random.Random(distance)
    fingerprints = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(25))]
    for _ in range(700):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = list(dict.fromkeys(fingerprints))
    fingerprints_df = table(
        spark, "id long, fingerprint long", enumerate(map(signed, fingerprints))
    )
    edges = collect_sorted(
        build_hamming_edges(fingerprints_df, distance, max_residents, blocks)
    )
    nodes = range(len(fingerprints))
    assert connected_components(nodes, edges) == connected_components(
        nodes, find_pairs_within_distance(fingerprints, distance)
    )
    assert all(
        parent < node
        and (fingerprints[node] ^ fingerprints[parent]).bit_count() <= distance
        for node, parent in edges
    )


def test_groups_match_brute_force_on_typical_and_edge_case_texts(spark):
    rng = random.Random(5)
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one TWO",
        "É é a\x1cb c d",
        "a b c a b c",
        "ha ho " * 40_000,
    ]
    for original in (random_text(rng, 600) for _ in range(6)):
        texts += [f"{original} {random_text(rng, rng.randrange(8))}" for _ in range(8)]
    fingerprints = list(map(plain_simhash, texts))
    expected = connected_components(
        range(len(texts)), find_pairs_within_distance(fingerprints, 2)
    )
    assert len(set(expected.values())) < len(set(fingerprints))
    groups_df = find_near_duplicate_groups(
        table(spark, DOCS_SCHEMA, enumerate(texts), clashing=True)
    )
    assert collect_sorted(groups_df) == [
        (n, signed(bits), expected[n]) for n, bits in enumerate(fingerprints)
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (7, "a b c"),
        (7, "a b c"),
        (9, "A  b c"),
        (None, "a b c"),
        (3, None),
        (4, ""),
        (5, "other words here"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, DOCS_SCHEMA, rows, clashing=True)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, "a b c"),
        (3, None),
        (5, "other words here"),
        (7, "a b c"),
    ]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, DOCS_SCHEMA, [])).isEmpty()
