import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from latchwork.llm.decontamination import (
    OverlapThresholds,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from latchwork.llm.tiling import Tile, find_greedy_tiles
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    random_text,
    collect_sorted,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(-1, 1), max_size=30)


def reference_tiles(text: list, item: list, min_match: int) -> list[tuple]:
    text, item, tiles = list(text), list(item), []

    def match_length(i: int, t: int) -> int:
        return (
            1 + match_length(i + 1, t + 1)
            if i < len(item) and t < len(text) and item[i] == text[t]
            else 0
        )

    while True:
        matches = (
            (-match_length(i, t), i, t)
            for i in range(len(item))
            for t in range(len(text))
        )
        neg_length, i, t = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        tiles.append((t, i, -neg_length))
        text[t : t - neg_length], item[i : i - neg_length] = [object()] * -neg_length, [
            object()
        ] * -neg_length


@settings(deadline=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiling_matches_reference(text, item, min_match):
    assert find_greedy_tiles(
        np.array(text, int), np.array(item, int), min_match
    ) == reference_tiles(text, item, min_match)


def test_find_leaks_matches_brute_force_regardless_of_block_size(spark):
    rng = random.Random(1)
    thresholds = OverlapThresholds(min_match=3, min_coverage=0.6, min_words=6)
    items = [rng.choices("abcd", k=rng.randint(1, 16)) for _ in range(25)]
    docs = [rng.choices("abcde", k=rng.randrange(40)) for _ in range(80)]
    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            tiles = [
                Tile(*tile)._asdict() for tile in sorted(reference_tiles(doc, item, 3))
            ]
            covered_words = sum(tile["length"] for tile in tiles)
            if covered_words / len(item) >= 0.6 and covered_words >= min(len(item), 6):
                expected.append((doc_id, item_id, covered_words / len(item), tiles))
    input_dfs = table(spark, DOCS_SCHEMA, enumerate(map(" ".join, docs))), table(
        spark, ITEMS_SCHEMA, enumerate(map(" ".join, items))
    )
    assert len(expected) > 20
    for block_bytes in (150, 10**6):
        assert (
            collect_sorted(find_leaks(*input_dfs, thresholds, block_bytes)) == expected
        )


def test_detects_reordered_passages_and_handles_edge_case_rows(spark):
    rng = random.Random(2)
    words = [f"q{n}" for n in range(24)]
    item = " ".join(words)
    rows = [
        (None, item.upper()),
        (
            1,
            f"{' '.join(words[16:])}. Unrelated!\n{', '.join(words[:8])} and {' '.join(words[8:16])}",
        ),
        (2, " ".join(words[:5] * 10)),
        *[(3, f"{random_text(rng, 80_000)} {' '.join(words[:12])}")] * 2,
        (4, None),
        (5, ""),
    ]
    docs_df = table(spark, DOCS_SCHEMA, rows, clashing=True)
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [(8, item), (8, item), (7, item), (9, None), (None, "")],
        clashing=True,
    )
    assert collect_sorted(flag_contaminated(docs_df, benchmark_df).drop("tiles")) == [
        (None, True, 2, 1.0, 7),
        (1, True, 2, 1.0, 7),
        (2, False, 0, 0.0, None),
        *[(3, True, 2, 0.5, 7)] * 2,
        (4, False, 0, 0.0, None),
        (5, False, 0, 0.0, None),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ] and collect_sorted(clean_df, "doc_id") == [(2,), (4,), (5,)]
    (leak,) = (
        find_leaks(docs_df, benchmark_df).where("doc_id = 1 AND item_id = 7").collect()
    )
    assert leak.tiles == [(0, 16, 8), (9, 0, 8), (18, 8, 8)]


def test_document_containing_entire_benchmark_leaks_every_item(spark):
    items = [
        " ".join(f"w{item_id}x{word_idx}" for word_idx in range(40))
        for item_id in range(3000)
    ]
    leaks_df = find_leaks(
        table(spark, DOCS_SCHEMA, [(1, "\n".join(items))]),
        table(spark, ITEMS_SCHEMA, enumerate(items)),
    )
    assert collect_sorted(leaks_df.selectExpr("item_id", "inline(tiles)")) == [
        (item_id, 40 * item_id, 0, 40) for item_id in range(3000)
    ]


def test_handles_empty_inputs(spark):
    rows = [(1, "a b c d e")]
    assert (
        collect_sorted(
            drop_contaminated(
                table(spark, DOCS_SCHEMA, rows), table(spark, ITEMS_SCHEMA, [])
            )
        )
        == rows
    )
    assert flag_contaminated(
        table(spark, DOCS_SCHEMA, []), table(spark, ITEMS_SCHEMA, rows)
    ).isEmpty()


def test_flags_matching_passage_regardless_of_item_length(spark):
    words = [f"q{n}" for n in range(200)]
    scattered_words = [*words[:4], *words[50:54], *words[100:105]]
    texts = [
        words[30:120],
        words[30:38],
        scattered_words,
        words[30:37],
        scattered_words[:-1],
    ]
    docs_df = table(spark, DOCS_SCHEMA, enumerate(map(" ".join, texts)))
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, " ".join(words))])
    actual = collect_sorted(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "contaminated", "coverage"
    )
    assert actual == [
        (0, True, 90 / 200),
        (1, True, 8 / 200),
        (2, True, 13 / 200),
        (3, False, 0.0),
        (4, False, 0.0),
    ]
