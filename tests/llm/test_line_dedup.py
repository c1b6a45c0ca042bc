import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    col,
    expr,
    least,
    lit,
    size,
    struct,
)

from latchwork.llm import edit_join, line_dedup
from latchwork.llm.edit_distance import banded_edit_distance, edit_distance_within
from latchwork.llm.edit_join import (
    find_earlier_matches,
    find_earlier_proportional_matches,
    proportional_keys,
)
from latchwork.llm.line_dedup import dedup_lines, find_duplicate_lines
from latchwork.sources.files import Location
from latchwork.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    levenshtein,
    add_typos,
    random_text,
    collect_sorted,
    table,
)
from tests.support import executed_plans, get_physical_plan


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    return (
        abs(len(left) - len(right)) <= max_edits
        and levenshtein(left, right) <= max_edits
    )


def test_banded_distance_matches_full_levenshtein(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(14))) for _ in range(1500)] + [
        random_text(rng, 40)
    ] * 30
    pairs = [(text, add_typos(rng, text, rng.randrange(7))) for text in texts] + [
        (None, "a"),
        ("", None),
    ]
    limits = (0, 1, 2, 5, 30)
    distance_cols = [
        banded_edit_distance(col("a"), col("b"), limit).alias(f"d{limit}")
        for limit in limits
    ]
    for left, right, *actual in collect_sorted(
        table(spark, "a string, b string", pairs).select("a", "b", *distance_cols)
    ):
        distance = 99 if None in (left, right) else levenshtein(left, right)
        assert actual == [min(distance, limit + 1) for limit in limits], (left, right)


@pytest.mark.parametrize(
    "max_edits, tile_rows", [(0, 1024), (1, 4), (2, 1024), (2, 4), (3, 8)]
)
def test_edit_join_matches_brute_force(spark, max_edits, tile_rows):
    rng = random.Random(max_edits)
    originals = [random_text(rng, num_words) for num_words in (1, 1, 2, 4, 6, 6, 9)]
    texts = {
        add_typos(rng, rng.choice(originals), rng.randrange(6)) for _ in range(260)
    }
    texts |= {f"Posted by user {rng.randrange(10**5)} in General" for _ in range(80)}
    texts = rng.sample(sorted(texts | {""}), len(texts | {""}))
    actual = collect_sorted(
        find_earlier_matches(
            table(spark, "place long, text string", enumerate(texts)),
            max_edits,
            tile_rows,
        )
    )

    expected = [
        n
        for n, text in enumerate(texts)
        if any(is_within_edit_distance(text, other, max_edits) for other in texts[:n])
    ]
    assert [pos for pos, _, _ in actual] == expected
    assert all(
        source_pos < pos and levenshtein(texts[pos], texts[source_pos]) == edits
        for pos, source_pos, edits in actual
    )


def test_duplicate_lines_match_brute_force_without_python_udfs(spark):
    rng = random.Random(2)
    originals = [random_text(rng, rng.randint(2, 14)) for _ in range(60)]
    docs = [
        [add_typos(rng, rng.choice(originals), rng.randrange(4)) for _ in range(6)]
        for _ in range(60)
    ]
    lines = {
        (doc_id, line_no): line.strip()
        for doc_id, doc in enumerate(docs)
        for line_no, line in enumerate(doc)
    }

    def is_duplicate(line: str, earlier: str) -> bool:
        return (
            line == earlier
            or min(len(line), len(earlier)) >= 24
            and is_within_edit_distance(line, earlier, 2)
        )

    with executed_plans(spark) as plans:
        actual = collect_sorted(
            find_duplicate_lines(
                table(spark, DOCS_SCHEMA, enumerate(map("\n".join, docs)))
            )
        )
    expected = [
        pos
        for pos, line in lines.items()
        if any(is_duplicate(line, lines[p]) for p in lines if p < pos)
    ]
    assert [row[:2] for row in actual] == expected
    assert all(
        row[2:4] < row[:2] and levenshtein(lines[row[:2]], lines[row[2:4]]) == row[4]
        for row in actual
    )
    assert plans and not [
        plan
        for plan in plans
        if "EvalPython" in plan or "InArrow" in plan or "InPandas" in plan
    ]


def test_edit_threshold_scales_with_line_length(spark):
    rng, lines = random.Random(5), []
    for length in (147, 149, 150, 151, 199, 200, 260, 734, 1000, 1700, 2500):
        for separator in (" ", "", "😀"):
            for edits in (length // 50, length // 50 + 1):
                # Synthetic edits: random, prepended, and spread out to touch as many segments as possible.
                line_a, line_b, line_c = (
                    random_text(rng, length).replace(" ", separator)[: length - 1] + "."
                    for _ in range(3)
                )
                spread_variant = "".join(
                    "#" * (n % 37 == 18 and n < 37 * edits) + char
                    for n, char in enumerate(line_c)
                )
                lines += [
                    line_a,
                    add_typos(rng, line_a, edits).strip(),
                    line_b,
                    "#" * edits + line_b,
                    line_c,
                    spread_variant,
                ]
    frequent_line = random_text(rng, 50)
    lines += [
        add_typos(rng, frequent_line, rng.randrange(9)).strip() for _ in range(60)
    ]
    rng.shuffle(lines)
    docs_df = table(spark, DOCS_SCHEMA, enumerate(lines))
    max_edits_sql = "greatest(2, int(least(length(text), length(other)) / 50))"
    pairs_df = docs_df.join(docs_df.toDF("source", "other"), expr("source < doc_id"))
    distances_df = pairs_df.selectExpr(
        "doc_id", "source", f"levenshtein(text, other, {max_edits_sql}) AS edits"
    )
    expected = collect_sorted(distances_df.where("edits >= 0"))

    actual = collect_sorted(
        find_duplicate_lines(docs_df, tile_rows=16), "doc_id", "source_doc_id", "edits"
    )
    assert [row[0] for row in actual] == sorted({row[0] for row in expected})
    assert set(actual) <= set(expected) and {3, 14, 34, 50} <= {
        row[2] for row in actual
    }


def test_long_lines_generate_few_join_keys(spark):
    rng = random.Random(6)
    lines_df = table(
        spark, DOCS_SCHEMA, enumerate(random_text(rng, 200)[:600] for _ in range(200))
    )
    (avg_keys,) = lines_df.select(
        avg(size(proportional_keys(col("text"), 50, 3)))
    ).first()
    # A line of this length has 13 segments and belongs to two length buckets.
    assert 13 <= avg_keys / 2 < 30


@pytest.mark.parametrize(
    "chars_per_edit, min_edits", [(50, 3), (20, 1), (7, 2), (2, 1)]
)
def test_texts_within_threshold_share_join_key_regardless_of_edit_positions(
    spark, chars_per_edit, min_edits
):
    rng, pairs = random.Random(7), []
    width = chars_per_edit * min_edits // (min_edits + 1)
    for _ in range(1500):
        edits = rng.choice([min_edits, min_edits + 1, rng.randint(min_edits, 90)])
        length = edits * chars_per_edit + rng.randrange(chars_per_edit)
        text = random_text(rng, length).replace(" ", rng.choice([" ", "", "😀"]))[
            :length
        ]
        # Apply one edit per segment: `prefix_edits` from the start of the text and the rest from the end.
        prefix_edits, chars, edit_template = (
            rng.randint(0, edits),
            list(text),
            rng.choice(["#{}", "#"]),
        )
        for n in range(edits):
            pos = (
                n * width + width // 2
                if n < prefix_edits
                else length - 1 - (n - prefix_edits) * width - width // 2
            )
            chars[pos] = edit_template.format(chars[pos])
        pairs.append((text, "".join(chars)))
    key_cols = [
        proportional_keys(col(name), chars_per_edit, min_edits) for name in "ab"
    ]
    assert (
        collect_sorted(
            table(spark, "a string, b string", pairs).where(~arrays_overlap(*key_cols))
        )
        == []
    )


def test_candidate_pairs_are_generated_once_despite_multiple_shared_segments(spark):
    rng = random.Random(8)
    original_in_tiles = edit_join._in_tiles
    pair_counts = []
    line = random_text(rng, 120)
    texts = [add_typos(rng, line, 2) for _ in range(12)]

    def in_tiles_spy(*args):
        pairs_df = original_in_tiles(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    with patch.object(edit_join, "_in_tiles", in_tiles_spy):
        matches_df = find_earlier_proportional_matches(
            table(spark, "place long, text string", enumerate(texts)), 50, 3
        )
    assert collect_sorted(matches_df, "place") == list(zip(range(1, 12)))
    assert sum(pair_counts) == 12 * 11 // 2


def test_line_keys_are_shuffled_once_with_one_copy_on_disk(spark):
    key_files, copy_and_shuffle_counts = [], []

    def materialize_spy(df):
        if num_shuffles := get_physical_plan(df).count(
            "Generate explode(array_distinct(keys"
        ):
            copy_and_shuffle_counts.append(
                (
                    sum(Location(spark, file).exists() for file in key_files),
                    num_shuffles,
                )
            )
        materialized_df = materialize(df)
        key_files.extend(
            materialized_df.inputFiles()[:1]
            if "keys" in materialized_df.columns
            else []
        )
        return materialized_df

    line = random_text(random.Random(9), 20)
    with patch.object(line_dedup, "materialize", materialize_spy):
        duplicates_df = find_duplicate_lines(
            table(spark, DOCS_SCHEMA, enumerate([line, f"{line}!"])),
            chars_per_edit=None,
        )
    assert collect_sorted(duplicates_df) == [(1, 0, 0, 0, 1)]
    assert set(copy_and_shuffle_counts) == {(1, 1)}


@pytest.mark.parametrize("limit", [3, 14, 45, 60])
def test_banded_distance_supports_sixty_edits_including_repetitive_text(spark, limit):
    rng, pairs = random.Random(limit), []
    for _ in range(600):
        text = rng.choice([random_text(rng, 90), random_text(rng, 1) * 90, "a" * 300])[
            : rng.randrange(400)
        ]
        edits = rng.randint(limit // 2, limit + limit // 3 + 1)
        shift = rng.randint(0, limit)
        # Apply random edits, or shift the text so the optimal alignment follows an edge of the band.
        variant = rng.choice(
            [
                add_typos(rng, text, edits),
                "#" * shift + text[: max(0, len(text) - limit + shift)],
            ]
        )
        pairs.append(rng.sample([text, variant], 2))
    actual_col = banded_edit_distance(col("a"), col("b"), limit).alias("found")
    expected_col = least(F.levenshtein("a", "b"), lit(limit + 1)).alias("expected")
    distances = collect_sorted(
        table(spark, "a string, b string", pairs).select(actual_col, expected_col)
    )
    assert (
        all(actual == expected for actual, expected in distances)
        and (limit, limit) in distances
    )


def test_lines_sharing_a_segment_are_candidates_only_if_lengths_are_similar(spark):
    rng, candidate_ids = random.Random(10), []
    prefix = random_text(rng, 30)[:80]
    lines = [
        (prefix + random_text(rng, 200))[: length - 1] + "."
        for length in (470, 520, 570)
    ]
    for length in range(150, 1500):
        line = random_text(rng, length // 2)[: length - 1] + "."
        lines += [line, line + "!" * (length // 50)]

    def record_candidates(candidates_df, *_):
        candidate_ids.extend(collect_sorted(candidates_df, "place.doc_id"))
        return candidates_df.select(
            "place", col("place").alias("source"), lit(0).alias("edits")
        )

    with patch.object(line_dedup, "_near_repeats", record_candidates):
        find_duplicate_lines(table(spark, DOCS_SCHEMA, enumerate(lines)))
    assert candidate_ids == list(zip(range(3, len(lines))))


def test_computes_keys_once_and_avoids_quadratic_levenshtein(spark):
    line = random_text(random.Random(11), 1500)[:4999] + "."
    # Apply more edits than the banded algorithm supports.
    variant = "".join("#" if n % 60 == 30 else char for n, char in enumerate(line))
    with executed_plans(spark) as plans:
        actual = collect_sorted(
            find_duplicate_lines(table(spark, DOCS_SCHEMA, enumerate([line, variant])))
        )
    assert actual == [(1, 0, 0, 0, 83)]
    assert sum("regexp_extract_all" in plan for plan in plans) == 1
    assert not [plan for plan in plans if "levenshtein" in plan]


def test_slack_characters_halve_segment_shift_count(spark):
    lines_df = table(
        spark,
        DOCS_SCHEMA,
        [(0, random_text(random.Random(12), 300).replace(" ", "")[:700])],
    )
    (num_keys,) = lines_df.select(size(proportional_keys(col("text"), 50, 3))).first()
    # Without spaces, every shift produces a key. The 15 segments are indexed from both ends.
    assert num_keys == sum(segment // 2 + 1 for segment in range(15))


@pytest.mark.parametrize("chars_per_edit, min_edits", [(50, 3), (20, 1), (7, 2)])
def test_texts_share_join_key_with_one_unedited_segment_at_max_shift(
    spark, chars_per_edit, min_edits
):
    rng, pairs = random.Random(13), []
    width = chars_per_edit * min_edits // (min_edits + 1)
    for _ in range(3000):
        edits = rng.randint(min_edits, rng.choice([12, 45]))
        length = edits * chars_per_edit + rng.choice(
            [edits, rng.randint(edits, edits + chars_per_edit)]
        )
        text = random_text(rng, length // 2).replace(
            " ", rng.choice([" ", "", "é", "😀"])
        )[:length]
        # Apply one edit to every segment except one. Segment length grows with the segment index.
        prefix_edits, chars, edit_template = (
            rng.randint(0, edits),
            list(text),
            rng.choice(["#{}", "#", ""]),
        )
        for n in range(edits):
            pos = width // 2 + sum(
                width + k * (k < width // 2)
                for k in range(n if n < prefix_edits else n - prefix_edits)
            )
            pos = (pos if n < prefix_edits else -1 - pos) % length
            chars[pos] = edit_template.format(chars[pos])
        pairs.append((text, "".join(chars)))
    key_cols = [
        proportional_keys(col(name), chars_per_edit, min_edits) for name in "ab"
    ]
    assert (
        collect_sorted(
            table(spark, "a string, b string", pairs).where(~arrays_overlap(*key_cols))
        )
        == []
    )


def test_distances_above_band_limit_match_full_levenshtein(spark):
    rng = random.Random(14)
    pairs = [("", "é" * 70, 70), ("a" * 70, "", 69), ("ab" * 40, "cd" * 35, 500)]
    for _ in range(300):
        text = rng.choice(
            [
                random_text(rng, 90),
                random_text(rng, 1) * 90,
                "a" * 300,
                "".join(rng.choices("é©😀😁", k=400)),
            ]
        )
        # Generate a variant whose edit distance is close to the limit.
        text = text[: rng.randrange(400)]
        limit = rng.randint(61, 90)
        variant = rng.choice(
            [
                add_typos(rng, text, rng.randint(60, 130)),
                "#" * 40 + text[: -rng.randint(20, 50)],
            ]
        )
        pairs.append((*rng.sample([text, variant], 2), limit))
    actual_col = edit_distance_within(col("a"), col("b"), col("most")).alias("found")
    rows = (
        table(spark, "a string, b string, most int", pairs)
        .select(actual_col, F.levenshtein("a", "b"), "most")
        .collect()
    )
    assert all(
        actual == (distance if distance <= max_edits else None)
        for actual, distance, max_edits in rows
    )
    assert {0, 1} <= {distance - max_edits for _, distance, max_edits in rows}


@pytest.mark.parametrize("max_common_keys", [0, 2, 100])
def test_shared_keys_are_independent_of_common_key_limit(spark, max_common_keys):
    lines_df = spark.range(3000).selectExpr(
        "id", "id % 3 * 2 AS length_class", "array(-1 - id % 5, id DIV 4) AS keys"
    )
    with patch.object(line_dedup, "_MAX_COMMON_KEYS", max_common_keys):
        actual = collect_sorted(line_dedup._find_shared_keys(lines_df.where("id != 3")))
    # Without line 3, the lines with key 0 are in non-adjacent length buckets.
    expected = [(n, -1 - n % 5) for n in range(3000) if n != 3] + [
        (n, n // 4) for n in range(4, 3000)
    ]
    assert sorted(actual) == sorted(expected)


def test_char_counts_are_exact_for_very_long_line(spark):
    strings_df = table(spark, "place long, text string", [(0, "c" * 70_000 + "d")])
    assert collect_sorted(
        edit_join._build_sketches(strings_df), "length", "counts"
    ) == [(70_001, [0, 0, 0, 70_000, 1, *[0] * 27])]


def test_char_count_filter_keeps_all_matches_and_rejects_word_moved_to_opposite_end(
    spark,
):
    rng = random.Random(15)
    line = random_text(rng, 200)[:400]
    pairs = [(f"JJJJJJJJ{line}", f"{line}JJJJJJJJ")]
    for _ in range(1500):
        # Apply six edits: at random, at the start, or near the middle where the prefix and suffix meet.
        text = random_text(rng, 200)[: rng.randint(315, 330)]
        shift = rng.randint(0, 6)
        pos = rng.choice([0, rng.randint(150, 170)])
        pairs += [
            (text, add_typos(rng, text, 6)),
            (text, text[:pos] + "#" * shift + text[pos : len(text) - 6 + shift]),
        ]
    sketch_dfs = [
        edit_join._build_sketches(
            table(spark, "place long, text string", enumerate(texts))
        )
        for texts in zip(*pairs)
    ]
    left_df, right_df = (
        df.select("place", struct("*").alias(name))
        for df, name in zip(sketch_dfs, ("member", "earlier"))
    )
    assert collect_sorted(
        left_df.join(right_df, "place").where(
            ~edit_join._passes_char_count_filter(lit(6))
        ),
        "place",
    ) == [(0,)]


def test_identical_rows_are_not_deduplicated_against_each_other(spark):
    rng = random.Random(16)
    rows = [(1, f"{random_text(rng, 10)}\n{random_text(rng, 80)}")] * 2
    assert (
        collect_sorted(dedup_lines(table(spark, DOCS_SCHEMA, rows)), "doc_id", "text")
        == rows
    )


def test_handles_edge_case_rows(spark):
    footer = "Subscribe to our newsletter today"
    long_line = random_text(random.Random(3), 30_000)
    rows = [
        (None, "no id\nshared"),
        (1, f"first\n\n{footer}\r\n\nfirst"),
        (2, f" {footer}!\nshared\nsharex\n"),
        (2, f" {footer}!\nshared\nsharex\n"),
        (3, None),
        (4, ""),
        (5, long_line),
        (6, f"X{long_line}Y"),
    ]
    deduped_df = dedup_lines(
        table(spark, DOCS_SCHEMA, rows, clashing=True).withColumn(
            "removed_lines", lit(0)
        )
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_lines",
    ]
    assert collect_sorted(deduped_df, "doc_id", "text", "removed_lines", "line") == [
        (None, "no id\nshared", [], "extra"),
        (1, f"first\n\n{footer}\r\n", [4], "extra"),
        (2, "sharex\n", [0, 1], "extra"),
        (2, "sharex\n", [0, 1], "extra"),
        (3, None, [], "extra"),
        (4, "", [], "extra"),
        (5, long_line, [], "extra"),
        (6, "", [0], "extra"),
    ]


@pytest.mark.parametrize("first_ending, kept", [("", [0]), (" and so on", [0, 1])])
def test_keeps_first_of_thousands_of_near_duplicate_lines(spark, first_ending, kept):
    rng = random.Random(4)
    line = random_text(rng, 30)
    first_line = line[: len(line) - len(first_ending)] + first_ending
    docs_df = table(
        spark,
        DOCS_SCHEMA,
        enumerate(
            [
                first_line,
                *(add_typos(rng, line, 1, "abcdefghijklmnop") for _ in range(3000)),
            ]
        ),
    )
    assert collect_sorted(dedup_lines(docs_df).where("text != ''"), "doc_id") == list(
        zip(kept)
    )


def test_handles_empty_input(spark):
    assert dedup_lines(table(spark, DOCS_SCHEMA, [])).isEmpty()
